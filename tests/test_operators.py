"""Operators on small hand-built rows, checked against plain-Python versions.

The rows include the awkward cases: unreadable and special price texts,
missing times, repeated timestamps, and series long enough to be cut into many
chunks, so the chunked window code is checked across chunk edges.
"""

from __future__ import annotations

import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from tickforge.operators import cleaning, indicators, sequencing, splitting
from tickforge.sources import payloads as pl

HOUR = 3_600_000
T0 = 1_700_000_000_000

RAW_SCHEMA = "asset_id string, time bigint, priceUsd string, date string"


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_price_text_rules(spark):
    texts = ["1.5", " 2 ", "1e3", ".5", "-3", "NaN", "Infinity", "-infinity", "n/a", "1,234.5", "0x1A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(cleaning.parse_price_text("t")).collect()]
    assert got[:5] == [1.5, 2.0, 1000.0, 0.5, -3.0]
    assert math.isnan(got[5]) and got[6] == math.inf and got[7] == -math.inf
    assert got[8:] == [None] * 5


def test_series_for_windows_keep_the_highest_duplicate_without_a_table_of_all_points(spark):
    rows = [("a", T0, "10", "x"), ("a", T0, "12", "x"), ("a", T0, "12", "x"), ("a", T0 + 1, "3", "x"), (None, T0, "4", "x"), (None, T0, "5", "x")]
    clean = cleaning.clean_series(_raw(spark, rows), sequencing_bucket_ms=sequencing.DEFAULT_BUCKET_MS)
    got = {(r.asset_id, int(r.ts.timestamp() * 1000), r.price) for r in clean.collect()}
    assert clean.count() == 3 and got == {("a", T0, 12.0), ("a", T0 + 1, 3.0), (None, T0, 5.0)}
    assert "HashAggregate" not in clean._jdf.queryExecution().executedPlan().toString()


def test_clean_series_drops_bad_rows_and_keeps_highest_duplicate(spark):
    rows = [
        ("a", T0, "10", "x"),
        ("a", T0, "12", "x"),  # same timestamp: highest price wins
        ("a", T0 + HOUR, "abc", "x"),  # unreadable
        ("a", T0 + 2 * HOUR, "-1", "x"),  # not positive
        ("a", T0 + 3 * HOUR, "NaN", "x"),  # not finite
        ("a", None, "5", "x"),  # time missing
        ("a", T0 + 4 * HOUR, " 7.25 ", None),
        ("b", T0, "0", "x"),
        ("b", T0 + HOUR, "3", "x"),
        ("b", T0 + HOUR, "3", "x"),  # exact repeat
    ]
    clean = cleaning.clean_series(_raw(spark, rows)).collect()
    got = sorted((r.asset_id, int(r.ts.timestamp() * 1000), r.price) for r in clean)
    assert got == [("a", T0, 12.0), ("a", T0 + 4 * HOUR, 7.25), ("b", T0 + HOUR, 3.0)]
    reasons = {
        (r.asset_id, r.priceUsd): r.reason for r in cleaning.quarantine_bad_points(_raw(spark, rows)).collect()
    }
    assert reasons == {
        ("a", "abc"): "price_unreadable",
        ("a", "-1"): "price_not_positive",
        ("a", "NaN"): "price_not_finite",
        ("a", "5"): "time_missing",
        ("b", "0"): "price_not_positive",
    }


def _brute_indicators(prices, spec):
    """Indicators of one series by the textbook formulas, row by row."""
    out = []
    n = len(prices)
    pct = [None] + [(prices[t] - prices[t - 1]) / prices[t - 1] for t in range(1, n)]
    diffs = [0.0] + [prices[t] - prices[t - 1] for t in range(1, n)]
    for t in range(n):
        row = {"pct_change": pct[t]}
        for w in spec.sma_windows:
            frame = prices[max(0, t - w + 1): t + 1]
            row[f"sma_{w}"] = sum(frame) / len(frame)
        for k in spec.lag_periods:
            row[f"lag_{k}"] = prices[t - k] if t >= k else None
        vw = spec.volatility_window
        changes = [c for c in pct[max(0, t - vw + 1): t + 1] if c is not None]
        row[f"vol_{vw}"] = statistics.stdev(changes) if len(changes) >= 2 else None
        p = spec.rsi_period
        frame = diffs[max(0, t - p + 1): t + 1]
        gain = sum(max(d, 0.0) for d in frame) / len(frame)
        loss = sum(max(-d, 0.0) for d in frame) / len(frame)
        row[f"rsi_{p}"] = 100.0 - 100.0 / (1.0 + gain / (loss if loss != 0 else spec.rsi_epsilon))
        row["label"] = prices[t + spec.label_horizon] if t + spec.label_horizon < n else None
        out.append(row)
    return out


@pytest.mark.parametrize("chunk_rows", [5, 1_000_000])
def test_feature_table_matches_brute_force_across_chunks(spark, chunk_rows):
    spec = indicators.FeatureSpec(sma_windows=(3, 7), lag_periods=(1, 2, 4), rsi_period=5, volatility_window=4)
    series = {
        "long": [100 + 10 * math.sin(i / 3.0) + i * 0.5 for i in range(60)],
        "short": [5.0, 5.5, 5.25, 6.0, 6.5, 6.25, 7.0, 7.5, 7.0, 8.0],
        "tiny": [1.0, 2.0],
    }
    rows = [(a, T0 + i * HOUR, repr(p), None) for a, ps in series.items() for i, p in enumerate(ps)]
    clean = cleaning.clean_series(_raw(spark, rows))
    got = indicators.feature_table(clean, spec, chunk_rows=chunk_rows, bucket_ms=2 * HOUR).collect()
    cols = [*spec.table_columns, spec.label_col]
    expected = []
    for a, ps in series.items():
        for i, row in enumerate(_brute_indicators(ps, spec)):
            if all(row[c] is not None for c in cols):
                expected.append((a, T0 + i * HOUR, tuple(row[c] for c in cols)))
    got_rows = sorted((r.asset_id, int(r.ts.timestamp() * 1000), tuple(r[c] for c in cols)) for r in got)
    assert [g[:2] for g in got_rows] == [e[:2] for e in sorted(expected)]
    for g, e in zip(got_rows, sorted(expected)):
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(g[2], e[2])), (g, e)


def test_forward_fill_carries_last_price_across_chunks(spark):
    prices = ["1", None, "bad", "4", None, None, "-2", "8", None]
    rows = [("a", T0 + i * HOUR, p, None) for i, p in enumerate(prices)] + [("b", T0, None, None), ("b", T0 + HOUR, "3", None)]
    got = cleaning.forward_fill_prices(_raw(spark, rows), bucket_ms=2 * HOUR).orderBy("asset_id", "ts").collect()
    assert [r.filled_price for r in got] == [1.0, 1.0, 1.0, 4.0, 4.0, 4.0, 4.0, 8.0, 8.0, None, 3.0]


def test_positions_are_dense_per_series(spark):
    rows = [("a", T0 + i * 7 * HOUR, "1", None) for i in range(25)] + [("b", T0 + i * HOUR, "2", None) for i in range(3)]
    clean = cleaning.clean_series(_raw(spark, rows))
    ordered = cleaning.order_series(clean, bucket_ms=5 * HOUR).orderBy("asset_id", "ts").collect()
    assert [r.position for r in ordered] == list(range(25)) + list(range(3))


def test_chrono_split_cut_per_series(spark):
    rows = [("a", i, 10) for i in range(10)] + [("b", i, 3) for i in range(3)] + [("c", 0, 1)]
    df = spark.createDataFrame(rows, "asset_id string, position long, series_rows long")
    got = splitting.chrono_split(df, 0.8).groupBy("asset_id", "split").count().collect()
    counts = {(r.asset_id, r.split): r["count"] for r in got}
    assert counts == {("a", "train"): 8, ("a", "test"): 2, ("b", "train"): 2, ("b", "test"): 1, ("c", "train"): 1}
    with pytest.raises(ValueError):
        splitting.chrono_split(df, 1.5)


def test_explode_payload_keeps_every_element_kind(spark):
    # Made-up response bodies for the test, including broken and empty shapes.
    bodies = [
        (1, 1, "a", 200, '{"data": [{"priceUsd": "1.5", "time": 1}, 2, null, "x", [1]]}'),
        (2, 1, "a", 200, '{"data": {"not": "an array"}}'),
        (3, 1, "a", 200, '{"other": []}'),
        (4, 1, "a", 500, "not json at all"),
        (5, 2, "b", 200, '{"data": []}'),
    ]
    df = spark.createDataFrame(bodies, "request_id bigint, attempt int, asset_id string, http_status int, body string")
    got = pl.explode_payload(df).orderBy("request_id", "element_index").collect()
    assert [(r.request_id, r.element_index) for r in got] == [(1, i) for i in range(5)]
    assert [json.loads(r.element) for r in got] == [{"priceUsd": "1.5", "time": 1}, 2, None, "x", [1]]


def test_time_bucket_column_is_added(spark):
    df = spark.createDataFrame([("a", T0, 1.0)], "asset_id string, t bigint, price double")
    bucketed = sequencing.with_bucket(df, "t", HOUR)
    assert sequencing.BUCKET in bucketed.columns
    assert bucketed.select(F.col(sequencing.BUCKET)).collect()[0][0] is not None
