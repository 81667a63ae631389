"""Streamed forecasts equal those of the batch feature table over the points known at the time."""

import random

import pytest
from pyspark.sql import functions as F

from tickforge.operators import indicators
from tickforge.plans.feature_jobs import clean_for_windows
from tickforge.sources.tables import PRICE_POINTS_SCHEMA
from tickforge.streaming import forecasts

HOUR, START, FIRST = 3_600_000, 1_704_067_200_000, 3


def made_up_points():
    """Made-up load batches with late points, corrected prices, an asset without history and a short one."""
    rng, rows = random.Random(4), []
    for batch in range(7):
        for asset in ["steady", "late"] + ["new"] * (batch >= FIRST) + ["short"] * (batch == 4):
            for i in range(3 if asset == "short" else 14):
                hour = batch * 14 + i - (rng.choice([0, 0, 20]) if asset == "late" else 0)
                rows.append((asset, START + hour * HOUR, str(100 + rng.random() * 9), batch))
        rows.append(("steady", START + (batch * 14 - 1) * HOUR, "120.5", batch))
        rows.append(("steady", START + 900 * HOUR, "not a price", batch))
    rows.append(("late", START, "130", 6))
    return rows


def table(spark, rows):
    names = ("asset_id", "time", "priceUsd", "batch_id")
    full = [tuple(dict(zip(names, row)).get(c) for c in PRICE_POINTS_SCHEMA.names) for row in rows]
    return spark.createDataFrame(full, PRICE_POINTS_SCHEMA)


def expected(spark, rows, model):
    """Forecasts from the whole series after each load batch."""
    found, latest = {}, {}
    series = {(r.asset_id, r.ts): r.price for r in clean_for_windows(table(spark, rows)).collect()}
    for batch in range(7):
        known = clean_for_windows(table(spark, [r for r in rows if r[3] <= batch]))
        last = model.transform(indicators.indicator_rows(known).where("label is null")).collect()
        newest = {r.asset_id: r.ts for r in known.groupBy("asset_id").agg(F.max("ts").alias("ts")).collect()}
        for r in last:
            if batch >= FIRST and latest.get(r.asset_id) != r.ts:
                later = min((ts for asset, ts in series if asset == r.asset_id and ts > r.ts), default=None)
                found[batch, r.asset_id] = (r.ts, r.price, r.prediction, series.get((r.asset_id, later)))
        latest = newest
    return found


def test_journal_equals_batch_forecasts_and_survives_a_stop(spark, tmp_path, monkeypatch):
    rows = made_up_points()
    landing, history = str(tmp_path / "landing"), table(spark, [r for r in rows if r[3] < FIRST])
    folders = landing, str(tmp_path / "out"), str(tmp_path / "progress")

    def land(*batches):
        for batch in batches:
            table(spark, [r for r in rows if r[3] == batch]).coalesce(1).write.mode("append").parquet(landing)

    land(3)
    first = forecasts.forecast_journal(spark, history, *folders).collect()
    assert {r.asset_id for r in first} == {"steady", "late", "new"} and all(r.actual is None for r in first)

    land(4, 5, 6)
    write = forecasts.write_epoch

    def write_and_stop(*args):
        write(*args)
        raise OSError("stopped after a write")

    monkeypatch.setattr(forecasts, "write_epoch", write_and_stop)
    with pytest.raises(Exception, match="stopped after a write"):
        forecasts.forecast_journal(spark, history, *folders)
    monkeypatch.undo()

    result = forecasts.forecast_journal(spark, history.limit(0), *folders).collect()
    found = {(r.batch_id, r.asset_id): (r.ts, r.price, r.prediction, r.actual) for r in result}
    wanted = expected(spark, rows, forecasts.train_model(history))
    assert len(found) == len(result) and found.keys() == wanted.keys()
    for key, (ts, price, prediction, actual) in wanted.items():
        assert found[key] == (ts, price, pytest.approx(prediction, rel=1e-9), actual), key
