"""Indicator jobs: per-indicator views and the whole feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import cleaning, indicators, series_reports
from tickforge.operators import sequencing as seq
from tickforge.operators.indicators import DEFAULT_SPEC, FeatureSpec
from tickforge.operators.peers import closest_peers, daily_returns
from tickforge.plans.sqlparts import CLEAN_PREFIX, feature_select, indicator_ctes
from tickforge.session import fresh_job_dir
from tickforge.sinks.writers import replace_key_partitions, write_table
from tickforge.sources.history import trailing_range
from tickforge.sources.tables import read_price_points, require_rows

KEYS = ("asset_id",)
LONG_SERIES_ASSET = "solvane"

_IND = indicator_ctes(DEFAULT_SPEC)


def clean_for_windows(raw: DataFrame) -> DataFrame:
    """Clean series clustered by (asset, week) so numbering and windows reuse the cleaning shuffle."""
    return cleaning.clean_series(raw, KEYS, sequencing_bucket_ms=seq.DEFAULT_BUCKET_MS)


def build_features(raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Raw points to the feature table: clean first, then indicators and label."""
    return indicators.feature_table(clean_for_windows(raw), spec, KEYS, chunk_rows)


def per_row(raw: DataFrame, layers, lookback: int, lookahead: int = 0, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every clean row with window columns from ``layers`` (see :func:`sequencing.windowed`)."""
    positioned = seq.add_positions(clean_for_windows(raw), KEYS, "ts", "_pos")
    out = seq.windowed(positioned, KEYS, "ts", layers, lookback, lookahead, "_pos", chunk_rows)
    return seq.drop_helpers(out).drop("_pos")


def feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset, the twelve indicators and next-price label of every complete clean row."""
    return build_features(read_price_points(spark, tables_dir))


FEATURE_TABLE_SQL = f"{CLEAN_PREFIX},\n{_IND}\n{feature_select(DEFAULT_SPEC)}"


def feature_table_build(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole feature job: declared-schema read, fail when empty, clean, indicators, write Parquet (replacing)."""
    out = output_path or f"{fresh_job_dir(spark, 'feature_table_build')}/features"
    raw = require_rows(read_price_points(spark, tables_dir), "points")
    write_table(build_features(raw), out)
    return spark.read.parquet(out)


def feature_table_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_table_build(spark, tables_dir)


FEATURE_TABLE_BUILD_SQL = FEATURE_TABLE_SQL


def long_series_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of the busiest asset; its one series is processed in bounded chunks."""
    raw = read_price_points(spark, tables_dir).where(F.col("asset_id") == F.lit(LONG_SERIES_ASSET))
    return build_features(raw)


LONG_SERIES_FEATURES_SQL = f"SELECT * FROM ({FEATURE_TABLE_SQL}) WHERE asset_id = '{LONG_SERIES_ASSET}'"


def trailing_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of_ms: int = 1_767_225_600_000,
    history_days: int = 365,
    output_path: str | None = None,
) -> DataFrame:
    """Scheduled rebuild: raw points of the trailing range, then clean and indicators.

    The written table is partitioned by asset; only the assets with rows are
    replaced, so earlier output of other assets stays.
    """
    out = output_path or f"{fresh_job_dir(spark, 'trailing_refresh')}/features"
    raw = trailing_range(read_price_points(spark, tables_dir), as_of_ms, history_days)
    replace_key_partitions(build_features(raw), out, "asset_id")
    cols = ["asset_id", "ts", "date", "price", *DEFAULT_SPEC.table_columns, DEFAULT_SPEC.label_col]
    schema = ", ".join(
        ["asset_id string", "ts timestamp", "date date", "price double"]
        + [f"{c} double" for c in cols[4:]]
    )
    return spark.read.schema(schema).parquet(out).select(*cols)


def trailing_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_refresh(spark, tables_dir)


TRAILING_REFRESH_SQL = FEATURE_TABLE_SQL.replace(
    "FROM price_points", "FROM price_points WHERE time >= 1735689600000 AND time < 1767225600000", 1
)


def rolling_aggregate_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Count, min, max and sum of each clean point with the ``n - 1`` points before it."""

    def layers(w):
        f = w.rowsBetween(-(n - 1), 0)
        return [{
            "frame_rows": F.count(F.lit(1)).over(f),
            "frame_min": F.min("price").over(f),
            "frame_max": F.max("price").over(f),
            "frame_sum": F.sum("price").over(f),
        }]

    out = per_row(read_price_points(spark, tables_dir), layers, lookback=n - 1)
    return out.select("asset_id", "ts", "price", "frame_rows", "frame_min", "frame_max", "frame_sum")


ROLLING_AGGREGATE_SQL = f"""{CLEAN_PREFIX}
SELECT asset_id, ts, price,
    count(*) OVER f AS frame_rows, min(price) OVER f AS frame_min, max(price) OVER f AS frame_max, sum(price) OVER f AS frame_sum
FROM clean WINDOW f AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""


def _indicator_view(spark: SparkSession, tables_dir: str, cols: Sequence[str]) -> DataFrame:
    rows = indicators.indicator_rows(clean_for_windows(read_price_points(spark, tables_dir)), DEFAULT_SPEC, KEYS)
    return rows.select("asset_id", "ts", "price", *cols)


def _indicator_sql(cols: Sequence[str]) -> str:
    return f"{CLEAN_PREFIX},\n{_IND}\nSELECT asset_id, ts, price, {', '.join(cols)} FROM ind"


def pct_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional change of each clean point from the previous point of its asset."""
    out = per_row(
        read_price_points(spark, tables_dir),
        lambda w: [{"pct_change": F.try_divide(F.col("price") - F.lag("price", 1).over(w), F.lag("price", 1).over(w))}],
        lookback=1,
    )
    return out.select("asset_id", "ts", "price", "pct_change")


PCT_CHANGE_SQL = _indicator_sql(["pct_change"])


def moving_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-counted simple moving averages over 7 and 30 points (partial at the start)."""
    out = per_row(
        read_price_points(spark, tables_dir),
        lambda w: [{f"sma_{n}": F.avg("price").over(w.rowsBetween(-(n - 1), 0)) for n in (7, 30)}],
        lookback=29,
    )
    return out.select("asset_id", "ts", "price", "sma_7", "sma_30")


MOVING_AVERAGE_SQL = _indicator_sql(["sma_7", "sma_30"])


def price_lags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices 1 to 7 points earlier in the same series."""
    out = per_row(
        read_price_points(spark, tables_dir),
        lambda w: [{f"lag_{k}": F.lag("price", k).over(w) for k in range(1, 8)}],
        lookback=7,
    )
    return out.select("asset_id", "ts", "price", *[f"lag_{k}" for k in range(1, 8)])


PRICE_LAGS_SQL = _indicator_sql([f"lag_{k}" for k in range(1, 8)])


def volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of the last 14 fractional changes of each point's asset."""
    return _indicator_view(spark, tables_dir, ["pct_change", "vol_14"])


VOLATILITY_SQL = _indicator_sql(["pct_change", "vol_14"])


def gain_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upward and downward move of each clean point from the previous one (0 at the first)."""

    def layers(w):
        d = F.col("price") - F.lag("price", 1).over(w)
        return [{"_d": d}, {"gain": F.when(F.col("_d") > 0, F.col("_d")).otherwise(F.lit(0.0)),
                           "loss": F.when(F.col("_d") < 0, -F.col("_d")).otherwise(F.lit(0.0))}]

    out = per_row(read_price_points(spark, tables_dir), layers, lookback=1)
    return out.select("asset_id", "ts", "price", "gain", "loss")


GAIN_LOSS_SQL = _indicator_sql(["gain", "loss"])


def rsi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-point relative strength index from simple means of gains and losses."""
    return _indicator_view(spark, tables_dir, ["rsi_14"])


RSI_SQL = _indicator_sql(["rsi_14"])


def next_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next price of each clean point's asset (null at the last point)."""
    out = per_row(read_price_points(spark, tables_dir), lambda w: [{"label": F.lead("price", 1).over(w)}], 0, 1)
    return out.select("asset_id", "ts", "price", "label")


NEXT_LABEL_SQL = _indicator_sql(["label"])


def complete_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: clean rows in, and rows left once incomplete indicator rows are dropped."""
    rows = indicators.indicator_rows(clean_for_windows(read_price_points(spark, tables_dir)), DEFAULT_SPEC, KEYS)
    done = indicators.complete([*DEFAULT_SPEC.table_columns, DEFAULT_SPEC.label_col])
    return rows.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(done, F.lit(1))).alias("rows_out"),
    )


COMPLETE_ROWS_SQL = (
    f"{CLEAN_PREFIX},\n{_IND}\n"
    "SELECT asset_id, count(*)::BIGINT AS rows_in, count(CASE WHEN is_complete THEN 1 END)::BIGINT AS rows_out FROM ind GROUP BY asset_id"
)


def approx_return_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile of each asset's fractional price changes."""
    return series_reports.return_quantiles(pct_change_job(spark, tables_dir))


def asset_peers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five assets whose daily returns move most closely with each asset's own."""
    path = f"{fresh_job_dir(spark, 'asset_peers')}/returns"
    write_table(daily_returns(clean_for_windows(read_price_points(spark, tables_dir))), path)
    return closest_peers(spark.read.parquet(path))


ASSET_PEERS_SQL = f"""{CLEAN_PREFIX},
daily AS (SELECT asset_id, date, arg_max(price, ts) AS price FROM clean GROUP BY asset_id, date),
returns AS (
    SELECT d.asset_id, d.date, d.price / b.price - 1 AS change
    FROM daily d JOIN daily b ON d.asset_id = b.asset_id AND b.date = d.date - 1
),
pairs AS (
    SELECT a.asset_id, b.asset_id AS peer_id, count(*) AS shared_days, corr(a.change, b.change) AS correlation
    FROM returns a JOIN returns b ON a.date = b.date AND a.asset_id <> b.asset_id
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT asset_id, CAST(row_number() OVER (PARTITION BY asset_id ORDER BY round(correlation, 12) DESC, peer_id) AS INTEGER) AS peer_rank,
    peer_id, shared_days, correlation
FROM pairs QUALIFY peer_rank <= 5"""
