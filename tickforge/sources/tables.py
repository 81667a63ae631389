"""Declared schemas and readers of the stored tables.

Every table is read with its declared schema instead of an inferred one, so a
malformed file fails loudly and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("priceUsd", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

HISTORY_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("as_of_ms", T.LongType()),
        T.StructField("slice_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

ASSETS_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_rank", T.IntegerType()),
        T.StructField("interval", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("delisted_at", T.TimestampType()),
        T.StructField("max_supply", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

RUN_CONFIGS_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("history_days", T.IntegerType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("sma_windows", T.ArrayType(T.IntegerType())),
        T.StructField("rsi_period", T.IntegerType()),
        T.StructField("lag_periods", T.ArrayType(T.IntegerType())),
        T.StructField("volatility_window", T.IntegerType()),
        T.StructField("train_fraction", T.DoubleType()),
        T.StructField("label_col", T.StringType()),
        T.StructField("cv_folds", T.IntegerType()),
        T.StructField("lr_reg_param", T.ArrayType(T.DoubleType())),
        T.StructField("lr_elastic_net_param", T.ArrayType(T.DoubleType())),
        T.StructField("gbt_max_depth", T.ArrayType(T.IntegerType())),
        T.StructField("gbt_max_iter", T.ArrayType(T.IntegerType())),
        T.StructField("gbt_seed", T.LongType()),
    ]
)

SCHEMAS = {
    "price_points": PRICE_POINTS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "history_responses": HISTORY_RESPONSES_SCHEMA,
    "assets": ASSETS_SCHEMA,
    "run_configs": RUN_CONFIGS_SCHEMA,
}


class NoPointsError(RuntimeError):
    """Raised when a job is given a points table without rows."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_points")


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


def read_history_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history_responses")


def read_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "assets")


def read_run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_configs")


def require_rows(df: DataFrame, what: str = "points") -> DataFrame:
    """Fail when ``df`` has no rows; otherwise return it unchanged (reads at most one row)."""
    if df.isEmpty():
        raise NoPointsError(f"no {what} were returned: the input table has no rows")
    return df


def scan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw points with their declared schema; fails when there are none."""
    return require_rows(read_price_points(spark, tables_dir), "points")
