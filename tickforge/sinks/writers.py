"""Table and document writers.  Every writer replaces earlier output at its path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned_by_key(df: DataFrame, path: str, key: str, order_col: str | None = None) -> None:
    """Write one folder per ``key`` value, replacing the whole table.

    Rows are first rebalanced on ``key`` (adaptive execution splits a hot key
    over several writers and merges small ones), so each writer holds a few keys
    and the table gets a few files per key instead of one per key and task.
    """
    ordered = df.hint("rebalance", key)
    if order_col:
        ordered = ordered.sortWithinPartitions(key, order_col)
    ordered.write.mode("overwrite").partitionBy(key).parquet(path)


def replace_key_partitions(df: DataFrame, path: str, key: str) -> None:
    """Replace only the ``key`` partitions that ``df`` has rows for; other partitions stay."""
    (
        df.hint("rebalance", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def metrics_document(metrics: DataFrame, order: Sequence[str], model_col: str = "model") -> DataFrame:
    """One row holding ``metrics`` as an array of records in the given model order.

    The metrics table has one row per model, so collecting it into one array is bounded.
    """
    rank = F.array_position(F.array(*[F.lit(m) for m in order]), F.col(model_col))
    fields = [c for c in metrics.columns]
    packed = metrics.select(F.struct(rank.alias("_rank"), F.struct(*fields).alias("m")).alias("r"))
    return packed.agg(F.transform(F.sort_array(F.collect_list("r")), lambda r: r["m"]).alias("metrics"))


def write_metrics_json(metrics: DataFrame, path: str, order: Sequence[str], model_col: str = "model") -> None:
    """Write ``{"metrics": [...]}`` (records in model order) as one JSON line under ``path``."""
    doc = metrics_document(metrics, order, model_col).coalesce(1)
    doc.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


METRICS_DOCUMENT_SCHEMA = "metrics array<struct<model string, rmse double, mae double, r2 double>>"


def read_metrics_json(spark, path: str) -> DataFrame:
    """The records of a metrics document written by :func:`write_metrics_json`, in document order."""
    doc = spark.read.schema(METRICS_DOCUMENT_SCHEMA).json(path)
    return doc.select(F.posexplode("metrics").alias("_pos", "m")).orderBy("_pos").select("m.*")
