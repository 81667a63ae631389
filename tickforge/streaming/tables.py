"""Parquet tables that streams keep up to date, one micro-batch at a time.

Plain Parquet has no row-level MERGE, and a stop while a table overwrites itself
would lose rows.  So every micro-batch writes its rows to a folder of its own,
``epoch=<n>``, and reads settle which row of a key holds: the highest price, or the
row of the last epoch.  Nothing that an earlier micro-batch wrote is ever touched.
Structured Streaming replays the first uncommitted micro-batch on restart, and the
replay writes the same folder again.

Rows keep the calendar month of their time and are sorted by it inside each file, so
a filter on months skips most row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIOD = "period"
EPOCH = "epoch"


def month_index(ts: str | Column) -> Column:
    """Months since 1970-01 of a timestamp, in UTC (``year * 12 + month - 1`` relative to 1970)."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    day = F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))
    return ((F.year(day) - F.lit(1970)) * F.lit(12) + F.month(day) - F.lit(1)).cast("int")


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def write_epoch(rows: DataFrame, path: str, epoch_id: int, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Store the rows of a micro-batch in its own folder of the table at ``path``, and read them back."""
    folder = f"{path}/{EPOCH}={epoch_id}"
    (rows.sortWithinPartitions(*sort_cols) if sort_cols else rows).write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all micro-batches, with their ``epoch``."""
    return spark.read.schema(f"{schema}, {EPOCH} bigint").parquet(path)


def newest_rows(table: DataFrame, key: str) -> DataFrame:
    """Of each key, the row that the last micro-batch wrote."""
    others = [c for c in table.columns if c not in (key, EPOCH)]
    last = table.groupBy(key).agg(F.max_by(F.struct(*others), EPOCH).alias("_last"))
    return last.select(key, *[F.col(f"_last.{c}") for c in others])
