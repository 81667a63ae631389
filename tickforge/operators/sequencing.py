"""Row positions and row-counted windows over keyed series, without funnelling a series.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of one series to
one task.  When one asset holds a third of all rows that task holds a third of
the data.  This module computes the same results with bounded tasks:

1. **Buckets.**  Each row gets an aligned time bucket (a week by default).  Rows
   are clustered by ``(key, bucket)``; a bucket's rows are bounded by the series'
   point density times the bucket width, not by the series length.
2. **Positions.**  ``row_number`` within ``(key, bucket)`` plus the bucket's
   offset.  Offsets are a running sum over the small table of bucket counts
   (one row per non-empty bucket), joined back on ``(key, bucket)``; the big side
   is already clustered by those columns, so the join moves only the small side.
3. **Chunks with a halo.**  Windows that look at most ``lookback`` rows back and
   ``lookahead`` rows ahead are evaluated per ``(key, position div chunk_rows)``.
   Each row is copied into every chunk whose rows need it, which adds
   ``lookback + lookahead`` rows per chunk, and only each row's home chunk keeps
   its result.  Frames count rows, so this is exact, including the partial frames
   at the start of a series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hidden helper columns added and removed by this module.
BUCKET = "_seq_bucket"
CHUNK = "_seq_chunk"
HOME = "_seq_home"

#: Width of the time buckets used to number rows (one week).  The table of bucket counts
#: is small only where a bucket holds many rows.
DEFAULT_BUCKET_MS = 604_800_000
#: Rows per chunk of a row-counted window pass.
DEFAULT_CHUNK_ROWS = 1_000_000

Layer = dict[str, Column]


def _order_value(df: DataFrame, order_col: str) -> tuple[Column, int]:
    """A numeric form of the order column and how many of its units make a millisecond."""
    dtype = df.schema[order_col].dataType
    c = F.col(order_col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")), 1000
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long") * F.lit(86_400_000), 1
    return c.cast("long"), 1


def with_bucket(df: DataFrame, order_col: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add the aligned time bucket of each row (``BUCKET``)."""
    value, units_per_ms = _order_value(df, order_col)
    width = max(1, int(bucket_ms)) * units_per_ms
    return df.withColumn(BUCKET, F.floor(value / F.lit(width)).cast("long"))


def cluster_by_bucket(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Bucket rows and hash-cluster them by ``(keys, bucket)``.

    Later aggregations on ``(keys, bucket, ...)`` and windows partitioned by
    ``(keys, bucket)`` reuse this clustering instead of shuffling again.
    """
    if BUCKET not in df.columns:
        df = with_bucket(df, order_col, bucket_ms)
    return df.repartition(*keys, BUCKET)


def add_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    position_col: str = "position",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add the 0-based rank of each row by ``order_col`` within its key.

    ``order_col`` must be unique within a key.  The result keeps ``BUCKET``, so
    that later passes can reuse the clustering; :func:`drop_helpers` removes it.

    Rows are counted through every column that the ranked side carries.  Both
    sides of the join then need the same columns of the clustered rows, so Spark
    scans and shuffles the series once and reads that shuffle twice.  For the same
    reason, rows with a null key, which have no series, are dropped before the join.
    """
    keys = list(keys)
    b = df if BUCKET in df.columns else with_bucket(df, order_col, bucket_ms)
    b = b.where(reduce(and_, [F.col(c).isNotNull() for c in (*keys, BUCKET)]))
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    ranked = b.withColumn("_seq_rn", F.row_number().over(in_bucket))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.col(c) for c in b.columns if c not in (*keys, BUCKET, order_col)]
    through_columns = [F.count(c) + F.count_if(c.isNull()) for c in carried]
    offsets = (
        b.groupBy(*keys, BUCKET)
        .agg(F.greatest(F.count(F.lit(1)), F.count(F.lit(1)), *through_columns).alias("_seq_n"))
        .select(*keys, BUCKET, F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    )
    return (
        ranked.join(offsets, on=[*keys, BUCKET], how="inner")
        .withColumn(position_col, (F.col("_seq_off") + F.col("_seq_rn") - 1).cast("long"))
        .drop("_seq_rn", "_seq_off")
    )


def windowed(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    layers: Callable[[WindowSpec], Sequence[Layer]],
    lookback: int,
    lookahead: int = 0,
    position_col: str = "position",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_chunk: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Evaluate row-counted window expressions per key in bounded chunks.

    ``layers(w)`` returns lists of ``{name: expression}``; each layer may use the
    columns of earlier layers, and every window expression must use ``w`` with a
    frame reaching at most ``lookback`` rows back and ``lookahead`` rows ahead.
    ``df`` needs ``position_col`` (see :func:`add_positions`).

    The chunks are dealt to ``tasks`` tasks, or by default to about one per core.  For
    long windows over many rows more tasks are better, since the last core to finish then
    has less left to do.
    """
    if lookback < 0 or lookahead < 0:
        raise ValueError("lookback and lookahead must not be negative")
    k = max(1, int(chunk_rows))
    pos = F.col(position_col)
    first = F.floor(F.greatest(pos - F.lit(lookahead), F.lit(0)) / F.lit(k)).cast("long")
    last = F.floor((pos + F.lit(lookback)) / F.lit(k)).cast("long")
    copies = df.withColumn(HOME, F.floor(pos / F.lit(k)).cast("long")).withColumn(
        CHUNK, F.explode(F.sequence(first, last))
    )
    if tasks:
        copies = copies.repartition(tasks, *keys, CHUNK)
    w = Window.partitionBy(*keys, CHUNK).orderBy(order_col)
    out = copies
    for layer in layers(w):
        out = out.withColumns(dict(layer))
    out = out.where(F.col(CHUNK) == F.col(HOME)).drop(HOME)
    return out if keep_chunk else out.drop(CHUNK)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in (BUCKET, CHUNK, HOME) if c in df.columns])


def forward_fill(
    df: DataFrame,
    target: str,
    order_col: str,
    keys: Sequence[str] = (),
    output_col: str | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Replace nulls in ``target`` with the latest earlier non-null value of the same key.

    Leading nulls stay null.  The look-back is unlimited: within a bucket a
    running ``last(ignorenulls)`` fills, and a value carried over earlier buckets
    (from the small table of each bucket's last non-null value) fills the rest.
    """
    keys = list(keys)
    out_col = output_col or target
    b = df if BUCKET in df.columns else with_bucket(df, order_col, bucket_ms)
    running = Window.partitionBy(*keys, BUCKET).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = b.withColumn("_ff_in", F.last(F.col(target), ignorenulls=True).over(running))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        b.groupBy(*keys, BUCKET)
        .agg(F.max_by(F.col(target), F.when(F.col(target).isNotNull(), F.col(order_col))).alias("_ff_last"))
        .select(*keys, BUCKET, F.last("_ff_last", ignorenulls=True).over(before).alias("_ff_carry"))
    )
    result = filled.join(carried, on=[*keys, BUCKET], how="inner").withColumn(
        out_col, F.coalesce(F.col("_ff_in"), F.col("_ff_carry"))
    )
    result = result.drop("_ff_in", "_ff_carry")
    if BUCKET not in df.columns:
        result = result.drop(BUCKET)
    return result
