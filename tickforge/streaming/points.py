"""Streaming jobs over landed raw points.

The landed points arrive as files in a landing folder, one or more files per
load batch, in ``batch_id`` order; :func:`read_point_stream` reads them with
Structured Streaming's file source and the declared schema.  Each job writes
its outputs under ``output_dir`` and keeps its progress in ``checkpoint_dir``:
a restart resumes at the first micro-batch that did not commit, and every
batch step is idempotent, so a replayed micro-batch changes nothing.

Jobs whose final result does not depend on how load batches are grouped into
micro-batches (upserts keyed by asset and time, per-batch counts, the latest
price) take whatever has landed at each trigger, optionally capped by
``max_files_per_trigger``; the hourly-high job takes one file per trigger,
because its watermark is defined between consecutive load batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.prices import is_valid_price, parse_price_text
from tickforge.functions.timekeys import MS_PER_DAY, epoch_ms_to_ts, utc_date
from tickforge.operators import cleaning, indicators
from tickforge.operators.indicators import DEFAULT_SPEC, FeatureSpec
from tickforge.session import fresh_job_dir
from tickforge.sinks.writers import write_table
from tickforge.sources.tables import PRICE_POINTS_SCHEMA
from tickforge.streaming.tables import EPOCH, PERIOD, month_index, newest_rows, read_epochs, read_if_exists, write_epoch

CLEAN_SCHEMA = "asset_id string, ts timestamp, price double, period int"
MONTH_COUNTS_SCHEMA = "asset_id string, period int, n bigint"
KEYS = ("asset_id",)
BATCH_EPOCH_MS = 1_704_067_200_000


def read_point_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed raw points as a stream, with the declared schema."""
    reader = spark.readStream.schema(PRICE_POINTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def run_until_caught_up(writer, checkpoint_dir: str) -> None:
    """Start a stream over everything landed so far and wait for it; errors stop the job."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream stopped: {query.exception()}")


def foreach_batch(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Apply ``step`` to every micro-batch (persisted while the step runs)."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            step(batch, epoch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(apply), checkpoint_dir)


def valid_batch_points(batch: DataFrame) -> DataFrame:
    """Valid rows of a micro-batch as ``asset_id, ts, price, batch_id``."""
    typed = batch.select(
        "asset_id", epoch_ms_to_ts("time").alias("ts"), parse_price_text("priceUsd").alias("price"), "batch_id"
    )
    return typed.where(F.col("ts").isNotNull() & is_valid_price("price"))


def clean_updates(batch: DataFrame) -> DataFrame:
    """The micro-batch's highest valid price per ``(asset_id, ts)``, with its period."""
    valid = valid_batch_points(batch)
    return valid.groupBy("asset_id", "ts").agg(F.max("price").alias("price")).withColumn(PERIOD, month_index("ts"))


def merged_clean(spark: SparkSession, clean_path: str, wanted: DataFrame | None = None) -> DataFrame:
    """The highest price of each asset and time over all micro-batches; filters on both keys and the period reach the scan.

    With ``wanted``, only the points of its assets and periods are merged.
    """
    points = read_epochs(spark, clean_path, CLEAN_SCHEMA)
    if wanted is not None:
        points = points.join(wanted, ["asset_id", PERIOD], "left_semi")
    return points.groupBy("asset_id", PERIOD, "ts").agg(F.max("price").alias("price"))


def read_clean_table(spark: SparkSession, clean_path: str) -> DataFrame:
    return merged_clean(spark, clean_path).select("asset_id", "ts", utc_date("ts").alias("date"), "price")


def ingest_points(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the clean series table at ``<output_dir>/clean`` up to date from the point stream.

    Per micro-batch: invalid rows, with the rule they break, go to
    ``<output_dir>/quarantine/epoch=<n>`` (rewritten on replay), and valid rows
    are added to the table, whose readers see the highest price of each key.
    """
    clean_path = f"{output_dir}/clean"

    def step(batch: DataFrame, epoch_id: int) -> None:
        quarantined = cleaning.quarantine_bad_points(batch)
        quarantined.write.mode("overwrite").parquet(f"{output_dir}/quarantine/epoch={epoch_id}")
        write_epoch(clean_updates(batch), clean_path, epoch_id, (PERIOD, "asset_id"))

    foreach_batch(read_point_stream(spark, landing, max_files_per_trigger), step, checkpoint_dir)
    return read_clean_table(spark, clean_path)


# --- feature refresh ---------------------------------------------------------------


def refresh_regions(counts: DataFrame, touched: DataFrame, lookback: int) -> DataFrame:
    """Per touched asset, the periods to recompute and to rewrite.

    ``counts`` has ``asset_id, period, n`` (clean rows per period, after the
    merge); ``touched`` has ``asset_id, p_first, p_last`` (periods holding new
    points).  Rows that a new point can change lie between the point before the
    earliest new point and ``lookback`` rows after the latest one, so the
    rewritten periods run from the last non-empty period before ``p_first``
    (``w_lo``) to the first period after ``p_last`` that closes ``lookback``
    rows (``w_hi``).  The recomputed region adds periods before ``w_lo`` that
    hold ``lookback`` rows of context, and the next non-empty period after
    ``w_hi`` for the label.  All of this is a small table: one row per asset
    and period.
    """
    c = counts.join(touched, "asset_id", "inner")
    by_asset = Window.partitionBy("asset_id")
    w_lo = F.coalesce(F.max(F.when(F.col(PERIOD) < F.col("p_first"), F.col(PERIOD))).over(by_asset), F.col("p_first"))
    c = c.withColumn("w_lo", w_lo)
    back = Window.partitionBy("asset_id").orderBy(F.col(PERIOD).desc()).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("asset_id").orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn(
        "_back", F.when(F.col(PERIOD) < F.col("w_lo"), F.sum(F.when(F.col(PERIOD) < F.col("w_lo"), F.col("n"))).over(back))
    ).withColumn(
        "_ahead", F.when(F.col(PERIOD) > F.col("p_last"), F.sum(F.when(F.col(PERIOD) > F.col("p_last"), F.col("n"))).over(ahead))
    )
    bounds = c.groupBy("asset_id", "w_lo", "p_first", "p_last").agg(
        F.coalesce(F.max(F.when(F.col("_back") >= lookback, F.col(PERIOD))), F.min(PERIOD)).alias("ctx_lo"),
        F.coalesce(F.min(F.when(F.col("_ahead") >= lookback, F.col(PERIOD))), F.max(PERIOD)).alias("w_hi"),
        F.max(PERIOD).alias("_last"),
    )
    nxt = counts.join(bounds.select("asset_id", "w_hi"), "asset_id").where(F.col(PERIOD) > F.col("w_hi"))
    nxt = nxt.groupBy("asset_id").agg(F.min(PERIOD).alias("ctx_hi"))
    return bounds.join(nxt, "asset_id", "left").select(
        "asset_id", "ctx_lo", "w_lo", F.greatest("w_hi", "p_last").alias("w_hi"), F.coalesce("ctx_hi", "_last").alias("ctx_hi")
    )


def refresh_features(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the feature table at ``<output_dir>/features`` current as point batches stream in.

    Per micro-batch the clean series (``<output_dir>/clean``) takes the new points,
    then, for each asset with new valid points, the feature rows of the periods
    a new point can change are recomputed from the clean rows of those periods
    plus enough context.  Late points therefore update the lags, frames and labels
    of the rows after and just before them.  A reader takes each asset's period
    from the last micro-batch that recomputed it.  ``<output_dir>/month_counts``
    holds the clean rows per asset and period, so that only the periods in question
    are read.
    """
    clean_path = f"{output_dir}/clean"
    features_path = f"{output_dir}/features"
    counts_path = f"{output_dir}/month_counts"
    cols = ["asset_id", "ts", "date", "price", *spec.table_columns, spec.label_col]
    schema = ", ".join(
        ["asset_id string", "ts timestamp", "date date", "price double"] + [f"{c} double" for c in cols[4:]] + [f"{PERIOD} int"]
    )

    def step(batch: DataFrame, epoch_id: int) -> None:
        updates = write_epoch(clean_updates(batch), clean_path, epoch_id, (PERIOD, "asset_id"))
        touched = updates.groupBy("asset_id").agg(F.min(PERIOD).alias("p_first"), F.max(PERIOD).alias("p_last"))
        months = [row[PERIOD] for row in updates.select(PERIOD).distinct().collect()]
        # Read back from storage, small tables have a known size, so joins with them need not shuffle the points or features.
        changed = write_epoch(updates.select("asset_id", PERIOD).distinct(), f"{output_dir}/changed_months", epoch_id)
        recounted = merged_clean(spark, clean_path, changed).where(F.col(PERIOD).isin(months))
        write_epoch(recounted.groupBy("asset_id", PERIOD).agg(F.count("*").alias("n")), counts_path, epoch_id)
        counts = read_epochs(spark, counts_path, MONTH_COUNTS_SCHEMA).groupBy("asset_id", PERIOD).agg(F.max_by("n", EPOCH).alias("n"))
        regions = write_epoch(refresh_regions(counts, touched, spec.lookback), f"{output_dir}/regions", epoch_id)
        first, last = regions.agg(F.min("ctx_lo"), F.max("ctx_hi")).first()
        region_periods = regions.select("asset_id", F.explode(F.sequence("ctx_lo", "ctx_hi")).alias(PERIOD))
        rows = merged_clean(spark, clean_path, region_periods).where(F.col(PERIOD).between(first, last))
        rows = rows.select("asset_id", "ts", utc_date("ts").alias("date"), "price")
        feats = indicators.feature_table(rows, spec, KEYS).withColumn(PERIOD, month_index("ts"))
        fresh = feats.join(regions, "asset_id").where(F.col(PERIOD).between(F.col("w_lo"), F.col("w_hi")))
        write_epoch(fresh.select(*cols, PERIOD), features_path, epoch_id, (PERIOD, "asset_id"))

    foreach_batch(read_point_stream(spark, landing, max_files_per_trigger), step, checkpoint_dir)
    table = read_epochs(spark, features_path, schema)
    newest_path = fresh_job_dir(spark, "newest_epochs")
    write_table(table.groupBy("asset_id", PERIOD).agg(F.max(EPOCH).alias(EPOCH)), newest_path)
    newest = spark.read.parquet(newest_path)
    return table.join(newest, ["asset_id", PERIOD, EPOCH]).select(*cols)


# --- hourly highs with a watermark ----------------------------------------------------

HOURS_SCHEMA = "asset_id string, hour timestamp, price double, points bigint"
MAXIMA_SCHEMA = "batch_id bigint, max_time bigint"
MS_PER_HOUR = 3_600_000


def batch_watermarks(maxima: DataFrame, delay_ms: int) -> DataFrame:
    """Per load batch, the watermark before it: the greatest valid time of all earlier batches minus the delay.

    ``maxima`` has one row per load batch (``batch_id, max_time``), so this is a
    small table; the first batch has no watermark (null).
    """
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return maxima.select("batch_id", (F.max("max_time").over(earlier) - F.lit(delay_ms)).alias("watermark_ms"))


def hourly_highs(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    delay_ms: int = MS_PER_DAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly highest valid price and point count per asset, with event-time watermarking per load batch.

    The watermark before load batch ``b`` is the greatest valid time in all
    earlier load batches minus ``delay_ms``; a point of batch ``b`` whose UTC
    hour ends at or before it is dropped.  The rule is applied per load batch
    inside each micro-batch, so the result does not depend on how files are
    grouped into triggers.  State lives in versioned tables under
    ``output_dir``: ``maxima/epoch=<n>`` (greatest valid time per load batch)
    and ``hours/epoch-<n>/closed=false`` (hours not yet closed), so a replayed micro-batch
    starts from the state of the one before.  An hour is appended once to
    ``hours/epoch-<n>/closed=true`` when the watermark of the newest load batch passes its
    end; no later point can reach it.  The returned table is every closed hour
    plus the hours still open after the last micro-batch.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        valid = valid_batch_points(batch).select(
            "asset_id", F.unix_millis("ts").alias("t"), "price", "batch_id"
        )
        prev_maxima = read_if_exists(spark, f"{output_dir}/maxima/epoch={epoch_id - 1}", MAXIMA_SCHEMA)
        prev_open = read_if_exists(spark, f"{output_dir}/hours/epoch-{epoch_id - 1}/closed=false", HOURS_SCHEMA)
        maxima = valid.groupBy("batch_id").agg(F.max("t").alias("max_time"))
        if prev_maxima is not None:
            maxima = maxima.unionByName(prev_maxima).groupBy("batch_id").agg(F.max("max_time").alias("max_time"))
        maxima = write_epoch(maxima, f"{output_dir}/maxima", epoch_id)
        marks = batch_watermarks(maxima, delay_ms)
        hour_start = F.floor(F.col("t") / F.lit(MS_PER_HOUR)).cast("long") * F.lit(MS_PER_HOUR)
        kept = valid.join(marks, "batch_id", "left").where(
            F.col("watermark_ms").isNull() | (hour_start + F.lit(MS_PER_HOUR) > F.col("watermark_ms"))
        )
        hours = kept.groupBy("asset_id", F.timestamp_millis(hour_start).alias("hour")).agg(
            F.max("price").alias("price"), F.count(F.lit(1)).alias("points")
        )
        if prev_open is not None:
            hours = hours.unionByName(prev_open).groupBy("asset_id", "hour").agg(
                F.max("price").alias("price"), F.sum("points").cast("long").alias("points")
            )
        newest = marks.orderBy(F.col("batch_id").desc()).limit(1).first()
        close_ms = newest["watermark_ms"] if newest is not None else None
        if close_ms is None:
            closing = F.lit(False)
        else:
            closing = F.unix_millis("hour") + F.lit(MS_PER_HOUR) <= F.lit(int(close_ms))
        # Static overwrite: a replayed epoch replaces both of its folders, even if one comes out empty.
        hours.withColumn("closed", closing).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("closed").parquet(
            f"{output_dir}/hours/epoch-{epoch_id}"
        )

    foreach_batch(read_point_stream(spark, landing, max_files_per_trigger), step, checkpoint_dir)
    parts = [read_if_exists(spark, f"{output_dir}/hours/epoch-*/closed=true", HOURS_SCHEMA)]
    maxima = read_if_exists(spark, f"{output_dir}/maxima", f"{MAXIMA_SCHEMA}, {EPOCH} bigint")
    if maxima is not None:
        last = maxima.agg(F.max(EPOCH)).first()[0]
        parts.append(read_if_exists(spark, f"{output_dir}/hours/epoch-{last}/closed=false", HOURS_SCHEMA))
    result = spark.createDataFrame([], HOURS_SCHEMA)
    for part in parts:
        if part is not None:
            result = result.unionByName(part.select(*result.columns))
    return result


# --- per-batch quality counts ---------------------------------------------------------


COUNTS_SCHEMA = (
    "batch_id bigint, rows bigint, invalid_rows bigint, late_rows bigint, "
    "first_ingested_at timestamp, last_ingested_at timestamp"
)


def batch_quality(batch: DataFrame) -> DataFrame:
    """Per load batch in ``batch``: rows, invalid rows, late rows and the ingestion span."""
    valid = F.col("time").isNotNull() & is_valid_price(parse_price_text("priceUsd"))
    day_start = F.lit(BATCH_EPOCH_MS) + F.col("batch_id") * F.lit(MS_PER_DAY)
    late = valid & (F.col("time") < day_start - F.lit(MS_PER_DAY))
    return batch.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~valid, F.lit(1))).alias("invalid_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def quality_counts(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per load batch counts of rows, invalid rows and late rows, as the point stream arrives.

    A streaming aggregation keyed by ``batch_id`` (its state lives in the
    checkpoint) emits the updated batches of every trigger.  They are added to
    ``<output_dir>/counts``, and the last row of a batch holds.
    """
    counts_path = f"{output_dir}/counts"
    updates = batch_quality(read_point_stream(spark, landing, max_files_per_trigger))

    def apply(changed: DataFrame, epoch_id: int) -> None:
        write_epoch(changed, counts_path, epoch_id)

    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(apply), checkpoint_dir)
    return newest_rows(read_epochs(spark, counts_path, COUNTS_SCHEMA), "batch_id")


# --- current price --------------------------------------------------------------------


LATEST_SCHEMA = "asset_id string, ts timestamp, price double, updated_batch bigint"


def latest_prices(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A current-price table: each asset's latest valid time, the highest price there, and when it was set.

    A streaming aggregation per asset keeps the greatest ``(ts, price, -batch_id)``:
    the latest time, the highest price at that time and the first batch that
    brought that pair, which is the batch after which the row stops changing.
    A late point never replaces a later one.  Each trigger's changed assets are
    added to ``<output_dir>/latest``, and the last row of an asset holds.
    """
    latest_path = f"{output_dir}/latest"
    valid = valid_batch_points(read_point_stream(spark, landing, max_files_per_trigger))
    best = valid.groupBy("asset_id").agg(
        F.max(F.struct("ts", "price", (-F.col("batch_id")).alias("neg_batch"))).alias("best")
    ).select("asset_id", "best.ts", "best.price", (-F.col("best.neg_batch")).alias("updated_batch"))

    def apply(changed: DataFrame, epoch_id: int) -> None:
        write_epoch(changed, latest_path, epoch_id)

    run_until_caught_up(best.writeStream.outputMode("update").foreachBatch(apply), checkpoint_dir)
    return newest_rows(read_epochs(spark, latest_path, LATEST_SCHEMA), "asset_id")
