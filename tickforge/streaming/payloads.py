"""Streaming landing of stored API responses.

Responses arrive as files in a landing folder in ``fetched_at`` order.  For each
request only its status-200 response with the highest attempt counts, and a
stored copy counts once, even when a failed attempt and the success arrive in
different micro-batches or a copy arrives after its original.  A status-200
body that is not JSON fails the micro-batch, which stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources import payloads as pl
from tickforge.sources.tables import PAYLOADS_SCHEMA
from tickforge.streaming.points import foreach_batch
from tickforge.streaming.tables import read_if_exists

ACCEPTED_SCHEMA = "request_id bigint, attempt int, epoch bigint"
POINTS_SCHEMA = "asset_id string, time bigint, price double, date string, request_id bigint, attempt int, epoch bigint"


def read_payload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed responses as a stream, with the declared schema."""
    reader = spark.readStream.schema(PAYLOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def ingest_payloads(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land each request's accepted response as raw points, exactly once across restarts.

    Per micro-batch: the best status-200 response of every request in the batch
    is accepted when no earlier micro-batch accepted the same or a higher
    attempt; its points go to ``<output_dir>/points/epoch=<n>`` and the
    acceptance to ``<output_dir>/accepted/epoch=<n>`` (both rewritten on
    replay, and a replay ignores its own earlier write).  The returned table
    keeps the points of each request's highest accepted attempt.
    """
    accepted_path = f"{output_dir}/accepted"
    points_path = f"{output_dir}/points"

    def step(batch: DataFrame, epoch_id: int) -> None:
        best = pl.chosen_responses(batch)
        earlier = read_if_exists(spark, accepted_path, ACCEPTED_SCHEMA)
        if earlier is not None:
            prior = (
                earlier.where(F.col("epoch") != F.lit(epoch_id))
                .groupBy("request_id")
                .agg(F.max("attempt").alias("_prior"))
            )
            best = best.join(prior, "request_id", "left").where(
                F.col("_prior").isNull() | (F.col("attempt") > F.col("_prior"))
            ).drop("_prior")
        best = best.checkpoint(eager=True)
        points = pl.coerce_elements(
            pl.response_elements(best, "request_id", "attempt", "asset_id")
        )
        points.select("asset_id", "time", "price", "date", "request_id", "attempt").write.mode("overwrite").parquet(
            f"{points_path}/epoch={epoch_id}"
        )
        best.select("request_id", "attempt").write.mode("overwrite").parquet(f"{accepted_path}/epoch={epoch_id}")

    foreach_batch(read_payload_stream(spark, landing, max_files_per_trigger), step, checkpoint_dir)
    return landed_points(spark, output_dir)


def landed_points(spark: SparkSession, output_dir: str) -> DataFrame:
    """The landed points of each request's highest accepted attempt."""
    accepted = spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{output_dir}/accepted")
    final = accepted.groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    points = spark.read.schema(POINTS_SCHEMA).parquet(f"{output_dir}/points")
    return points.join(final, ["request_id", "attempt"], "left_semi").select(
        "asset_id", "time", "price", "date", "request_id"
    )
