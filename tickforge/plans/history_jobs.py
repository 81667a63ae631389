"""Jobs over the price histories that the remote history service delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.timekeys import epoch_ms_to_ts
from tickforge.operators import cleaning
from tickforge.operators import sequencing as seq
from tickforge.operators.modeling import DEFAULT_MODELS, ModelSpec
from tickforge.operators.reconciliation import price_differences
from tickforge.plans.ingest_jobs import AS_OF_MS, plan_history_slices_job
from tickforge.plans.model_jobs import forecast_from_series
from tickforge.session import fresh_job_dir
from tickforge.sinks.writers import write_table
from tickforge.sources.history import bodies_of_answers, stored_history, trailing_range
from tickforge.sources.payloads import history_points
from tickforge.sources.tables import read_assets, read_history_responses, read_price_points, require_rows

HISTORY_DAYS = 365


def history_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response body of every slice of each asset's past year; a request without an answer stops the job."""
    slices = plan_history_slices_job(spark, tables_dir)
    return bodies_of_answers(stored_history(slices, read_history_responses(spark, tables_dir)))


def _served(bodies: DataFrame) -> DataFrame:
    """The points of response bodies as ``asset_id, ts, price``."""
    return history_points(bodies).select("asset_id", epoch_ms_to_ts("time").alias("ts"), "price")


def fetch_forecast_run(spark: SparkSession, bodies: DataFrame, output_dir: str, models: ModelSpec = DEFAULT_MODELS) -> DataFrame:
    """Fetched response bodies to the test metrics of both tuned model families.

    The points are stored before anything reads them twice, so no slice is fetched
    or parsed again.  The job fails when the service gives no points, when a body is
    not JSON, and when no test rows remain.
    """
    write_table(_served(bodies), f"{output_dir}/points")
    points = require_rows(spark.read.schema("asset_id string, ts timestamp, price double").parquet(f"{output_dir}/points"), "points")
    clean = cleaning.clean_typed(points, sequencing_bucket_ms=seq.DEFAULT_BUCKET_MS)
    return forecast_from_series(spark, clean, output_dir, models=models)


def fetch_forecast_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A year of every asset's history from the service to tuned models and their test metrics."""
    return fetch_forecast_run(spark, history_source_job(spark, tables_dir), fresh_job_dir(spark, "fetch_forecast_run"))


def reconcile_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the past year that only the loader or only the service has, or that have two prices."""
    listed = read_assets(spark, tables_dir).select("asset_id").distinct()
    landed = trailing_range(read_price_points(spark, tables_dir), AS_OF_MS, HISTORY_DAYS).join(listed, "asset_id", "left_semi")
    served = trailing_range(history_points(history_source_job(spark, tables_dir)), AS_OF_MS, HISTORY_DAYS)
    served = served.select("asset_id", epoch_ms_to_ts("time").alias("ts"), "price")
    return price_differences(cleaning.clean_series(landed), cleaning.clean_typed(served))
