"""The remote price-history service as a Spark source.

* :func:`trailing_range` keeps stored points of the last ``N`` days before a
  fixed ``as_of`` (half-open, so consecutive runs never overlap).
* :func:`plan_history_slices` cuts that range into half-open slices per asset,
  one fetch request each.
* :func:`fetch_history` fetches the planned slices on the executors and returns the
  raw response bodies, which :mod:`tickforge.sources.payloads` parses.
  ``http``/``https`` URLs are fetched with a timeout; a ``file:`` base URL reads
  stored responses from a folder laid out like the service.
* :func:`stored_history` answers the planned slices from a table of stored responses
  instead, with one join; a request without a stored response has status 404.
* :func:`bodies_of_answers` stops the job at the first failed answer.
"""

from __future__ import annotations

import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
OK, NOT_FOUND = 200, 404


def range_start_ms(as_of_ms: int, history_days: int) -> int:
    return int(as_of_ms) - int(history_days) * MS_PER_DAY


def trailing_range(raw: DataFrame, as_of_ms: int, history_days: int, time_col: str = "time") -> DataFrame:
    """Rows whose time lies in ``[as_of - history_days days, as_of)``; the filter reaches the Parquet scan."""
    start = range_start_ms(as_of_ms, history_days)
    return raw.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(int(as_of_ms))))


def plan_history_slices(
    assets: DataFrame, as_of_ms: int, history_days: int, slice_days: int, keys: Sequence[str] = ("asset_id",)
) -> DataFrame:
    """One row per asset and half-open slice ``[start_ms, end_ms)`` covering the trailing range exactly once."""
    if slice_days < 1 or history_days < 1:
        raise ValueError("history_days and slice_days must be at least 1")
    start = range_start_ms(as_of_ms, history_days)
    step = int(slice_days) * MS_PER_DAY
    starts = F.sequence(F.lit(start), F.lit(int(as_of_ms) - 1), F.lit(step))
    return assets.select(*keys, "interval", F.explode(starts).alias("start_ms")).select(
        *keys,
        "interval",
        F.col("start_ms").cast("long"),
        F.least(F.col("start_ms") + F.lit(step), F.lit(int(as_of_ms))).cast("long").alias("end_ms"),
    )


def history_url(base_url: str, asset_id: str, interval: str, start_ms: int, end_ms: int) -> str:
    query = urllib.parse.urlencode({"interval": interval, "start": start_ms, "end": end_ms})
    return f"{base_url.rstrip('/')}/assets/{urllib.parse.quote(asset_id, safe='')}/history?{query}"


def stored_response_path(folder: str, asset_id: str, interval: str, start_ms: int, end_ms: int) -> str:
    """Where a ``file:`` transport keeps the response of one request."""
    name = f"{interval}_{start_ms}_{end_ms}.json"
    return f"{folder.rstrip('/')}/assets/{urllib.parse.quote(asset_id, safe='')}/history/{name}"


def stored_history(slices: DataFrame, responses: DataFrame) -> DataFrame:
    """``asset_id, interval, start_ms, end_ms, http_status, body`` of every planned slice.

    ``responses`` holds one ``body`` per ``request``, the path and query of a slice.
    """
    request = F.concat(
        F.lit("/assets/"), "asset_id", F.lit("/history?interval="), "interval", F.lit("&start="), "start_ms", F.lit("&end="), "end_ms"
    )
    stored = responses.select("request", "body", F.lit(OK).alias("_status"))
    return slices.withColumn("request", request).join(stored, "request", "left").select(
        "asset_id", "interval", "start_ms", "end_ms", F.coalesce("_status", F.lit(NOT_FOUND)).alias("http_status"), "body"
    )


def bodies_of_answers(answers: DataFrame) -> DataFrame:
    """``asset_id, interval, start_ms, end_ms, body`` of every answer; one without status 200 stops the job."""
    message = F.concat(
        F.lit("history request failed with status "), "http_status", F.lit(": "), "asset_id", F.lit(" from "), "start_ms", F.lit(" to "), "end_ms"
    )
    succeeded = F.when(F.col("http_status") == OK, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return answers.where(succeeded).drop("http_status")


def fetch_body(base_url: str, asset_id: str, interval: str, start_ms: int, end_ms: int, timeout_s: float) -> str:
    """The response body of one slice; a failed request or a missing stored response raises its error."""
    if base_url.startswith("file:"):
        folder = urllib.parse.urlparse(base_url).path
        with open(stored_response_path(folder, asset_id, interval, start_ms, end_ms), encoding="utf-8") as stored:
            return stored.read()
    request = urllib.request.Request(
        history_url(base_url, asset_id, interval, start_ms, end_ms), headers={"Accept": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=timeout_s) as response:
        return response.read().decode("utf-8")


def fetch_history(slices: DataFrame, base_url: str, timeout_ms: int = 30_000, requests_at_once: int = 64) -> DataFrame:
    """``asset_id, interval, start_ms, end_ms, body`` of every planned slice, fetched on the executors.

    At most ``requests_at_once`` requests run at a time.  A request that fails stops
    the job after Spark's task retries.  Bodies are fetched once per action, so
    callers store the result before reusing it.
    """
    columns = ["asset_id", "interval", "start_ms", "end_ms"]

    def fetched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                body = fetch_body(base_url, *row, timeout_ms / 1000)
                yield pd.DataFrame([(*row, body)], columns=[*columns, "body"])

    plan = slices.select(*columns).repartition(requests_at_once)
    return plan.mapInPandas(fetched, "asset_id string, interval string, start_ms bigint, end_ms bigint, body string")
