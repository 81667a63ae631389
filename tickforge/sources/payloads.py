"""Stored API responses to typed raw points.

Response bodies are parsed with Spark's VARIANT type (``parse_json``), on the
executors and in the JVM.  A status-200 body that is not JSON fails the job,
as a broken response should; a ``data`` field that is missing, null or not an
array gives no rows; elements of any JSON kind are kept by
:func:`explode_payload` and only objects with a readable price and an integer
time become points in :func:`coerce_points`.  An integer is written without a
decimal point or exponent.  Where an object repeats a key, the last value counts.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickforge.functions.prices import DECIMAL_PATTERN, is_valid_price, trimmed_text
from tickforge.functions.timekeys import epoch_ms_to_ts, utc_date

OK = 200
# Variant type names of JSON numbers, and of JSON integers.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def successful(payloads: DataFrame) -> DataFrame:
    return payloads.where(F.col("http_status") == F.lit(OK))


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


@F.pandas_udf(StringType())
def _last_of_repeated_keys(bodies: pd.Series) -> pd.Series:
    """JSON texts written anew with each key once; anything else raises an error."""
    return bodies.map(lambda body: json.dumps(json.loads(body, parse_constant=_not_json)), na_action="ignore")


def with_json(responses: DataFrame, body_col: str = "body", json_col: str = "_json") -> DataFrame:
    """Replace the body by its parsed form.

    VARIANT refuses objects with repeated keys, so only bodies that it does not take
    go through Python, which tells repeated keys from broken JSON.
    """
    parsed = responses.withColumn(json_col, F.try_parse_json(body_col))
    repaired = F.parse_json(_last_of_repeated_keys(F.when(F.col(json_col).isNull(), F.col(body_col))))
    return parsed.withColumn(json_col, F.coalesce(json_col, repaired)).drop(body_col)


def data_array(parsed: str | Column = "_json") -> Column:
    return F.try_variant_get(parsed, "$.data", "array<variant>")


def explode_payload(payloads: DataFrame) -> DataFrame:
    """One row per element of each status-200 body's ``data`` array, with its index and JSON text."""
    bodies = successful(payloads).select("request_id", "attempt", "asset_id", "body")
    parsed = with_json(bodies).select("request_id", "attempt", "asset_id", F.posexplode(data_array()).alias("element_index", "_el"))
    return parsed.select(
        "request_id",
        "attempt",
        "asset_id",
        F.col("element_index").cast("int"),
        F.to_json("_el").alias("element"),
    )


def _field_kind(el: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(el, path, "variant"))


def element_price(el: Column) -> Column:
    """A JSON number, or a text that reads as a decimal number (white space ignored), as a double."""
    kind = _field_kind(el, "$.priceUsd")
    text = trimmed_text(F.try_variant_get(el, "$.priceUsd", "string"))
    return (
        F.when(kind.rlike(NUMBER_TYPES), F.try_variant_get(el, "$.priceUsd", "double"))
        .when((kind == F.lit("STRING")) & text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )


def element_time(el: Column) -> Column:
    """A JSON integer, or a text of decimal digits, as epoch milliseconds."""
    kind = _field_kind(el, "$.time")
    text = F.try_variant_get(el, "$.time", "string")
    return (
        F.when(kind.rlike(INTEGER_TYPES), F.try_variant_get(el, "$.time", "bigint"))
        .when((kind == F.lit("STRING")) & text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    )


def element_date(el: Column) -> Column:
    return F.when(_field_kind(el, "$.date") == F.lit("STRING"), F.try_variant_get(el, "$.date", "string"))


def coerce_elements(elements: DataFrame, element_col: str = "_el") -> DataFrame:
    """Variant elements to ``time, price, date``; elements without a readable price and time are skipped."""
    el = F.col(element_col)
    return (
        elements.withColumns({"time": element_time(el), "price": element_price(el), "date": element_date(el)})
        .where(F.col("time").isNotNull() & F.col("price").isNotNull())
        .drop(element_col)
    )


def response_elements(responses: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of every response, once for each element of its data array, which is in ``_el``."""
    return with_json(responses.select(*keep, "body")).select(*keep, F.explode(data_array()).alias("_el"))


def coerce_points(payloads: DataFrame) -> DataFrame:
    """Typed points of every status-200 row's elements; zero, negative and non-finite prices are kept."""
    points = coerce_elements(response_elements(successful(payloads), "request_id", "attempt", "asset_id"))
    return points.select("request_id", "attempt", "asset_id", "time", "price", "date")


def chosen_responses(payloads: DataFrame) -> DataFrame:
    """Per request, its status-200 row with the highest attempt (stored copies count once).

    Failed attempts are dropped before the shuffle; the per-request choice is a
    partial aggregation, so each request moves at most one body per task.
    """
    ok = successful(payloads)
    best = ok.groupBy("request_id").agg(
        F.max_by(F.struct("attempt", "asset_id", "body"), "attempt").alias("r")
    )
    return best.select("request_id", "r.attempt", "r.asset_id", "r.body")


def land_payloads(payloads: DataFrame) -> DataFrame:
    """Typed raw points of the chosen response of every request: ``asset_id, time, price, date, request_id``."""
    points = coerce_elements(response_elements(chosen_responses(payloads), "request_id", "asset_id"))
    return points.select("asset_id", "time", "price", "date", "request_id")


def history_points(responses: DataFrame) -> DataFrame:
    """``asset_id, time, price`` of every readable element of the responses' bodies."""
    return coerce_elements(response_elements(responses, "asset_id")).select("asset_id", "time", "price")


def valid_landed_points(landed: DataFrame) -> DataFrame:
    """Landed points as ``asset_id, ts, price`` with a finite price above zero."""
    return landed.where(is_valid_price("price")).select(
        "asset_id", epoch_ms_to_ts("time").alias("ts"), "price"
    )


def payload_fetch_report(payloads: DataFrame) -> DataFrame:
    """Per asset: requests, attempts, failures, unanswered requests, points delivered, empty responses."""
    attempts = payloads.groupBy("request_id", "attempt").agg(
        F.first("asset_id").alias("asset_id"), F.max("http_status").alias("http_status")
    )
    per_request = attempts.groupBy("asset_id", "request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("http_status") != F.lit(OK), F.lit(1))).alias("failed"),
        F.max((F.col("http_status") == F.lit(OK)).cast("int")).alias("answered"),
    )
    requests = per_request.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed_attempts"),
        F.sum(1 - F.col("answered")).alias("unanswered_requests"),
    )
    kind = F.schema_of_variant(F.try_variant_get("_json", "$.data", "variant"))
    no_points = F.when(F.col("_data").isNotNull(), F.size("_data") == 0).otherwise(F.coalesce(kind, F.lit("VOID")) == "VOID")
    readable = F.filter("_data", lambda el: element_price(el).isNotNull() & element_time(el).isNotNull())
    delivered = with_json(chosen_responses(payloads).select("asset_id", "body")).withColumn("_data", data_array())
    delivered = delivered.groupBy("asset_id").agg(
        F.sum(F.when(F.col("_data").isNotNull(), F.size(readable))).alias("points"), F.count_if(no_points).alias("empty_responses")
    )
    return (
        requests.join(delivered, "asset_id", "left")
        .select(
            "asset_id",
            F.col("requests").cast("long"),
            F.col("attempts").cast("long"),
            F.col("failed_attempts").cast("long"),
            F.col("unanswered_requests").cast("long"),
            F.coalesce("points", F.lit(0)).cast("long").alias("points"),
            F.coalesce("empty_responses", F.lit(0)).cast("long").alias("empty_responses"),
        )
    )
