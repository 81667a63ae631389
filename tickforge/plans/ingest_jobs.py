"""Ingest jobs: stored API responses to raw points, fetch reports and the request plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import cleaning
from tickforge.plans.sqlparts import CLEAN_PREFIX, TYPED_CTE, VALID_CTE
from tickforge.session import fresh_job_dir
from tickforge.sinks.writers import write_table
from tickforge.sources import payloads as pl
from tickforge.sources.history import plan_history_slices
from tickforge.sources.tables import read_assets, read_payloads, read_price_points

AS_OF_MS = 1_767_225_600_000

# Elements of status-200 bodies whose data field is an array.
ELEMENTS_CTE = """elements AS (
    SELECT p.request_id, p.attempt, p.asset_id, CAST(j.key AS INTEGER) AS element_index, j.value AS e
    FROM payloads p, json_each(p.body, '$.data') j
    WHERE p.http_status = 200 AND json_type(p.body, '$.data') = 'ARRAY'
)"""

# Element fields read as points: a number or decimal text for the price, an integer or digit text for the time.
COERCE_SELECT = r"""CASE WHEN json_type(e, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.time') AS BIGINT)
         WHEN json_type(e, '$.time') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.time'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.time') AS BIGINT) END AS time,
    CASE WHEN json_type(e, '$.priceUsd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.priceUsd') AS DOUBLE)
         WHEN json_type(e, '$.priceUsd') = 'VARCHAR'
              AND regexp_full_match(regexp_replace(json_extract_string(e, '$.priceUsd'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(json_extract_string(e, '$.priceUsd'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN json_extract_string(e, '$.date') END AS date"""

CHOSEN_CTE = """chosen AS (
    SELECT DISTINCT ON (request_id) request_id, attempt FROM payloads WHERE http_status = 200 ORDER BY request_id, attempt DESC
)"""

LANDED_CTE = f"""{ELEMENTS_CTE},
{CHOSEN_CTE},
coerced AS (
    SELECT DISTINCT ON (el.request_id, el.element_index) el.asset_id, el.request_id, el.element_index, {COERCE_SELECT}
    FROM elements el JOIN chosen c ON el.request_id = c.request_id AND el.attempt = c.attempt
),
landed AS (
    SELECT asset_id, time, price, date, request_id FROM coerced WHERE time IS NOT NULL AND price IS NOT NULL
)"""


def explode_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every status-200 response's data array."""
    return pl.explode_payload(read_payloads(spark, tables_dir))


EXPLODE_PAYLOAD_SQL = f"WITH {ELEMENTS_CTE}\nSELECT request_id, attempt, asset_id, element_index, CAST(e AS VARCHAR) AS element FROM elements"


def coerce_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points of the exploded elements that carry a readable price and integer time."""
    return pl.coerce_points(read_payloads(spark, tables_dir))


COERCE_POINTS_SQL = f"""WITH {ELEMENTS_CTE},
c AS (SELECT request_id, attempt, asset_id, {COERCE_SELECT} FROM elements)
SELECT request_id, attempt, asset_id, time, price, date FROM c WHERE time IS NOT NULL AND price IS NOT NULL"""


def land_payloads(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole ingest job: one successful response per request to typed raw points, written (replacing)."""
    out = output_path or f"{fresh_job_dir(spark, 'land_payloads')}/points"
    write_table(pl.land_payloads(read_payloads(spark, tables_dir)), out)
    return spark.read.schema("asset_id string, time bigint, price double, date string, request_id bigint").parquet(out)


def land_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_payloads(spark, tables_dir)


LAND_PAYLOADS_SQL = f"WITH {LANDED_CTE}\nSELECT * FROM landed"


def payload_fetch_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: how its stored history requests fared and how many points they delivered."""
    return pl.payload_fetch_report(read_payloads(spark, tables_dir))


PAYLOAD_FETCH_REPORT_SQL = f"""WITH {LANDED_CTE},
att AS (SELECT DISTINCT request_id, attempt, asset_id, http_status FROM payloads),
req AS (
    SELECT asset_id, request_id, count(*) AS attempts, count(CASE WHEN http_status <> 200 THEN 1 END) AS failed,
        max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS answered
    FROM att GROUP BY ALL
),
ch AS (
    SELECT DISTINCT p.asset_id, p.request_id,
        (json_type(p.body, '$.data') IS NULL OR json_type(p.body, '$.data') = 'NULL'
         OR (json_type(p.body, '$.data') = 'ARRAY' AND json_array_length(p.body, '$.data') = 0)) AS empty
    FROM payloads p JOIN chosen c ON p.request_id = c.request_id AND p.attempt = c.attempt AND p.http_status = 200
)
SELECT r.asset_id, count(*)::BIGINT AS requests, sum(attempts)::BIGINT AS attempts, sum(failed)::BIGINT AS failed_attempts,
    sum(1 - answered)::BIGINT AS unanswered_requests,
    coalesce((SELECT count(*) FROM landed l WHERE l.asset_id = r.asset_id), 0)::BIGINT AS points,
    coalesce((SELECT count(*) FROM ch WHERE ch.asset_id = r.asset_id AND ch.empty), 0)::BIGINT AS empty_responses
FROM req r GROUP BY r.asset_id"""


def merge_point_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-loaded and API points combined into one clean series per asset (highest price per time)."""
    bulk = cleaning.valid_prices(cleaning.typed_points(read_price_points(spark, tables_dir)))
    api = pl.valid_landed_points(pl.land_payloads(read_payloads(spark, tables_dir)))
    return cleaning.calendar_date(cleaning.dedupe_points(bulk.unionByName(api)))


MERGE_POINT_SOURCES_SQL = f"""WITH {TYPED_CTE},
{VALID_CTE},
{LANDED_CTE},
both_sources AS (
    SELECT asset_id, ts, price FROM valid
    UNION ALL
    SELECT asset_id, epoch_ms(time), price FROM landed WHERE isfinite(price) AND price > 0
)
SELECT asset_id, ts, CAST(ts AS DATE) AS date, max(price) AS price FROM both_sources GROUP BY asset_id, ts"""


def plan_history_slices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed asset, 30-day half-open fetch slices of the year before 2026-01-01."""
    return plan_history_slices(read_assets(spark, tables_dir), AS_OF_MS, history_days=365, slice_days=30)


PLAN_HISTORY_SLICES_SQL = """SELECT asset_id, interval, s AS start_ms, least(s + 30 * 86400000::BIGINT, 1767225600000::BIGINT) AS end_ms
FROM assets, unnest(generate_series(1735689600000::BIGINT, 1767225600000::BIGINT - 1, 30 * 86400000::BIGINT)) t(s)"""
