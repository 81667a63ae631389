"""Cleaning jobs over the stored raw points (``price_points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import cleaning, series_reports
from tickforge.operators import sequencing as seq
from tickforge.plans.sqlparts import CLEAN_PREFIX, TYPED_CTE, VALID_CTE, VALID_SQL, PRICE_SQL
from tickforge.session import fresh_job_dir
from tickforge.sinks.writers import write_partitioned_by_key, write_table
from tickforge.sources.tables import PRICE_POINTS_SCHEMA, read_price_points, require_rows

CLEAN_SCHEMA_DDL = "asset_id string, ts timestamp, date date, price double"


def typed_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw points projected to asset, timestamp and numeric price; repeats kept."""
    return cleaning.typed_points(read_price_points(spark, tables_dir))


TYPED_POINTS_SQL = f"WITH {TYPED_CTE}\nSELECT asset_id, ts, price FROM typed"


def valid_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points with a known time and a finite price above zero."""
    return cleaning.valid_prices(cleaning.typed_points(read_price_points(spark, tables_dir)))


VALID_PRICES_SQL = f"WITH {TYPED_CTE},\n{VALID_CTE}\nSELECT asset_id, ts, price FROM valid"


def calendar_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points with their UTC calendar date."""
    return cleaning.calendar_date(valid_prices_job(spark, tables_dir))


CALENDAR_DATE_SQL = f"WITH {TYPED_CTE},\n{VALID_CTE}\nSELECT asset_id, ts, CAST(ts AS DATE) AS date, price FROM valid"


def dedupe_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid point per asset and exact timestamp, highest price."""
    return cleaning.dedupe_points(valid_prices_job(spark, tables_dir))


DEDUPE_POINTS_SQL = f"WITH {TYPED_CTE},\n{VALID_CTE}\nSELECT asset_id, ts, max(price) AS price FROM valid GROUP BY asset_id, ts"


def order_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated points with their 0-based position in time order, output sorted by asset and time."""
    deduped = dedupe_points_job(spark, tables_dir)
    return cleaning.order_series(deduped).select("asset_id", "ts", "price", "position").orderBy("asset_id", "ts")


ORDER_SERIES_SQL = (
    f"WITH {TYPED_CTE},\n{VALID_CTE}\n"
    "SELECT asset_id, ts, price, CAST(row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS BIGINT) AS position\n"
    "FROM (SELECT asset_id, ts, max(price) AS price FROM valid GROUP BY asset_id, ts) ORDER BY asset_id, ts"
)


def forward_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and known time: highest valid price or null, and the price carried forward."""
    return cleaning.forward_fill_prices(read_price_points(spark, tables_dir))


FORWARD_FILL_SQL = f"""WITH {TYPED_CTE},
keyed AS (
    SELECT asset_id, ts, max(CASE WHEN {VALID_SQL.format(p='price')} THEN price END) AS price
    FROM typed WHERE ts IS NOT NULL GROUP BY asset_id, ts
)
SELECT asset_id, ts, price,
    last_value(price IGNORE NULLS) OVER (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_price
FROM keyed"""


def clean_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean series per asset: typed, validated, deduplicated by timestamp (highest price), dated."""
    return cleaning.clean_series(read_price_points(spark, tables_dir))


CLEAN_SERIES_SQL = f"{CLEAN_PREFIX}\nSELECT asset_id, ts, date, price FROM clean"


def quarantine_bad_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, with the first rule each breaks."""
    return cleaning.quarantine_bad_points(read_price_points(spark, tables_dir))


QUARANTINE_BAD_POINTS_SQL = f"""WITH p AS (
    SELECT *, regexp_replace(priceUsd, '^\\s+|\\s+$', '', 'g') AS t, {PRICE_SQL.format(t='priceUsd')} AS v FROM price_points
),
r AS (
    SELECT asset_id, time, priceUsd, date, batch_id, ingested_at,
        CASE WHEN time IS NULL THEN 'time_missing'
             WHEN priceUsd IS NULL OR t = '' THEN 'price_missing'
             WHEN v IS NULL THEN 'price_unreadable'
             WHEN isnan(v) OR NOT isfinite(v) THEN 'price_not_finite'
             WHEN v <= 0 THEN 'price_not_positive' END AS reason
    FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL"""


def clean_points_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whole cleaning job: read raw points with the declared schema, fail when empty,
    write invalid rows with reasons to ``<output_dir>/quarantine`` and the clean series,
    partitioned by asset, to ``<output_dir>/clean`` (both replaced), and return the written table."""
    out = output_dir or fresh_job_dir(spark, "clean_points_load")
    raw = require_rows(read_price_points(spark, tables_dir), "points")
    write_table(cleaning.quarantine_bad_points(raw), f"{out}/quarantine")
    write_partitioned_by_key(cleaning.clean_series(raw), f"{out}/clean", "asset_id", order_col="ts")
    return spark.read.schema(CLEAN_SCHEMA_DDL).parquet(f"{out}/clean").select("asset_id", "ts", "date", "price")


def clean_points_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_points_load(spark, tables_dir)


CLEAN_POINTS_LOAD_SQL = CLEAN_SERIES_SQL


def scan_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw points read with the declared schema; fails when there are none."""
    return require_rows(spark.read.schema(PRICE_POINTS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/price_points.parquet"))


SCAN_POINTS_SQL = "SELECT asset_id, time, priceUsd, date, batch_id, ingested_at FROM price_points"


def resample_interval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly highest clean price and point count per asset."""
    return series_reports.resample_interval(clean_series_job(spark, tables_dir))


RESAMPLE_INTERVAL_SQL = (
    f"{CLEAN_PREFIX}\nSELECT asset_id, date_trunc('hour', ts) AS ts, max(price) AS price, count(*) AS points "
    "FROM clean GROUP BY 1, 2"
)


def fill_calendar_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price per asset and UTC day between its first and last clean day, gaps carried."""
    return series_reports.fill_calendar_gaps(clean_series_job(spark, tables_dir))


FILL_CALENDAR_GAPS_SQL = f"""{CLEAN_PREFIX},
daily AS (SELECT asset_id, date, max(price) AS day_price FROM clean GROUP BY 1, 2),
cal AS (
    SELECT asset_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily GROUP BY asset_id
)
SELECT c.asset_id, c.date,
    last_value(d.day_price IGNORE NULLS) OVER (PARTITION BY c.asset_id ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
    d.day_price IS NULL AS filled
FROM cal c LEFT JOIN daily d ON c.asset_id = d.asset_id AND c.date = d.date"""


def series_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, span and price range of every asset's clean series."""
    return series_reports.series_summary(clean_series_job(spark, tables_dir))


SERIES_SUMMARY_SQL = f"""{CLEAN_PREFIX}
SELECT asset_id, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_min(price, ts) AS first_price, arg_max(price, ts) AS last_price,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM clean GROUP BY asset_id"""


def point_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: what cleaning keeps, drops and merges."""
    return series_reports.point_quality_report(read_price_points(spark, tables_dir))


POINT_QUALITY_REPORT_SQL = f"""WITH g AS (
    SELECT asset_id, time, priceUsd, date, batch_id, ingested_at, count(*) AS c,
        (time IS NOT NULL AND {VALID_SQL.format(p=PRICE_SQL.format(t='priceUsd'))}) AS ok
    FROM price_points GROUP BY ALL
)
SELECT asset_id, sum(c)::BIGINT AS raw_rows, sum(CASE WHEN ok THEN 0 ELSE c END)::BIGINT AS invalid_rows,
    sum(c - 1)::BIGINT AS exact_repeats, sum(CASE WHEN ok THEN c ELSE 0 END)::BIGINT AS valid_rows,
    count(DISTINCT CASE WHEN ok THEN time END)::BIGINT AS clean_rows,
    (sum(CASE WHEN ok THEN c ELSE 0 END) - count(DISTINCT CASE WHEN ok THEN time END))::BIGINT AS merged_rows,
    epoch_ms(min(CASE WHEN ok THEN time END)) AS first_ts, epoch_ms(max(CASE WHEN ok THEN time END)) AS last_ts
FROM g GROUP BY asset_id"""


def approx_active_assets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct assets with a valid point, and exact valid points, per UTC day."""
    return series_reports.active_assets_per_day(valid_prices_job(spark, tables_dir))


def series_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed asset: clean points against the native interval grid."""
    from tickforge.sources.tables import read_assets

    return series_reports.series_gap_report(clean_series_job(spark, tables_dir), read_assets(spark, tables_dir))


SERIES_GAP_REPORT_SQL = f"""{CLEAN_PREFIX},
iv AS (
    SELECT asset_id, interval, CASE interval WHEN 's1' THEN 1000 WHEN 'm5' THEN 300000 WHEN 'm15' THEN 900000
        WHEN 'm30' THEN 1800000 WHEN 'h1' THEN 3600000 WHEN 'h2' THEN 7200000 WHEN 'h6' THEN 21600000
        WHEN 'h12' THEN 43200000 WHEN 'd1' THEN 86400000 END::BIGINT AS ms
    FROM assets
),
st AS (
    SELECT asset_id, epoch_ms(ts) AS t, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY asset_id ORDER BY ts) AS step FROM clean
)
SELECT s.asset_id, iv.interval, count(*)::BIGINT AS points,
    (floor((max(t) - min(t)) / iv.ms) + 1)::BIGINT AS expected_points,
    count(CASE WHEN step > iv.ms THEN 1 END)::BIGINT AS gaps,
    coalesce(max(step), 0)::BIGINT AS longest_step_ms
FROM st s JOIN iv ON s.asset_id = iv.asset_id
WHERE iv.ms IS NOT NULL
GROUP BY s.asset_id, iv.interval, iv.ms"""


def trailing_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw points with a time in the last 365 days before 2026-01-01 (half-open), unchanged."""
    from tickforge.sources.history import trailing_range

    return trailing_range(read_price_points(spark, tables_dir), as_of_ms=1_767_225_600_000, history_days=365)


TRAILING_RANGE_SQL = (
    "SELECT * FROM price_points WHERE time >= 1735689600000 AND time < 1767225600000"
)
