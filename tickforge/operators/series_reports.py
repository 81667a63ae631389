"""Per-series summaries and quality reports.

Every report aggregates partially on the map side before its shuffle, and joins
with the asset listing only after reducing to one row per asset (or per asset
and distinct step), so a hot asset never meets a skewed join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.prices import is_valid_price, parse_price_text
from tickforge.functions.timekeys import MS_PER_HOUR, epoch_ms_to_ts, floor_ts, utc_date
from tickforge.operators import sequencing as seq

KEYS = ("asset_id",)

# Native point intervals of the listing and their lengths in milliseconds.
INTERVAL_MS = {
    "s1": 1_000,
    "m5": 300_000,
    "m15": 900_000,
    "m30": 1_800_000,
    "h1": 3_600_000,
    "h2": 7_200_000,
    "h6": 21_600_000,
    "h12": 43_200_000,
    "d1": 86_400_000,
}


def interval_ms(col: str = "interval"):
    """Interval text to its length in ms; null for an unknown interval."""
    mapping = F.create_map(*[x for k, v in INTERVAL_MS.items() for x in (F.lit(k), F.lit(v).cast("long"))])
    return F.element_at(mapping, F.col(col))


def resample_interval(clean: DataFrame, width_ms: int = MS_PER_HOUR, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per key and aligned UTC bucket with points: highest price and point count."""
    return (
        clean.groupBy(*keys, floor_ts("ts", width_ms).alias("ts"))
        .agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("points"))
    )


def fill_calendar_gaps(clean: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per key and UTC day from its first to its last clean day, gaps carried forward.

    The work is per day, so each key's calendar is bounded by its time span,
    not by how many points it has.
    """
    daily = clean.groupBy(*keys, utc_date("ts").alias("date")).agg(F.max("price").alias("day_price"))
    bounds = daily.groupBy(*keys).agg(F.min("date").alias("_d0"), F.max("date").alias("_d1"))
    calendar = bounds.select(*keys, F.explode(F.sequence("_d0", "_d1", F.expr("INTERVAL 1 DAY"))).alias("date"))
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(daily, on=[*keys, "date"], how="left")
        .select(
            *keys,
            "date",
            F.last("day_price", ignorenulls=True).over(w).alias("price"),
            F.col("day_price").isNull().alias("filled"),
        )
    )


def series_summary(clean: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Size, time span and price range of each clean series."""
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("price", "ts").alias("first_price"),
        F.max_by("price", "ts").alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )


def steps(clean: DataFrame, keys: Sequence[str] = KEYS, chunk_rows: int = seq.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each clean row with ``step_ms``, the time since the previous point of its series (null first)."""
    positioned = seq.add_positions(clean, keys, "ts", "_pos")
    out = seq.windowed(
        positioned,
        keys,
        "ts",
        lambda w: [{"step_ms": F.unix_millis("ts") - F.unix_millis(F.lag("ts", 1).over(w))}],
        lookback=1,
        position_col="_pos",
        chunk_rows=chunk_rows,
    )
    return seq.drop_helpers(out).drop("_pos")


def series_gap_report(clean: DataFrame, assets: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """How far each listed asset's clean series falls short of its native interval grid."""
    per_step = steps(clean, keys).groupBy(*keys, "step_ms").agg(F.count(F.lit(1)).alias("n"))
    span = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.unix_millis(F.min("ts")).alias("_first"),
        F.unix_millis(F.max("ts")).alias("_last"),
    )
    listed = assets.select(*keys, "interval", interval_ms("interval").alias("_iv")).where(F.col("_iv").isNotNull())
    gaps = (
        per_step.join(listed, on=list(keys), how="inner")
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("step_ms") > F.col("_iv"), F.col("n")).otherwise(0)).alias("gaps"),
            F.max("step_ms").alias("longest_step_ms"),
        )
    )
    return (
        span.join(listed, on=list(keys), how="inner")
        .join(gaps, on=list(keys), how="left")
        .select(
            *keys,
            "interval",
            F.col("points").cast("long").alias("points"),
            (F.floor((F.col("_last") - F.col("_first")) / F.col("_iv")) + 1).cast("long").alias("expected_points"),
            F.coalesce(F.col("gaps"), F.lit(0)).cast("long").alias("gaps"),
            F.coalesce(F.col("longest_step_ms"), F.lit(0)).cast("long").alias("longest_step_ms"),
        )
    )


def return_quantiles(
    pct: DataFrame, keys: Sequence[str] = KEYS, quantiles: Sequence[float] = (0.01, 0.5, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Exact count and approximate quantiles of the non-null ``pct_change`` per key (mergeable sketches)."""
    present = pct.where(F.col("pct_change").isNotNull())
    q = F.percentile_approx("pct_change", list(quantiles), accuracy)
    out = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"q{int(round(x * 100)):02d}" for x in quantiles]
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def active_assets_per_day(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day with valid points: approximate distinct assets (HyperLogLog++) and exact point count."""
    return valid.groupBy(utc_date("ts").alias("date")).agg(
        F.greatest(F.approx_count_distinct("asset_id", rsd), F.lit(1)).cast("long").alias("active_assets"),
        F.count(F.lit(1)).alias("valid_points"),
    )


def point_quality_report(raw: DataFrame) -> DataFrame:
    """Per asset: raw, invalid, exactly repeated, valid, clean and merged row counts, and the valid time span."""
    cols = raw.columns
    valid = F.col("time").isNotNull() & is_valid_price(parse_price_text("priceUsd"))
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).withColumn("_valid", valid)
    return (
        groups.groupBy("asset_id")
        .agg(
            F.sum("_c").alias("raw_rows"),
            F.sum(F.when(~F.col("_valid"), F.col("_c")).otherwise(0)).alias("invalid_rows"),
            F.sum(F.col("_c") - 1).alias("exact_repeats"),
            F.count_distinct(F.when(F.col("_valid"), F.col("time"))).alias("clean_rows"),
            F.min(F.when(F.col("_valid"), F.col("time"))).alias("_t0"),
            F.max(F.when(F.col("_valid"), F.col("time"))).alias("_t1"),
        )
        .select(
            "asset_id",
            F.col("raw_rows").cast("long"),
            F.col("invalid_rows").cast("long"),
            F.col("exact_repeats").cast("long"),
            (F.col("raw_rows") - F.col("invalid_rows")).cast("long").alias("valid_rows"),
            F.col("clean_rows").cast("long"),
            (F.col("raw_rows") - F.col("invalid_rows") - F.col("clean_rows")).cast("long").alias("merged_rows"),
            epoch_ms_to_ts("_t0").alias("first_ts"),
            epoch_ms_to_ts("_t1").alias("last_ts"),
        )
    )
