"""Raw points to clean series.

A clean series has one row per ``(keys, ts)``: the time is known, the price is a
finite number above zero, and where several raw rows share a key and time --
exact repeats, re-landed rows, revised prices -- the highest price wins.
Invalid prices are dropped, not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.prices import is_valid_price, parse_price_text, price_problem
from tickforge.functions.timekeys import epoch_ms_to_ts, utc_date
from tickforge.operators import sequencing as seq

KEYS = ("asset_id",)


def typed_points(
    raw: DataFrame,
    keys: Sequence[str] = KEYS,
    time_col: str = "time",
    price_col: str = "priceUsd",
) -> DataFrame:
    """Project raw points to ``keys, ts, price``: epoch ms to a timestamp, price text to a double."""
    return raw.select(
        *keys,
        epoch_ms_to_ts(time_col).alias("ts"),
        parse_price_text(price_col).alias("price"),
    )


def valid_prices(typed: DataFrame) -> DataFrame:
    """Keep rows with a known time and a finite price above zero; repeats stay."""
    return typed.where(F.col("ts").isNotNull() & is_valid_price("price"))


def calendar_date(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add the UTC calendar date of ``ts`` (the API's own date text is never used)."""
    return df.select(*keys, "ts", utc_date("ts").alias("date"), "price")


def dedupe_points(valid: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per ``(keys, ts)`` with the highest price.

    A partial (map-side) maximum runs before the shuffle, and the shuffle key
    includes ``ts``, so a hot asset spreads over all reducers.
    """
    return valid.groupBy(*keys, "ts").agg(F.max("price").alias("price"))


def clean_series(
    raw: DataFrame,
    keys: Sequence[str] = KEYS,
    sequencing_bucket_ms: int | None = None,
) -> DataFrame:
    """Raw points to ``keys, ts, date, price``: typed, validated, deduplicated, dated.

    With ``sequencing_bucket_ms`` the deduplication is clustered by
    ``(keys, time bucket)`` and the bucket column is kept, so that numbering and
    row-counted windows that follow need no further shuffle of the full series.
    """
    return clean_typed(typed_points(raw, keys), keys, sequencing_bucket_ms)


def clean_typed(typed: DataFrame, keys: Sequence[str] = KEYS, sequencing_bucket_ms: int | None = None) -> DataFrame:
    """:func:`clean_series` for points that are already typed (``keys, ts, price``)."""
    valid = valid_prices(typed)
    if sequencing_bucket_ms is None:
        return calendar_date(dedupe_points(valid, keys), keys)
    clustered = seq.cluster_by_bucket(valid, keys, "ts", sequencing_bucket_ms)
    # Sorting can spill and serves the numbering too, while an aggregation would hold every (keys, ts) in memory.
    highest_first = Window.partitionBy(*keys, seq.BUCKET).orderBy("ts", F.desc("price"))
    deduped = clustered.withColumn("_before", F.lag("ts").over(highest_first)).where("_before is null or _before < ts")
    return deduped.select(*keys, "ts", utc_date("ts").alias("date"), "price", seq.BUCKET)


def quarantine_bad_points(
    raw: DataFrame, time_col: str = "time", price_col: str = "priceUsd"
) -> DataFrame:
    """Raw rows that cleaning drops, with all their columns and the first rule they break."""
    return raw.withColumn("reason", price_problem(time_col, price_col)).where(
        F.col("reason").isNotNull()
    )


def order_series(clean: DataFrame, keys: Sequence[str] = KEYS, bucket_ms: int = seq.DEFAULT_BUCKET_MS) -> DataFrame:
    """Add each point's 0-based position in its series by time."""
    return seq.drop_helpers(seq.add_positions(clean, keys, "ts", "position", bucket_ms))


def forward_fill_prices(
    raw: DataFrame,
    keys: Sequence[str] = KEYS,
    bucket_ms: int = seq.DEFAULT_BUCKET_MS,
) -> DataFrame:
    """One row per ``(keys, ts)`` of raw points with a known time, valid price or null, and the fill.

    ``price`` is the highest valid price at the key and time (null when none is
    valid); ``filled_price`` carries the latest earlier known price forward
    without limit; leading nulls stay null.
    """
    typed = typed_points(raw, keys).where(F.col("ts").isNotNull())
    valid_price = F.when(is_valid_price("price"), F.col("price"))
    clustered = seq.cluster_by_bucket(typed.withColumn("price", valid_price), keys, "ts", bucket_ms)
    series = clustered.groupBy(*keys, seq.BUCKET, "ts").agg(F.max("price").alias("price"))
    filled = seq.forward_fill(series, "price", "ts", keys, output_col="filled_price", bucket_ms=bucket_ms)
    return seq.drop_helpers(filled).select(*keys, "ts", "price", "filled_price")
