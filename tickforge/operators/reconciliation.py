"""Comparison of two sources of the same price series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_LANDED = "not_landed"
NOT_SERVED = "not_served"
PRICE_DIFFERS = "price_differs"


def price_differences(landed: DataFrame, served: DataFrame, keys: Sequence[str] = ("asset_id",)) -> DataFrame:
    """One row per ``(keys, ts)`` where two clean series differ, with its ``status`` and both prices.

    Both sides are already grouped by ``(keys, ts)``, so the outer join of a hot
    asset spreads over all tasks.
    """
    at = [*keys, "ts"]
    both = landed.select(*at, F.col("price").alias("landed_price")).join(
        served.select(*at, F.col("price").alias("service_price")), at, "full_outer"
    )
    status = (
        F.when(F.col("landed_price").isNull(), NOT_LANDED)
        .when(F.col("service_price").isNull(), NOT_SERVED)
        .when(F.col("landed_price") != F.col("service_price"), PRICE_DIFFERS)
    )
    return both.withColumn("status", status).where("status is not null").select(*at, "status", "landed_price", "service_price")
