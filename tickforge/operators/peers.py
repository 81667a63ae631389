"""Assets whose returns move together.

Every pair of assets needs its own correlation, because each pair shares its own
days.  Assets are dealt into blocks of bounded size.  A task takes two blocks as
matrices of assets by days, and a few matrix products give all sums of their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Share of a sum of squares below which the spread around the mean loses too many digits.
_NOISE = 1e-4
_PAIRS = "asset_id string, peer_id string, shared_days long, correlation double"


def daily_returns(clean: DataFrame) -> DataFrame:
    """``asset_id, day, change``: the fractional change of each day's last price since the day before.

    ``day`` counts from 1970-01-01.  A day without a price on the day before has no row.
    """
    last = clean.groupBy("asset_id", F.unix_date("date").alias("day")).agg(F.max_by("price", "ts").alias("price"))
    before = Window.partitionBy("asset_id").orderBy("day")
    rows = last.withColumn("change", F.when(F.lag("day").over(before) == F.col("day") - 1, F.col("price") / F.lag("price").over(before) - 1))
    return rows.where("change is not null").select("asset_id", "day", "change")


def _matrices(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which asset has a return on which day, and the returns less each asset's median, which no outlier moves."""
    known, change = np.zeros((len(series), len(days))), np.zeros((len(series), len(days)))
    for i, (at, values) in enumerate(zip(series["day"], series["change"], strict=True)):
        columns = np.searchsorted(days, at)
        known[i, columns], change[i, columns] = 1, values - np.median(values)
    return known, change


def _pair_correlations(left: pd.DataFrame, right: pd.DataFrame, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and correlation of each left with each right asset; NaN where a pair doesn't count."""
    days = np.unique(np.concatenate([*left["day"], *right["day"]]))
    (known_l, change_l), (known_r, change_r) = _matrices(left, days), _matrices(right, days)
    shared = known_l @ known_r.T
    n = np.maximum(shared, 1)
    sum_l, sum_r = change_l @ known_r.T, known_l @ change_r.T
    square_l, square_r = change_l**2 @ known_r.T, known_l @ (change_r**2).T
    spread_l, spread_r = square_l - sum_l**2 / n, square_r - sum_r**2 / n
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (change_l @ change_r.T - sum_l * sum_r / n) / np.sqrt(spread_l * spread_r)
    found[shared < min_days] = np.nan
    unsure = (shared >= min_days) & ((spread_l <= _NOISE * square_l) | (spread_r <= _NOISE * square_r))
    for i, j in np.argwhere(unsure):
        both = (known_l[i] > 0) & (known_r[j] > 0)
        a, b = change_l[i, both], change_r[j, both]
        found[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return shared, np.clip(found, -1, 1)


def closest_peers(returns: DataFrame, count: int = 5, min_days: int = 30, block_assets: int = 256) -> DataFrame:
    """``asset_id, peer_rank, peer_id, shared_days, correlation``: the ``count`` most correlated others of each asset.

    ``returns`` is a stored table with the columns of :func:`daily_returns`.  A pair counts
    if both assets have returns on ``min_days`` or more common days and neither's are all
    equal there.  Equal correlations, to 12 decimals, are ranked by ``peer_id``.
    """
    series = returns.groupBy("asset_id").agg(F.collect_list(F.struct("day", "change")).alias("rows"), F.min("change").alias("low"), F.max("change").alias("high"))
    series = series.where((F.size("rows") >= min_days) & (F.col("low") < F.col("high")))
    blocks = max(1, math.ceil(returns.select("asset_id").distinct().count() / block_assets))
    dealt = series.select("asset_id", F.col("rows.day").alias("day"), F.col("rows.change").alias("change"), F.pmod(F.xxhash64("asset_id"), F.lit(blocks)).alias("block"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def pairs(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        first, second = key
        left, right = frame[frame["block"] == first], frame[frame["block"] == second]
        if left.empty or right.empty:
            return pd.DataFrame(columns=["asset_id", "peer_id", "shared_days", "correlation"])
        shared, found = _pair_correlations(left, right, min_days)
        if first == second:
            found[np.tril_indices(len(found))] = np.nan
        i, j = np.nonzero(~np.isnan(found))
        a, b = left["asset_id"].to_numpy()[i], right["asset_id"].to_numpy()[j]
        return pd.DataFrame({
            "asset_id": np.concatenate([a, b]), "peer_id": np.concatenate([b, a]),
            "shared_days": np.tile(shared[i, j].astype("int64"), 2), "correlation": np.tile(found[i, j], 2),
        })

    both = dealt.groupBy(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    order = Window.partitionBy("asset_id").orderBy(F.round("correlation", 12).desc(), "peer_id")
    ranked = both.applyInPandas(pairs, _PAIRS).withColumn("peer_rank", F.row_number().over(order))
    return ranked.where(F.col("peer_rank") <= count).select("asset_id", "peer_rank", "peer_id", "shared_days", "correlation")
