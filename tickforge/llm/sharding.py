"""Balanced shards by vector bin packing.

Every shard should hold the same number of bytes, words and rows.  Documents with
equal texts form a group that stays in one shard while it fits.  A group is
placed where the dot product of its sizes with the shard's free room is highest,
largest groups first.

Only groups that are large against a shard are packed one by one.  All others
are packed in a fixed number of bundles, chosen by hash.  The packing list
therefore has a fixed upper length, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.storage import stored

#: Hash bundles per shard.  A group counts as large from the mean bundle size on.
BUNDLES_PER_SHARD = 200
_SIZES = ("bytes", "words", "rows")


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every item; ``sizes`` holds a row per item and a column per dimension."""
    total = np.maximum(sizes.sum(axis=0), 1)
    share = sizes / total
    free = np.full((shards, sizes.shape[1]), 1.0 / shards)
    place = np.zeros(len(sizes), dtype=np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -share.max(axis=1))):
        best = int(np.argmax(free @ share[i]))
        place[i] = best
        free[best] -= share[i]
    return place


def _placements(groups: DataFrame, shards: int, bundle: Column) -> DataFrame:
    """``item, piece, shard`` of every large group, by piece, and of every bundle."""
    spark = groups.sparkSession
    total = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SIZES]).first()
    limits = [max(1, total[c]) / (shards * BUNDLES_PER_SHARD) for c in _SIZES]
    share = F.greatest(*[F.col(c) / F.lit(float(max(1, total[c]))) for c in _SIZES])
    large = F.greatest(*[F.col(c) / F.lit(limit) for c, limit in zip(_SIZES, limits, strict=True)]) > 1
    pieces = F.when(share * shards > 1, F.ceil(share * shards * 2)).otherwise(1).cast("int")
    items = (
        groups.select(F.when(large, F.col("group")).alias("group"), F.when(~large, bundle).alias("bundle"), F.when(large, pieces).otherwise(1).alias("pieces"), *_SIZES)
        .groupBy("group", "bundle", "pieces").agg(*[F.sum(c).alias(c) for c in _SIZES])
        .withColumns({"group": F.coalesce(F.col("group").cast("string"), F.lit("")), "bundle": F.coalesce("bundle", F.lit(-1))})
        .orderBy("group", "bundle").toPandas()
    )
    items = items.loc[items.index.repeat(items["pieces"])].reset_index(drop=True)
    items["piece"] = items.groupby(["group", "bundle"]).cumcount()
    items["shard"] = pack(items[list(_SIZES)].to_numpy(dtype=float) / items[["pieces"]].to_numpy(dtype=float), shards)
    rows = [
        (int(g) if g else None, None if g else int(b), int(n), int(p), int(s))
        for g, b, n, p, s in items[["group", "bundle", "pieces", "piece", "shard"]].itertuples(index=False)
    ]
    return spark.createDataFrame(rows, "group long, bundle long, pieces int, piece int, shard int")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` of every row, with shards equal in bytes, words and rows.

    ``size`` is the number of UTF-8 bytes of the text plus 8.  ``slot`` numbers the
    rows of a shard from 0 without gaps, in order of id inside hash ranges.
    Equal texts share a shard, unless together they exceed the even share of one
    shard; then they are split into pieces.

    A null text counts as empty.  Repeated and null ids are kept and get slots of
    their own.  Other columns are not read.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("bytes"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("words"), F.xxhash64(text).alias("group"),
        ),
        "document-sizes",
    )
    bundles = shards * BUNDLES_PER_SHARD
    groups = rows.groupBy("group").agg(F.sum("bytes").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows"))
    places = _placements(groups, shards, F.pmod("group", F.lit(bundles)))
    whole = F.broadcast(places.where("group is not null").select("group", "pieces").distinct())
    spread = F.pmod(F.xxhash64("id", F.lit("piece")), F.coalesce("pieces", F.lit(1)))
    keyed = rows.join(whole, "group", "left").select(
        "id", "bytes", "text_crc32", spread.cast("int").alias("piece"),
        F.when(F.col("pieces").isNotNull(), F.col("group")).otherwise(F.pmod("group", F.lit(bundles))).alias("item"),
        F.col("pieces").isNotNull().alias("alone"),
    )
    places = places.select(F.coalesce("group", "bundle").alias("item"), F.col("group").isNotNull().alias("alone"), "piece", "shard")
    placed = stored(keyed.join(F.broadcast(places), ["item", "alone", "piece"]).drop("item", "alone", "piece"), "shard-places")
    return _numbered(placed).select(F.col("id").alias(id_col), F.col("bytes").alias("size"), "text_crc32", "shard", "slot")


def _numbered(placed: DataFrame, rows_per_range: int = 20_000) -> DataFrame:
    """Add ``slot``: rows are numbered inside small hash ranges, which start after the ranges before them."""
    most = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    ranges = placed.withColumn("range", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(most // rows_per_range + 1)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("shard", "range").count().select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "range").orderBy("id", "text_crc32")) - 1
    return ranges.withColumn("inside", inside).join(starts, ["shard", "range"]).withColumn("slot", F.col("start") + F.col("inside"))
