"""Exact near-duplicate components by word-shingle Jaccard similarity.

Two texts link when the Jaccard similarity of their sets of distinct word
shingles reaches a threshold.  Prefix filtering finds the pairs: with all sets in
one common token order, two sets that link share at least ``k`` tokens inside
their first ``n - ceil(t * n) + k`` tokens, for any ``k``.  A text whose prefix
holds frequent tokens would meet many candidates, so its prefix is lengthened and
``k`` raised with the expected number of candidates.

The steps:

1. Texts with equal sets form one class.  Everything after works on classes.
2. A class whose prefix has fewer than ``k`` tokens in common with any other class
   cannot link.  Most texts of a clean corpus leave here.
3. Tokens of the remaining classes are ordered from rare to frequent, and the
   adaptive prefixes are taken.
4. Each class is verified against the most central classes that it shares prefix
   tokens with.  This joins large groups of near copies without forming their pairs.
5. Classes of different components that still share enough prefix tokens are
   compared, one class against a block of classes at a time.  A block holds classes
   of many small components, and a task reports only links that join components
   which its earlier links have not joined.

Every comparison that could add a link between components is made, so the
components are exact, up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.bytehash import shingle_set
from tickforge.llm.components import connected_components
from tickforge.llm.storage import stored

#: Classes of a block, and classes that one task compares with it.
BLOCK = 1_024
#: Class ids up to which they are sent to every executor (40 MB) to pick documents; beyond, the join shuffles.
MOST_SENT_IDS = 5_000_000
#: Central classes that a class is verified against before components are compared.
CENTRES = 3
#: Token sets that leave a Python worker at once.
_SETS_AT_ONCE = 500


def _set_id(tokens: np.ndarray) -> int:
    """Hash of a sorted token set."""
    if not len(tokens):
        return 0
    spread = np.bitwise_xor.reduce(tokens * np.uint64(0x9E3779B97F4A7C15)) ^ np.add.reduce(tokens ^ (tokens >> np.uint64(7)))
    return int((spread + np.uint64(len(tokens))).astype(np.int64))


def _first_match(n: np.ndarray | int):
    """Prefix tokens that must be shared in the first filter."""
    return 1 + n // 24


def shingle_classes(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``id, n_shingles, set_id`` of every row; rows with equal shingle sets share ``set_id``."""

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # One set at a time: a batch of long texts has far more shingles than text.
            found = [(len(s), _set_id(s)) for s in (shingle_set(t, width) for t in frame["text"])]
            yield pd.DataFrame({"id": frame["id"], "n_shingles": [n for n, _ in found], "set_id": [name for _, name in found]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(profile, "id long, n_shingles long, set_id long")


def _prefix_tokens(docs: DataFrame, text_col: str, width: int, percent: int) -> DataFrame:
    """``token, set_id, known`` of the hash-ordered prefixes.

    Tokens that several sets of one batch share are combined there: the batch
    sends one row for the token, and each set's number of such tokens as ``known``.
    """

    def prefixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = (shingle_set(t, width) for t in frame["text"].drop_duplicates())
            kept = {_set_id(s): s[: len(s) + (-percent * len(s)) // 100 + _first_match(len(s))].copy() for s in sets if len(s)}
            if not kept:
                continue
            ids, cut = np.fromiter(kept, dtype=np.int64), list(kept.values())
            owner = np.repeat(np.arange(len(ids)), [len(c) for c in cut])
            token, first, inverse, count = np.unique(
                np.concatenate(cut), return_index=True, return_inverse=True, return_counts=True
            )
            known = np.bincount(owner[count[inverse] > 1], minlength=len(ids))
            lone = count == 1
            signal = np.zeros(int((~lone).sum()), dtype=np.int64)
            yield pd.DataFrame(
                {
                    "token": np.concatenate([token[lone], token[~lone], ids[known > 0].view(np.uint64)]).view(np.int64),
                    "set_id": np.concatenate([ids[owner[first[lone]]], signal, ids[known > 0]]),
                    "known": np.concatenate([np.zeros(len(token), dtype=np.int64), known[known > 0]]).astype(np.int32),
                }
            )

    return docs.select(F.col(text_col).alias("text")).mapInPandas(prefixes, "token long, set_id long, known int")


def _linkable(prefixes: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes with enough prefix tokens that another class also has."""
    owners = F.count("*").over(Window.partitionBy("token"))
    met = (
        prefixes.withColumn("met", F.when(F.col("known") > 0, F.col("known")).otherwise((owners > 1).cast("int")))
        .where("met > 0 and set_id <> 0")
        .groupBy("set_id")
        .agg(F.sum("met").alias("met"))
    )
    return met.join(classes, "set_id").where(F.col("met") >= 1 + F.expr("n_shingles div 24")).select("set_id", "id")


def _token_sets(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``set_id, n, tokens`` of the chosen classes, read again from one document of each."""

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), _SETS_AT_ONCE):
                tokens = [shingle_set(t, width) for t in frame["text"].iloc[at : at + _SETS_AT_ONCE]]
                out = {"set_id": [_set_id(s) for s in tokens], "n": [len(s) for s in tokens], "tokens": [s.view(np.int64) for s in tokens]}
                yield pd.DataFrame(out)

    ids = chosen.select("id")
    ids = F.broadcast(ids) if chosen.count() <= MOST_SENT_IDS else ids
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(ids, "id", "left_semi")
    return rows.select("text").mapInPandas(sets, "set_id long, n long, tokens array<long>").dropDuplicates(["set_id"])


def _adaptive_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``token, set_id, k, weight``: the prefixes from rare to frequent tokens.

    A set that links shares ``percent`` of its tokens, so sets with fewer tokens
    that any other set has leave here.  ``k`` is how many prefix tokens a partner
    must share; it grows with the logarithm of the candidates that the plain
    prefix would meet.  ``weight`` is how frequent the tokens of the set are on
    average: highest in the middle of a group of near copies.
    """
    each = sets.select("set_id", "n", F.explode("tokens").alias("token"))
    owners = each.groupBy("token").agg(F.count("*").alias("owners")).where("owners > 1")
    held = (
        each.join(owners, "token")
        .groupBy("set_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("owners", "token"))).alias("held"), F.sum("owners").alias("total"))
        .where(F.size("held") * 100 >= percent * F.col("n"))
    )
    plain = F.expr(f"cast(size(held) - ceil(n * {percent} / 100.0D) + 1 as int)")
    met = F.aggregate(F.slice("held", 1, plain), F.lit(0).cast("long"), lambda total, x: total + x["owners"] - 1)
    return (
        held.withColumn("k", F.least(F.expr("1 + n div 8"), F.ceil(F.log2(1 + met))).cast("int"))
        .withColumn("token", F.explode(F.slice("held.token", 1, plain + F.col("k") - 1)))
        .select("token", "set_id", "k", (F.col("total") / F.col("n")).alias("weight"))
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the threshold."""
    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("sizes"))
        .where(F.col("common") * 100 >= percent * (F.col("sizes") - F.col("common")))
        .select("a", "b")
    )


def _central_links(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links of each class to the central classes that share most of its prefix tokens."""
    centre = (
        prefixes.groupBy("token")
        .agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("centre"), F.count("*").alias("n_sets"))
        .where("n_sets > 1").drop("n_sets")
    )
    shared = prefixes.join(centre, "token").where("set_id <> centre").groupBy("set_id", "centre").count()
    ranked = shared.withColumn("place", F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("count"), "centre")))
    return _verified(ranked.where(F.col("place") <= CENTRES).select(F.col("set_id").alias("a"), F.col("centre").alias("b")), sets, percent)


def _links_across(prefixes: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links between classes of different components, found against blocks of classes.

    Components with the same most frequent token form a neighbourhood, which is cut
    into blocks.  A class asks the blocks where a larger component has enough of its
    tokens.  Only tokens that meet in several components are joined.
    """
    sized = parts.join(parts.groupBy("component").agg(F.count("*").alias("size")), "component")
    known = prefixes.join(sized, "set_id")
    mixed = known.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("owners"))
    known = stored(known.join(mixed.where("x < y").select("token", "owners"), "token"), "mixed-tokens")
    hubs = known.groupBy("component").agg(F.max(F.struct("owners", "token"))["token"].alias("hub"))
    placed = known.select("set_id", "component", "size").distinct().join(hubs, "component")
    near = placed.groupBy("hub").agg(F.expr(f"cast(ceil(count(*) / {BLOCK}.0D) as long)").alias("blocks"))
    placed = placed.join(near, "hub").withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)")).drop("blocks")
    placed = stored(placed, "class-blocks")
    rank = F.struct("size", "component")
    known = known.select("token", "set_id", "k").join(placed, "set_id")
    asking = known.select("token", "set_id", "k", rank.alias("from"))
    asked = known.groupBy("token", "hub", "block").agg(F.min("k").alias("least_k"), F.max(rank).alias("to"))
    tasks = stored(
        asking.join(asked, "token").where(F.col("from") < F.col("to"))
        .groupBy("set_id", "hub", "block").agg(F.count("*").alias("met"), F.min("k").alias("k"), F.min("least_k").alias("least_k"))
        .where("met >= least(k, least_k)").select("set_id", "hub", "block"),
        "block-comparisons",
    )
    turns = tasks.groupBy("hub", "block").agg(F.expr(f"cast(ceil(count(*) / {BLOCK}.0D) as long)").alias("turns"))
    held = placed.select("set_id", "component").join(sets.select("set_id", "tokens"), "set_id")
    questions = tasks.join(turns, ["hub", "block"]).withColumn("turn", F.expr("pmod(xxhash64(set_id), turns)")).drop("turns").join(held, "set_id")
    questions = questions.select("hub", "block", "turn", "set_id", "component", "tokens").toDF("to_hub", "to_block", "to_turn", "asker", "own", "asker_tokens")
    members = placed.drop("component").join(turns, ["hub", "block"]).withColumn("turn", F.explode(F.expr("sequence(0L, turns - 1)")))
    members = members.select("hub", "block", "turn", "set_id").join(held, "set_id")

    def compare(asked_frame: pd.DataFrame, asking_frame: pd.DataFrame) -> pd.DataFrame:
        found, above = [], {}

        def top(component: int) -> int:
            while component in above:
                component = above[component]
            return component

        if len(asked_frame) and len(asking_frame):
            sizes = asked_frame["tokens"].map(len).to_numpy()
            tokens = np.concatenate(asked_frame["tokens"].to_numpy())
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            ids, components = asked_frame["set_id"].to_numpy(), asked_frame["component"].to_numpy()
            for set_id, own, mine in asking_frame[["asker", "own", "asker_tokens"]].itertuples(index=False):
                start = np.searchsorted(tokens, mine, "left")
                many = np.searchsorted(tokens, mine, "right") - start
                met = np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())
                common = np.bincount(owner[met], minlength=len(sizes))
                hit = np.flatnonzero(100 * common >= percent * (sizes + len(mine) - common))
                for component, place in zip(*(x.tolist() for x in np.unique(components[hit], return_index=True)), strict=True):
                    if top(component) != top(own):
                        above[top(component)] = top(own)
                        found.append((set_id, ids[hit[place]]))
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    asked_blocks, asking_blocks = members.groupBy("hub", "block", "turn"), questions.groupBy("to_hub", "to_block", "to_turn")
    return asked_blocks.cogroup(asking_blocks).applyInPandas(compare, "a long, b long")


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """``id_col, n_shingles, component_id`` of every row of ``docs``.

    Words are runs of bytes other than ASCII white space, with A-Z read as a-z.
    ``n_shingles`` counts the distinct ``width``-word windows; a shorter text has
    its whole word sequence as the only one.  Texts link when their shared
    shingles are at least ``percent`` in a hundred of their united shingles.
    ``component_id`` is the smallest id that links reach, the row's own included.

    A null, empty or blank text has no shingles and links with nothing.  Rows
    with repeated ids are kept, each with the result of its own text.  A row with
    a null id takes the smallest id of its component, or null.  Other columns of
    ``docs`` are not read.  An empty table gives an empty result.
    """
    members = stored(shingle_classes(docs, id_col, text_col, width), "shingle-classes")
    classes = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    chosen = stored(_linkable(_prefix_tokens(docs, text_col, width, percent), classes), "linkable-classes")
    sets = stored(_token_sets(docs, chosen, id_col, text_col, width), "token-sets")
    prefixes = stored(_adaptive_prefixes(sets, percent), "prefix-tokens")
    central = stored(_central_links(prefixes, sets, percent), "central-links")
    parts = connected_components(central).withColumnRenamed("node", "set_id")
    every = stored(
        prefixes.select("set_id").distinct().join(parts, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("component")),
        "class-components",
    )
    across = _links_across(prefixes, sets, every, percent)
    stars = every.where("set_id <> component").select(F.col("set_id").alias("a"), F.col("component").alias("b"))
    reached = connected_components(stars.union(across)).withColumnRenamed("node", "set_id")
    labelled = members.where("n_shingles > 0").join(reached, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = labelled.join(smallest, "component").select("id", "n_shingles", "component_id")
    alone = members.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", id_col)
