"""Mixing corpus sources to target weights, by budgets handed down a tree.

The tree has one level per column, for instance domain, language and source.  A
token budget enters at the root, and every node shares its budget among its
children by weight.  A child that cannot use its share, because its texts would
have to be repeated too often, leaves the rest to its siblings.  A shortage only
reaches the next level up when all siblings together are short.

Every leaf then reads its documents in a seeded order, epoch after epoch, until
its budget is full.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.storage import stored


def _shared_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget`` to the nodes: the parents' ``given`` by weight, at most ``room`` each.

    Children fill up in order of room per weight.  What is left for each one and
    those after it, by weight, rises while children fill up and falls after the
    first that does not, so its highest value is the budget per weight.
    """
    order = Window.partitionBy(*parent).orderBy("fill", "node")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        nodes.withColumn("fill", F.col("room") / F.col("weight")).withColumn("level", level)
        .withColumn("level", F.max("level").over(Window.partitionBy(*parent)))
        .withColumn("budget", F.least("room", F.col("level") * F.col("weight")))
        .drop("fill", "level")
    )


def _nodes(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Column], depth: int) -> DataFrame:
    """The nodes of one level by path, with their ``tokens`` and ``weight``."""
    nodes = leaves.groupBy(*[f"mix_{name}" for name in levels[: depth + 1]]).agg(F.sum("tokens").alias("tokens"))
    named = nodes.withColumns({name: F.col(f"mix_{name}") for name in levels[: depth + 1]})
    weight = F.greatest(F.coalesce(weights[depth].cast("double"), F.lit(0.0)), F.lit(1e-9))
    return named.withColumn("weight", weight).drop(*levels)


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Column], budget: Column, max_epochs: float) -> DataFrame:
    """``leaves``, which have a column ``mix_<level>`` for each level and ``tokens``, with their ``budget``."""
    given = leaves.agg(F.least(budget, F.sum("tokens") * max_epochs).alias("given"))
    parent: list[str] = []
    for depth, level in enumerate(levels):
        nodes = _nodes(leaves, levels, weights, depth).withColumn("room", F.col("tokens") * max_epochs).drop("tokens")
        nodes = nodes.join(given, parent) if parent else nodes.join(F.broadcast(given))
        given = _shared_out(nodes.withColumn("node", F.col(f"mix_{level}")), parent or [F.lit(0)])
        parent = [*parent, f"mix_{level}"]
        given = given.select(*parent, F.col("budget").alias("given"))
    return leaves.join(given.withColumnRenamed("given", "budget"), parent)


def mix_sources(
    docs: DataFrame, levels: dict[str, Column], weights: Sequence[Column], budget: float | None = None,
    id_col: str = "doc_id", text_col: str = "text", max_epochs: int = 4, seed: int = 17,
) -> DataFrame:
    """The rows of ``docs`` that fill the budget, with ``mix_epoch``, ``mix_tokens`` and a struct ``mix_leaf``.

    ``levels`` names the columns of the tree from the root down, and ``weights``
    gives the weight of a node at each level, from the columns of ``levels`` down to
    it and its ``tokens``.  A weight that is null or not above zero counts as the
    smallest positive one.  ``budget`` is in words; null stands for the smallest
    budget by which every leaf is read at least once, up to the limit of epochs.

    A row comes once for each epoch that reaches it.  The last document of a leaf
    may exceed its budget.  Null level values form a node of their own.  Null and
    blank texts have no words; they come in each full epoch.  Repeated and null
    ids are rows like others.  All columns of ``docs`` stay, but for those already
    named like a new one.
    """
    names = [f"mix_{name}" for name in levels]
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long")
    node = [F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in zip(names, levels.values(), strict=True)]
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    own = F.struct(*[docs[c] for c in docs.columns if c not in ("mix_epoch", "mix_tokens", "mix_leaf")])
    keyed = docs.select(own.alias("row"), words.alias("tokens"), F.struct(*node).alias("leaf"), place.alias("place"))
    narrow = stored(keyed.select("leaf.*", "tokens", "place"), "mix-rows")

    totals = narrow.groupBy(*names).agg(F.sum("tokens").cast("double").alias("tokens"), F.count("*").alias("rows"))
    leaves = stored(totals, "mix-leaves")
    wanted = _least_full_budget(leaves, list(levels), weights, max_epochs) if budget is None else F.lit(float(budget))
    budgets = leaf_budgets(leaves, list(levels), weights, wanted, max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.col("budget") / F.col("tokens")).otherwise(F.lit(1.0))
    near = F.round(epochs)
    epochs = F.when(F.abs(epochs - near) < 1e-9, near).otherwise(epochs)
    budgets = stored(
        budgets.withColumn("full", F.floor(epochs).cast("int")).withColumn("rest", (epochs - F.floor(epochs)) * F.col("tokens"))
        .withColumn("bins", F.expr("cast(1 + rows div 1000 as long)")),
        "mix-budgets",
    )
    cuts = _partial_epoch_cuts(narrow, budgets, names)
    plan = stored(budgets.join(cuts, names, "left").select(F.struct(*names).alias("leaf"), "full", "cut"), "mix-plan")
    reads = F.col("full") + F.coalesce((F.col("place") <= F.col("cut")).cast("int"), F.lit(0))
    read = keyed.join(plan, "leaf").withColumn("reads", reads).where("reads > 0")
    epoch = F.explode(F.sequence(F.lit(0), F.col("reads") - 1))
    return read.select("row.*", F.col("tokens").alias("mix_tokens"), F.col("leaf").alias("mix_leaf"), epoch.alias("mix_epoch"))


def _least_full_budget(leaves: DataFrame, levels: list[str], weights: Sequence[Column], max_epochs: float) -> Column:
    """The smallest budget by which every leaf is read at least once.

    From the leaves up: the child that needs the most for its weight sets the level to
    which its siblings fill up as well, as far as their epochs allow.
    """
    paths = [[f"mix_{name}" for name in levels[: depth + 1]] for depth in range(len(levels))]
    needed = leaves.select(*paths[-1], F.col("tokens").alias("needed"))
    for depth in reversed(range(len(levels))):
        parent = paths[depth][:-1]
        nodes = _nodes(leaves, levels, weights, depth).join(needed, paths[depth])
        level = F.max(F.col("needed") / F.col("weight")).over(Window.partitionBy(*(parent or [F.lit(0)])))
        filled = nodes.withColumn("filled", F.least(F.col("tokens") * max_epochs, level * F.col("weight")))
        needed = filled.groupBy(*parent).agg(F.sum("filled").alias("needed"))
    return F.lit(float(needed.first()["needed"] or 0.0))


def _partial_epoch_cuts(narrow: DataFrame, budgets: DataFrame, names: list[str]) -> DataFrame:
    """``names, cut``: the last place in the seeded order that the unfinished epoch reads.

    Token sums of small ranges of the order find the range that holds the cut, and
    only its rows are summed one by one.
    """
    partial = budgets.where("rest > 0").select(*names, "rest", "bins")
    width = F.expr("cast(18446744073709551616 / bins as double)")
    ranged = narrow.join(partial, names).withColumn("range", F.floor((F.col("place").cast("double") + F.lit(2.0**63)) / width))
    order = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("sum"))
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(order), F.lit(0)))
    last = sums.where("before < rest and before + sum >= rest").select(*names, "range", "before")
    inside = Window.partitionBy(*names).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    read = ranged.join(last, [*names, "range"]).withColumn("so_far", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    return read.where("so_far < rest").groupBy(*names).agg(F.max("place").alias("cut"))
