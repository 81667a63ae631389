"""A dataset manifest: one hash tree over all documents, with a proof for each.

Every document is a leaf.  The leaves of a group, for instance of a source, form a
tree in order of their ids, and the roots of the groups form a tree of their own.
A node is the hash of up to ``FANOUT`` neighbouring nodes.  Whoever holds the root
can check a single document from its siblings on the way up.

A level needs no grouping.  The first leaf under a node carries the node's hash, so
the nodes beside it lie a fixed number of rows away, and lag and lead columns fetch
them.  The place in the run and the length of the run mask those that do not belong
to it.  Blocks of ``FANOUT ** LEVELS`` leaves are independent up to their common
ancestor, so one shuffle serves several levels and a large group spreads over many
tasks.  The ancestors are the leaves of the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.storage import stored

FANOUT = 3
#: Levels that one pass builds; a block has ``FANOUT ** LEVELS`` leaves.
LEVELS = 6
_BLOCK = FANOUT**LEVELS


def row_digest(values: Sequence[Column]) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position`` and ``size`` within their ``group``.

    The rows are written in order, so a row's place in its file and the row counts of
    the files before it give its position.
    """
    keys = ["group", *order]
    files = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), "manifest-rows")
    placed = files.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    parts = placed.groupBy("group", "file").agg(F.count("*").alias("n"), F.min("row").alias("first"), F.min(F.struct(*order)).alias("start"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(group.orderBy("start", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("group", "file", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return placed.join(starts, ["group", "file"]).withColumn("position", F.col("row") + F.col("shift")).drop("file", "row", "shift")


def _pass(nodes: DataFrame) -> DataFrame:
    """Add the ``siblings`` of each of the next ``LEVELS`` levels and the hash ``top`` of the block, on its first row.

    A level's siblings are a struct of the hashes ``before`` and ``after`` the node, each
    joined to one text.  A group that has only one node left gets no more levels.
    """
    order = Window.partitionBy("group", "block").orderBy("position")
    rows = nodes.withColumn("block", F.expr(f"position div {_BLOCK}")).withColumn("top", F.col("digest"))
    levels = []
    for level in range(LEVELS):
        step = FANOUT**level
        count, index = F.ceil(F.col("size") / step), F.expr(f"position div {step}")
        slot, above = index % FANOUT, count > 1
        length = F.least(F.lit(FANOUT), count - index + slot)

        def beside(offset: int, top: Column = F.col("top"), step: int = step, slot: Column = slot, length: Column = length) -> Column:
            found = F.lag(top, -offset * step).over(order)
            return F.when((slot + offset >= 0) & (slot + offset < length), found).otherwise("")

        before = F.concat(*[beside(k) for k in range(1 - FANOUT, 0)])
        after = F.concat(*[beside(k) for k in range(1, FANOUT)])
        levels.append(f"level{level}")
        rows = rows.withColumn(levels[-1], F.when(F.col("top").isNotNull() & above, F.struct(before.alias("before"), after.alias("after"))))
        parent = F.when(above, F.sha2(F.concat("top", f"level{level}.after"), 256)).otherwise(F.col("top"))
        rows = rows.withColumn("top", F.when(F.col("position") % (step * FANOUT) == 0, parent))
    carried = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    siblings = F.array_compact(F.array(*[F.last(name, ignorenulls=True).over(carried) for name in levels]))
    return rows.withColumn("siblings", siblings).drop(*levels)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The passes over ``nodes`` from the leaves up, and the last hash of each group as ``group, digest``."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    passes = []
    while True:
        passes.append(stored(_pass(nodes), "manifest-levels"))
        nodes = passes[-1].where(F.col("position") % _BLOCK == 0).select(
            "group", F.col("block").alias("position"), F.ceil(F.col("size") / _BLOCK).alias("size"), F.col("top").alias("digest")
        )
        largest = -(-largest // _BLOCK)
        if largest <= 1:
            return passes, nodes.select("group", "digest")


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the siblings of all levels and the other columns of ``above``, which has one row per group."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for rows in reversed(passes):
        upper = above.withColumnRenamed("siblings", "upper")
        joined = rows.drop("top", "size").join(upper, ["group", "block"]).withColumn("siblings", F.concat("siblings", "upper")).drop("upper", "block")
        above = joined.withColumnRenamed("position", "block").drop("digest")
    return joined


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source", keep: dict[str, Column] | None = None
) -> DataFrame:
    """``id_col, leaf, subroot, root, siblings`` of every row of ``docs``.

    A leaf hashes the values of ``columns``.  Groups follow each other in byte order of
    their names, null first.  ``siblings`` lists for each level up to the root the
    hashes ``before`` and ``after`` the node; :func:`folded_root` reads it.  ``keep``
    adds columns computed from the row, under new names.

    Null ids come first in their group, and rows with equal ids are ordered by leaf, so
    repeated rows are leaves like others.  Texts are hashed whole, and empty ones differ
    from null ones.  Columns of ``docs`` that are not named are not read, whatever their
    names.  An empty table has no rows.
    """
    kept = {f"kept_{name}": value for name, value in (keep or {}).items()}
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(
        name.alias("group"), F.col(id_col).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"), *[v.alias(k) for k, v in kept.items()]
    )
    passes, groups = _climb(_numbered(stored(leaves, "manifest-leaves"), ["id", "digest"]))
    names = groups.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    group_passes, top = _climb(_numbered(names, ["name"]))
    nothing = F.array().cast("array<struct<before string, after string>>")
    roots = _descend(group_passes, top.select("group", F.col("digest").alias("root"), nothing.alias("siblings")))
    roots = roots.select(F.col("name").alias("group"), F.col("digest").alias("subroot"), "root", "siblings")
    proven = _descend(passes, roots)
    return proven.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "siblings", *[F.col(k).alias(k[5:]) for k in kept])


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings; it equals the manifest's root if the leaf is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))
