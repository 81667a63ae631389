"""The manifest against a plain-Python hash tree, over one and several passes, and odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tickforge.llm import merkle
from tickforge.llm.merkle import dataset_manifest, folded_root

COLUMNS = ["doc_id", "source", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """The root, and for each leaf the hashes before and after it at every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3 : place // 3 * 3 + 3]
            proofs[i].append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
            at[i] = place // 3
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), _leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _tree([leaf for _, leaf in sorted(groups[name])]) for name in names}
    root, above = _tree([trees[name][0] for name in names])
    return sorted(
        (leaf, trees[name][0], root, tuple(below + top))
        for name, top in zip(names, above, strict=True)
        for (_, leaf), below in zip(sorted(groups[name]), trees[name][1], strict=True)
    )


def _rows():
    """Made-up rows: one large group, groups of one to five, null and empty names, repeated and null ids."""
    rows = [(i, "large", f"text {i}") for i in range(800)] + [(1000 + i, f"g{i % 5}", "same") for i in range(12)]
    return rows + [(7, "large", "text 7"), (7, "large", None), (None, "large", ""), (None, None, None), (5, None, "x"), (6, "", "é\n"), (8, "é", "y" * 50_000)]


@pytest.mark.parametrize("levels", [1, 6])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "_BLOCK", 3**levels)
    rows = _rows() if levels > 1 else _rows()[780:]
    docs = spark.createDataFrame([(*row, "other", 1) for row in rows], "doc_id long, source string, text string, group string, position int")
    got = [(r.leaf, r.subroot, r.root, tuple(map(tuple, r.siblings))) for r in dataset_manifest(docs, COLUMNS).collect()]
    assert sorted(got) == _expected(rows)


def test_only_unchanged_rows_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", f"line {i}") for i in range(20)], "doc_id long, source string, text string")
    received = F.when(F.col("doc_id") == 4, merkle.row_digest([F.lit(4), F.lit("a"), F.lit("line 5")])).otherwise(merkle.row_digest([F.col(c) for c in COLUMNS]))
    checked = dataset_manifest(docs, COLUMNS, keep={"leaf_now": received})
    wrong = checked.where(folded_root(F.col("leaf_now"), F.col("siblings")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [4]


def test_empty_and_single_tables(spark):
    schema = "doc_id long, source string, text string"
    assert dataset_manifest(spark.createDataFrame([], schema), COLUMNS).count() == 0
    only = dataset_manifest(spark.createDataFrame([(1, None, None)], schema), COLUMNS).first()
    assert only.leaf == only.subroot == only.root == _leaf((1, None, None)) and only.siblings == []
