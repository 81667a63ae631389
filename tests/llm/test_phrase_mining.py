"""Phrase counts and scores against a plain count of all word sequences."""

import random
import re
from collections import Counter

import pytest

from tickforge.llm.phrases import mine_phrases, subtree_counts


def _expected(rows, min_count, top):
    found, result = {}, []
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    for lang, counts in found.items():
        n = sum(c for phrase, c in counts.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= min_count}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= counts[p[i : i + k]]}
        scored = []
        for phrase, a in frequent.items():
            score, k = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]], phrase))
        kept = sorted(row for row in scored if row[-1] not in inside)[:top]
        result += [(lang, i, text.decode(), -a, left, right, n, -score) for i, (score, a, text, left, right, _) in enumerate(kept, 1)]
    return sorted(result)


@pytest.mark.parametrize("budget", [15, 200_000])
def test_phrases_equal_a_plain_count(spark, budget):
    """Made-up texts of few words, so that phrases, their parts and repeats are all frequent."""
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city\t", "a", "a", "é", "x.", "y,\n", "two  ", "\x1c", "don't"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(150)]
    rows += [("en", "New York City hall is new " * 300), ("en", None), ("en", ""), (None, " \n."), ("fr", "one"), ("en", rows[0][1]), ("en", rows[0][1])]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, suffix string")
    got = mine_phrases(docs, min_count=4, top=60, budget=budget).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 4, 60)


def test_no_frequent_phrase_and_no_rows(spark):
    docs = spark.createDataFrame([("en", "one two three"), ("en", None)], "lang string, text string")
    assert mine_phrases(docs).count() == 0
    assert mine_phrases(docs.limit(0)).count() == 0


def test_inner_nodes_sum_their_leaves():
    leaves = [(("a", "b"), 3), (("a",), 2), (("b",), 1), (("a", "b", "c"), 1), (("a", "c"), 1)]
    assert dict(subtree_counts(leaves)) == {("a",): 7, ("a", "b"): 4, ("a", "b", "c"): 1, ("a", "c"): 1, ("b",): 1}
