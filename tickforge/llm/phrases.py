"""Phrases of a corpus whose words occur together more often than chance.

Counts of all phrases up to a few words are read from suffix trees that end at that
depth.  No task holds the whole tree:

* A suffix starts at each word and ends with its piece of text, after ``max_words``
  words, or before the first pair of words that is too rare for any wanted phrase.  A
  filter of fixed size marks the frequent pairs.  It may take a rare pair for a
  frequent one, which costs room but changes no count.
* Suffixes are divided by their first word.  A word with more different suffixes than
  a task should hold is divided by its next words, as far as needed.  The prefixes are
  then grouped up to that budget.
* Each group builds its subtrees on its own.  A phrase occurs as often as all leaves
  under its node together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.bytehash import mix, span_hashes, window_hashes
from tickforge.llm.storage import stored

#: Different suffixes that one task holds.
BUDGET = 200_000
#: Bytes of text that a worker reads at once; a longer text is read alone.
_AT_ONCE = 4 << 20
#: Most bits of the filter of frequent pairs (32 MB).
_MOST_BITS = 1 << 28

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """The words of several texts of one language: hashes, offsets, and which of them have a next word in their piece."""

    def __init__(self, lang: str, texts: list[str]) -> None:
        data = _LOWER[np.frombuffer("\n".join(texts).encode("utf-8", "replace"), dtype=np.uint8)]
        edge = np.flatnonzero(np.diff(~_BETWEEN[data], prepend=False, append=False))
        self.lang, self.data, self.starts, self.ends = lang, data.tobytes(), edge[0::2], edge[1::2]
        self.hashes = span_hashes(data, self.starts, self.ends)
        piece = np.cumsum(_BREAKS[data])[self.starts]
        self.followed = piece[1:] == piece[:-1]
        seed = span_hashes(np.frombuffer(lang.encode(), dtype=np.uint8), np.array([0]), np.array([len(lang.encode())]))
        self.pairs = mix(window_hashes(self.hashes, 2) + seed)


def _batches(frames: Iterable[pd.DataFrame]) -> Iterator[_Words]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            waiting, size = [], 0
            for text in texts:
                if waiting and size + len(text) > _AT_ONCE:
                    yield _Words(lang, waiting)
                    waiting, size = [], 0
                waiting.append(text)
                size += len(text)
            yield _Words(lang, waiting)


def _pair_filter(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bits, in words of 64, that are set for every pair of neighbouring words with ``min_count`` occurrences."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _batches(frames):
            pair, n = np.unique(words.pairs[words.followed], return_counts=True)
            yield pd.DataFrame({"pair": pair.view(np.int64), "n": n})

    frequent = texts.mapInPandas(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    frequent = stored(frequent.select("pair"), "frequent-pairs")
    slots = min(_MOST_BITS, 1 << max(12, (16 * frequent.count()).bit_length())) // 64
    at = F.shiftrightunsigned("pair", 6).bitwiseAND(F.lit(slots - 1)).alias("at")
    bits = frequent.groupBy(at).agg(F.expr("bit_or(shiftleft(1L, cast(pair & 63 as int)))").alias("bits")).toPandas()
    filled = np.zeros(slots, dtype=np.uint64)
    filled[bits["at"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return filled


def _suffixes(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang, suffix, n``: the different suffixes with their occurrences; every word of every text starts one."""
    bits = texts.sparkSession.sparkContext.broadcast(_pair_filter(texts, min_count))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = bits.value
        for words in _batches(frames):
            if not len(words.starts):
                continue
            at, bit = words.pairs >> np.uint64(6) & np.uint64(len(known) - 1), words.pairs & np.uint64(63)
            goes_on = np.append(words.followed & (known[at] >> bit & np.uint64(1)).astype(bool), np.zeros(max_words, dtype=bool))
            count = len(words.starts)
            length, alive, key = np.ones(count, dtype=np.int64), np.ones(count, dtype=bool), words.hashes.copy()
            for k in range(1, max_words):
                alive &= goes_on[k - 1 : k - 1 + count]
                length += alive
                key = np.where(alive, mix(mix(key) + np.append(words.hashes[k:], np.zeros(min(k, count), dtype=np.uint64))), key)
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            starts, ends = words.starts[first].tolist(), words.ends[first + length[first] - 1].tolist()
            found = [b" ".join(words.data[a:b].split()).decode() for a, b in zip(starts, ends, strict=True)]
            yield pd.DataFrame({"lang": words.lang, "suffix": found, "n": n})

    return texts.mapInPandas(cut, "lang string, suffix string, n long").groupBy("lang", "suffix").agg(F.sum("n").alias("n"))


def _grouped(suffixes: DataFrame, budget: int, max_words: int) -> DataFrame:
    """``suffixes`` with the ``depth`` of the prefix that each belongs to, and the ``group`` of that prefix."""
    rows = suffixes.withColumn("depth", F.lit(1))
    for depth in range(1, max_words):
        prefix = F.substring_index("suffix", " ", depth).alias("prefix")
        large = rows.where(F.col("depth") == depth).groupBy("lang", prefix).count().where(F.col("count") > budget)
        large = stored(large.select("lang", "prefix", F.lit(1).alias("more")), "large-prefixes")
        if large.isEmpty():
            break
        rows = rows.withColumn("prefix", prefix).join(large, ["lang", "prefix"], "left")
        rows = rows.withColumn("depth", F.col("depth") + F.coalesce("more", F.lit(0))).drop("prefix", "more")
    groups = 1 + 2 * suffixes.count() // budget
    return rows.withColumn("group", F.expr(f"pmod(xxhash64(lang, substring_index(suffix, ' ', depth)), {groups})"))


def subtree_counts(suffixes: Iterable[tuple[tuple[str, ...], int]]) -> Iterator[tuple[tuple[str, ...], int]]:
    """Every node of the tree of some word sequences, with the sum of the leaves under it.

    Sequences are added in order, so a node is complete when the next one leaves it.
    """
    path: tuple[str, ...] = ()
    totals: list[int] = []
    for words, n in [*sorted(suffixes), ((), 0)]:
        shared = 0
        while shared < min(len(path), len(words)) and path[shared] == words[shared]:
            shared += 1
        while len(totals) > shared:
            total = totals.pop()
            yield path[: len(totals) + 1], total
            if totals:
                totals[-1] += total
        if words:
            totals += [0] * (len(words) - len(totals))
            totals[-1] += n
        path = words


def phrase_counts(suffixes: DataFrame, min_count: int, max_words: int, budget: int = BUDGET) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases that occur at least ``min_count`` times, single words included."""

    def counted(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (lang, depth), rows in frame.groupby(["lang", "depth"]):
            leaves = ((tuple(suffix.split(" ")), n) for suffix, n in zip(rows["suffix"], rows["n"].tolist(), strict=True))
            # A node above the group's prefix has leaves in other groups too.
            out.extend((lang, " ".join(node), len(node), n) for node, n in subtree_counts(leaves) if n >= min_count or len(node) < depth)
        return pd.DataFrame(out, columns=["lang", "phrase", "size", "n"])

    parts = _grouped(suffixes, budget, max_words).groupBy("group").applyInPandas(counted, "lang string, phrase string, size int, n long")
    return parts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _best_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, n, score, l, r`` of all phrases of two words or more, at their lowest-scoring cut."""
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    cuts = phrases.where("size > 1").withColumnRenamed("n", "a").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    cuts = cuts.join(part.withColumnsRenamed({"part": "left", "count": "l"}), ["lang", "left"])
    cuts = cuts.join(part.withColumnsRenamed({"part": "right", "count": "r"}), ["lang", "right"]).join(totals, "lang")
    wide = "cast({} as decimal(16, 0))"
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {wide.format('a')} * {wide.format('n')}) div ({wide.format('l')} * {wide.format('r')})")
    best = cuts.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "size", "a", "n", "best.score", "best.l", "best.r")


def _largest_around(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, around``: the count of the most frequent longer phrase that holds a phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1), i -> array_join(slice(split(phrase, ' '), i, w), ' '))))"
    )
    return phrases.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def mine_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, absorbed: float = 1.0,
    lang_col: str = "lang", text_col: str = "text", budget: int = BUDGET,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by score.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line breaks, and
    pieces into words at blanks and tabs.  ``n`` counts the words of the language and ``a``
    the occurrences of the phrase, which has two to ``max_words`` words.  Cut in two, its
    parts occur ``l`` and ``r`` times, and ``1000 * a * n / (l * r)``, rounded down, is the
    score of the cut.  The lowest one counts, and the earliest of equal ones.

    A phrase inside a longer one that occurs at least ``absorbed`` times as often is left
    out.  Equal scores are ordered by ``a``, the higher first, and then by phrase.

    A null language is ``und``.  Null, empty and blank texts have no words.  Repeated
    rows count each time.  Other columns are not read, whatever their names.  An empty
    table, or one without frequent phrases, gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    suffixes = stored(_suffixes(texts, min_count, max_words), "suffixes")
    phrases = stored(phrase_counts(suffixes, min_count, max_words, budget), "phrase-counts")
    scored = _best_cuts(phrases, suffixes.groupBy("lang").agg(F.sum("n").alias("n")))
    scored = scored.join(_largest_around(phrases), ["lang", "phrase"], "left").where(f"around is null or around < {absorbed} * a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
