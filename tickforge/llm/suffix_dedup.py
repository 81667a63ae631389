"""Removal of byte passages that occur more than once in a corpus.

A byte goes when a string of a fixed length that covers it also starts anywhere
else.  Suffixes are sorted to find these strings, but not all of them:

* In each window of the fixed length, the run of ``GRAM`` bytes with the smallest
  hash is the window's anchor.  Equal windows have equal anchors at equal places,
  so only windows at anchors that occur twice need a comparison.
* For each such anchor, the suffixes that start there are sorted.  Multikey
  quicksort orders them up to a shallow depth; groups that agree beyond it, which
  are long copies, are ordered by a blind trie.
* The common prefixes of sorted neighbours tell which suffixes agree to the right
  of the anchor.  Hashes of the bytes to its left tell the rest.

Anchors with very many different surroundings are sorted in several parts.  What
a part leaves open is compared across parts by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.bytehash import span_hashes, text_bytes
from tickforge.llm.storage import stored

GRAM = 64
#: Bytes up to which multikey quicksort orders suffixes.
SHALLOW = 16
#: Suffixes of one anchor that are sorted together.
PART = 2_000


def _common(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two strings that agree up to ``start``."""
    low, high = start, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _blind_trie_order(texts: list[bytes], group: list[int], depth: int) -> list[int]:
    """Order of strings that agree up to ``depth``.

    An inner node is ``[position, {byte: child}]`` and a leaf a list of equal
    strings.  A string walks down by branching bytes only; one comparison with the
    leaf it meets gives the place where it leaves the path.
    """
    root: list | tuple = (group[:1],)
    for i in group[1:]:
        text, node = texts[i], root
        while isinstance(node, list):
            node = node[1].get(text[node[0]] if node[0] < len(text) else -1) or next(iter(node[1].values()))
        other = texts[node[0][0]]
        at = _common(text, other, depth)
        if at == len(text) == len(other):
            node[0].append(i)
            continue
        mine, theirs = (t[at] if at < len(t) else -1 for t in (text, other))
        above, node = None, root
        while isinstance(node, list) and node[0] < at:
            above, node = node, node[1][text[node[0]] if node[0] < len(text) else -1]
        if isinstance(node, list) and node[0] == at:
            node[1][mine] = ([i],)
            continue
        split = [at, {theirs: node, mine: ([i],)}]
        if above is None:
            root = split
        else:
            above[1][text[above[0]] if above[0] < len(text) else -1] = split
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack.extend(node[1][key] for key in sorted(node[1], reverse=True))
        else:
            order.extend(node[0])
    return order


def deep_shallow_order(texts: list[bytes], shallow: int = SHALLOW) -> list[int]:
    """Indexes of ``texts`` in sorted order."""
    order: list[int] = []
    stack: list[tuple[list[int], int | None]] = [(list(range(len(texts))), 0)]
    while stack:
        group, depth = stack.pop()
        if depth is None or len(group) < 2:
            order.extend(group)
        elif depth >= shallow:
            order.extend(_blind_trie_order(texts, group, depth))
        else:
            keys = [texts[i][depth] if depth < len(texts[i]) else -1 for i in group]
            pivot = keys[len(keys) // 2]
            same = [i for i, k in zip(group, keys, strict=True) if k == pivot]
            stack.append(([i for i, k in zip(group, keys, strict=True) if k > pivot], depth))
            stack.append((same, depth + 1 if pivot >= 0 else None))
            stack.append(([i for i, k in zip(group, keys, strict=True) if k < pivot], depth))
    return order


def window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, at, first, last``: hash and place of each anchor, and the starts of the windows it serves."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    starts = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, starts, starts + GRAM)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    span = length - GRAM + 1
    padded = np.concatenate((ranked, np.full(-len(ranked) % span, np.iinfo(np.uint64).max, dtype=np.uint64))).reshape(-1, span)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - length + 1
    lowest = np.minimum(behind[:count], ahead[span - 1 : span - 1 + count])
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[first]], at[first], first, np.append(first[1:], count) - 1


def repeated_windows(segments: list[bytes], anchors: list[int], counts: list[int], length: int) -> list[np.ndarray]:
    """For each segment, which of its first ``counts`` windows also occur at the anchor of another segment.

    ``anchors`` holds the place of the shared anchor in each segment.
    """
    order = deep_shallow_order([s[a : a + length] for s, a in zip(segments, anchors, strict=True)])
    right = [segments[i][anchors[i] : anchors[i] + length] for i in order]
    shared = np.array([0] + [_common(a, b, 0) for a, b in zip(right, right[1:], strict=False)])
    owner, back, left = [], [], []
    for place, i in enumerate(order):
        starts = np.arange(counts[i])
        owner.append(np.full(counts[i], place))
        back.append(anchors[i] - starts)
        left.append(span_hashes(np.frombuffer(segments[i], dtype=np.uint8), starts, np.full(counts[i], anchors[i])))
    owner, back, left = np.concatenate(owner), np.concatenate(back), np.concatenate(left)
    apart = np.cumsum(shared[:, None] < length - np.arange(back.max() + 1), axis=0, dtype=np.int32)
    run = apart[owner, back]
    by = np.lexsort((run, left, back))
    same = (np.diff(run[by]) == 0) & (np.diff(left[by]) == 0) & (np.diff(back[by]) == 0)
    repeated = np.zeros(len(owner), dtype=bool)
    repeated[by] = np.append(same, False) | np.append(False, same)
    found: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(segments)
    for i, part in zip(order, np.split(repeated, np.cumsum([counts[i] for i in order])[:-1]), strict=True):
        found[i] = part
    return found


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edge = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edge[0::2], edge[1::2] - 1


def _repeats(segments: DataFrame, length: int) -> DataFrame:
    """``key, first, last``: starts of repeated windows by text, from the segments of all shared anchors."""
    divided = stored(segments.groupBy("anchor").agg(F.expr(f"1 + count(*) div {PART}").alias("parts")).where("parts > 1"), "divided-anchors")
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("key", "first"), F.col("parts"))).otherwise(0)
    batches = 1 + segments.count() // PART
    batch = F.when(F.col("parts") > 1, F.xxhash64("anchor", "part")).otherwise(F.pmod("anchor", F.lit(batches)))
    dealt = segments.join(divided, "anchor", "left").fillna(1, ["parts"]).withColumn("part", part).withColumn("batch", batch)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        columns = {name: frame[name].to_numpy() for name in frame.columns}
        out = []
        for rows in frame.groupby(["anchor", "part"], sort=False).indices.values():
            if len(rows) == 1 and columns["parts"][rows[0]] == 1:
                continue
            key, at, first, last, texts = (columns[name][rows] for name in ("key", "at", "first", "last", "segment"))
            flags = repeated_windows(texts.tolist(), (at - first).tolist(), (last - first + 1).tolist(), length)
            split, met = columns["parts"][rows[0]] > 1, set()
            for k, start, text, flag in zip(key.tolist(), first.tolist(), texts, flags, strict=True):
                out.extend((k, start + a, start + b, 0, False) for a, b in zip(*(r.tolist() for r in _runs(flag)), strict=True))
                if split:
                    places = np.arange(len(flag))
                    windows = span_hashes(np.frombuffer(text, dtype=np.uint8), places, places + length).view(np.int64).tolist()
                    out.extend((k, start + a, start + a, w, True) for a, w in enumerate(windows) if w not in met)
                    met.update(windows)
        return pd.DataFrame(out, columns=["key", "first", "last", "window", "open"])

    found = stored(dealt.groupBy("batch").applyInPandas(compare, "key long, first long, last long, window long, open boolean"), "repeated-windows")
    open_windows = found.where("open")
    twice = open_windows.groupBy("window").count().where("count > 1")
    return found.where("not open").drop("window", "open").union(open_windows.join(twice, "window").select("key", "first", "last"))


def _at_shared_anchors(places: DataFrame) -> DataFrame:
    """``key, at`` of the anchors that occur at two places or more.

    An anchor with over a ten-thousandth of all places is dealt out in parts.  There are
    fewer than 10,000 such anchors, so their list can be sent to every executor.
    """
    spot = F.struct("key", "at")
    most = max(1_000, places.count() // 10_000)
    shared = stored(
        places.groupBy("anchor").agg(F.min(spot).alias("x"), F.max(spot).alias("y"), F.expr(f"1 + count(*) div {most}").alias("parts"))
        .where("x <> y").select("anchor", "parts"),
        "shared-anchors",
    )
    hot = F.broadcast(shared.where("parts > 1"))
    dealt = places.join(hot, "anchor", "left").withColumn("part", F.expr("pmod(xxhash64(key, at), coalesce(parts, 1))"))
    each = shared.select("anchor", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    return dealt.join(each, ["anchor", "part"]).select("key", "at")


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every row of ``docs``.

    Texts are read as UTF-8 bytes.  Every byte is removed that lies in a string of
    ``length`` bytes which also starts anywhere else in the corpus, the same text
    included.  Matches never cross texts and are judged on the input.  ``kept``
    holds the remaining bytes; ``n_spans`` counts the longest removed runs.

    A null text counts as empty, and texts shorter than ``length`` keep all bytes.
    Rows with equal texts, repeated ids and null ids are rows like others.  Other
    columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    copies = rows.where(F.octet_length("text") >= length).groupBy("key").agg(F.count("*").alias("copies"))
    copied = copies.where("copies > 1").select("key", F.lit(0).cast("long").alias("first"), F.lit(1 << 40).alias("last"))

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [window_anchors(text_bytes(text), length)[:2] for text in frame["text"]]
            if found:
                anchor, at = (np.concatenate(part) for part in zip(*found, strict=True))
                key = np.repeat(frame["key"].to_numpy(), [len(a) for a, _ in found])
                yield pd.DataFrame({"key": key, "anchor": anchor.view(np.int64), "at": at})

    long_rows = rows.where(F.octet_length("text") >= length)
    places = stored(long_rows.select("key", "text").mapInPandas(anchors, "key long, anchor long, at long"), "passage-anchors")
    marked = _at_shared_anchors(places).groupBy("key").agg(F.collect_set("at").alias("places"))

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 200):
                out = []
                for key, text, wanted in frame.iloc[start : start + 200][["key", "text", "places"]].itertuples(index=False):
                    data = text_bytes(text)
                    found = window_anchors(data, length)
                    chosen = np.isin(found[1], wanted)
                    columns = (found[0].view(np.int64), *found[1:])
                    for anchor, at, first, last in zip(*(c[chosen].tolist() for c in columns), strict=True):
                        out.append((anchor, key, at, first, last, data[first : last + length].tobytes()))
                yield pd.DataFrame(out, columns=["anchor", "key", "at", "first", "last", "segment"])

    shape = "anchor long, key long, at long, first long, last long, segment binary"
    cut = long_rows.join(marked, "key").dropDuplicates(["key"]).select("key", "text", "places").mapInPandas(segments, shape)
    repeats = _repeats(stored(cut, "passage-segments"), length).union(copied)
    spans = stored(repeats.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeated-spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def cleaned(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, windows in zip(texts, found, strict=True):
            data = text_bytes(text)
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            for window in [] if windows is None else windows:
                edge[window["first"]] += 1
                edge[min(window["last"] + length, len(data))] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            kept = data[~gone].tobytes()
            out.append((len(data), int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = rows.join(spans, "key", "left")
    return joined.select(F.col("id").alias(id_col), cleaned("text", "spans").alias("cleaned")).select(id_col, "cleaned.*")
