"""Cross-entropy difference between a target and a background language model.

Both models are bigram models over lower-cased words, with one shared vocabulary
and one way of smoothing; only their counts differ.  For each word of a document
the target loss minus the background loss is taken, and the mean over the document
is its score.  Low scores read like the target texts.

Documents are dealt into chunks, and each chunk counts its different word pairs.  The
pairs of all chunks meet in parts of equal size, and each chunk gets the counts of the
whole corpus back for its own pairs.  No two pairs share a count.  A document's own
words are taken out of the counts before it is scored, because a model knows the
texts it was trained on by heart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.bytehash import mix, span_hashes, text_bytes, word_spans

#: Weight of a pair's estimate against that of the word alone, where the word before it is frequent.
HIGHER = 0.9
#: Bytes of text that are counted and scored together.
CHUNK = 8_000_000
_SIDES = ("background", "target")


def document_pairs(text: str) -> tuple[np.ndarray, ...]:
    """``before, word, n, own_before, own_word``: the different word pairs of a text.

    The first word comes after the word 0.  ``own_before`` and ``own_word`` count
    the pairs of the text with the same first and the same second word.
    """
    data = text_bytes(text)
    words = span_hashes(data, *word_spans(data), fold_case=True).view(np.int64)
    names, word = np.unique(words, return_inverse=True)
    names = np.append(names, 0)
    before = np.append(len(names) - 1, word[:-1]) if len(word) else word
    pairs, n = np.unique(before * len(names) + word, return_counts=True)
    first, second = np.divmod(pairs, len(names))
    own_before, own_word = (np.bincount(places, minlength=len(names)).astype(np.int32) for places in (before, word))
    return names[first], names[second], n.astype(np.int32), own_before[first], own_word[second]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers with their lowest bytes first, then the next ones, so that leading zeros compress to nothing."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and the place of each value among them."""
    names, place = np.unique(values, return_inverse=True)
    return names, place.astype(np.int32)


class _Chunk:
    """The word pairs of some texts, and how often the texts have each pair, second word and first word.

    Each of these is an item with a number of its own; those of second words are odd.
    """

    def __init__(self, frame: pd.DataFrame) -> None:
        marks = frame["is_mark"].to_numpy(dtype=bool)
        self.ids, texts = frame["id"][~marks], frame["text"][~marks]
        found = [document_pairs(text) for text in texts] or [document_pairs("")]
        self.text = np.repeat(np.arange(len(found), dtype=np.int32), [len(pairs[0]) for pairs in found])
        self.is_target = self.ids.isin(frame["id"][marks]).to_numpy()[self.text]
        before, word, self.n, self.own_before, self.own_word = (np.concatenate(part) for part in zip(*found, strict=True))
        del found
        first, second = mix(before.view(np.uint64)), word.view(np.uint64)
        del before, word
        odd = np.uint64(1)
        different = [_numbered(mix(first ^ ~second) & ~odd), _numbered(second | odd), _numbered(first & ~odd)]
        self.items = np.unique(np.concatenate([names for names, _ in different]))
        self.places = [np.searchsorted(self.items, names).astype(np.int32)[place] for names, place in different]

    def counts(self, of_target: bool) -> np.ndarray:
        """How often the texts of one side have each item."""
        side = self.is_target == of_target
        return sum(np.bincount(place[side], self.n[side], len(self.items)) for place in self.places)


def _summed(frame: pd.DataFrame) -> pd.DataFrame:
    """The counts of one part of the items over all chunks, for the items of each chunk.

    ``words`` is the number of different second words in the part, and ``all_`` columns sum their counts.
    """
    items = [np.cumsum(_unpacked(steps), dtype=np.uint64) for steps in frame["items"]]
    different, place = np.unique(np.concatenate(items), return_inverse=True)
    is_word = different % 2 == 1
    ends = np.cumsum([len(part) for part in items])[:-1]
    out = frame[["chunk", "part"]].assign(words=is_word.sum())
    for side in _SIDES:
        total = np.bincount(place, np.concatenate([_unpacked(n) for n in frame[side]]), len(different))
        out[side] = [_packed(part) for part in np.split(total[place], ends)]
        out[f"all_{side}"] = int(total[is_word].sum())
    return out


def score_documents(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, target_loss, background_loss, loss_difference`` of every row of ``docs``.

    Tokens are words, and losses are in bits per word.  The rows of ``docs`` whose id
    is in ``target_ids`` train the target model, all others the background model.  A
    null or blank text has no tokens and null losses.  Repeated and null ids are
    rows like others.  With no target or no background texts the model is uniform
    over the words of the corpus.
    """
    chunks = 1 + int(docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // CHUNK
    bounds = np.array([k * (2**64 // chunks) for k in range(1, chunks)], dtype=np.uint64)

    def counted(frame: pd.DataFrame) -> pd.DataFrame:
        chunk = _Chunk(frame)
        ends = np.searchsorted(chunk.items, bounds)
        out = {"items": [_packed(np.diff(part, prepend=np.uint64(0))) for part in np.split(chunk.items, ends)]}
        for k, side in enumerate(_SIDES):
            out[side] = [_packed(part) for part in np.split(chunk.counts(k == 1), ends)]
        return pd.DataFrame(out).assign(chunk=frame["chunk"].iloc[0], part=range(chunks))

    def scored(frame: pd.DataFrame, everywhere: pd.DataFrame) -> pd.DataFrame:
        chunk, everywhere = _Chunk(frame), everywhere.sort_values("part")
        size = np.bincount(chunk.text, chunk.n, len(chunk.ids))
        out = {"id": chunk.ids, "n_tokens": size.astype(np.int64)}
        for k, side in enumerate(_SIDES):
            counts, own = np.concatenate([_unpacked(n) for n in everywhere[side]]).astype(np.int64), chunk.is_target == (k == 1)
            pair, word, context = (counts[p] - own * mine for p, mine in zip(chunk.places, (chunk.n, chunk.own_word, chunk.own_before), strict=True))
            alone = (word + 1) / (everywhere[f"all_{side}"].sum() - own * size[chunk.text] + everywhere["words"].sum())
            trust = HIGHER / (context + 5)
            bits = -np.log2(trust * pair + (1 - trust * context) * alone)
            out[f"{side}_loss"] = np.bincount(chunk.text, chunk.n * bits, len(chunk.ids)) / np.where(size > 0, size, np.nan)
        return pd.DataFrame(out)

    # The target ids travel as rows beside the texts, which a join might shuffle once more.
    marks = target_ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("id"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_mark"))
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.lit(False).alias("is_mark")).union(marks)
    # Both uses of the dealt rows are in one query, so they share one shuffle.
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64(F.coalesce("id", "text")), F.lit(chunks)))
    pairs = dealt.groupBy("chunk").applyInPandas(counted, "chunk long, part long, items binary, background binary, target binary")
    corpus = pairs.groupBy("part").applyInPandas(_summed, "chunk long, part long, words long, background binary, all_background long, target binary, all_target long")
    losses = dealt.groupBy("chunk").cogroup(corpus.groupBy("chunk")).applyInPandas(
        scored, "id string, n_tokens long, target_loss double, background_loss double"
    )
    return losses.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_tokens", "target_loss", "background_loss",
        (F.col("target_loss") - F.col("background_loss")).alias("loss_difference"),
    )
