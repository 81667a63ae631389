"""Quality rules that reject repetitive, random and near-empty texts.

Two counts over words decide first: a text must have enough words, and few of
them may lie in word windows that repeat.  Compression decides the rest.  The
zstandard ratio (raw bytes over compressed bytes) of prose lies in a band:
repeated text compresses too well, random or encoded text hardly at all.  Short
texts compress less, so the band depends on length.  Chunks are
measured as well, so that a bad part of a long text is not averaged away.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.bytehash import SPACE, span_hashes, text_bytes, window_hashes, word_spans

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class CompressionBands:
    """Limits of the compression ratio by size in bytes, and the chunk rule.

    ``bands`` holds ``(size, low, high)`` in rising order of size.  Between two rows
    the lower limit rises with the logarithm of the size; the upper limit is that of
    the last row reached.  The lower limits lie just below those of the least
    compressible prose of each size.  Base64 falls below them from about 350 bytes
    on, random letters from about 1,500 and hexadecimal digits from about 4,000;
    shorter ones compress like prose.

    Chunks of ``chunk_bytes``, the last one as long as it is, have the limits of
    their own size.  A text fails when more than ``bad_chunk_share`` of its chunks
    lie outside them.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (1, 0.0, 6.0), (99, 0.0, 6.0), (100, 0.98, 6.0), (200, 1.08, 6.0), (350, 1.24, 6.0), (500, 1.33, 6.0), (700, 1.46, 6.0),
        (1_000, 1.56, 7.0), (1_500, 1.69, 7.0), (2_000, 1.77, 7.0), (3_000, 1.85, 7.0), (4_096, 1.93, 7.0), (8_192, 2.03, 7.0),
        (10_000, 2.08, 8.0), (20_000, 2.12, 8.0), (100_000, 2.12, 9.0),
    )
    chunk_bytes: int = 4_096
    bad_chunk_share: float = 0.05
    level: int = 3

    def limits(self, size: int) -> tuple[float, float]:
        sizes, lows, highs = zip(*self.bands, strict=True)
        reached = max(bisect_right(sizes, size) - 1, 0)
        return float(np.interp(np.log(max(size, 1)), np.log(sizes), lows)), highs[reached]


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks long, n_chunks long, in_band boolean"
)


def _repeated_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int = 8) -> int:
    """Words inside ``width``-word windows that occur twice or more, the first occurrence included."""
    windows = window_hashes(span_hashes(data, starts, ends), width)
    if not len(windows):
        return 0
    _, inverse, count = np.unique(windows, return_inverse=True, return_counts=True)
    edge = np.zeros(len(starts) + 1, dtype=np.int64)
    repeated = np.flatnonzero(count[inverse] > 1)
    np.add.at(edge, repeated, 1)
    np.add.at(edge, repeated + width, -1)
    return int((np.cumsum(edge) > 0).sum())


def _repeated_lines(raw: bytes) -> int:
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def measure(text: str | None, bands: CompressionBands, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text."""
    data = text_bytes(text)
    raw = data.tobytes()
    starts, ends = word_spans(data)
    characters = int((((data & 0xC0) != 0x80) & ~SPACE[data]).sum())
    ratio = len(raw) / len(packer.compress(raw)) if raw else 0.0
    low, high = bands.limits(len(raw))
    step = bands.chunk_bytes
    bad, n_chunks = 0, -(-len(raw) // step)
    for at in range(0, len(raw), step):
        chunk = raw[at : at + step]
        chunk_low, chunk_high = bands.limits(len(chunk))
        bad += not chunk_low <= len(chunk) / len(packer.compress(chunk)) <= chunk_high
    in_band = low <= ratio <= high and bad <= bands.bad_chunk_share * n_chunks
    return (
        len(starts), characters, int(_SYMBOL[data].sum()), _repeated_lines(raw), _repeated_words(data, starts, ends),
        ratio, bad, n_chunks, in_band,
    )


def quality_measures(docs: DataFrame, text_col: str = "text", bands: CompressionBands | None = None) -> DataFrame:
    """``docs`` with a struct ``quality`` of word counts, repetition counts and the compression verdict.

    ``n_words`` counts runs of characters other than ASCII white space, and
    ``word_chars`` their code points.  ``n_symbols`` counts the characters
    ``#*$%&|<>``.  ``n_dup_lines`` counts lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words in repeated eight-word windows.
    ``base_failed`` is true under 20 words, or when over 30 in 100 words repeat.
    ``kept`` needs the base rules and the compression bands to hold.

    A null text counts as empty: no words, not kept.  Every row and every other
    column stays; a column that is already named ``quality`` is replaced.
    """
    bands = bands or CompressionBands()

    @F.pandas_udf(MEASURES)
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=bands.level)
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in texts:
            yield pd.DataFrame([measure(t, bands, packer) for t in batch], columns=names)

    failed = F.expr("quality.n_words < 20 or 100 * quality.n_repeat_words > 30 * quality.n_words")
    out = docs.withColumn("quality", measured(F.col(text_col)))
    out = out.withColumn("quality", F.col("quality").withField("base_failed", failed))
    return out.withColumn("quality", F.col("quality").withField("kept", F.expr("not quality.base_failed and quality.in_band")))
