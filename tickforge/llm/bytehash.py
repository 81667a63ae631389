"""Vectorised hashing of words, word windows and byte strings inside one text.

Every function works on the UTF-8 bytes of one text as a ``uint8`` array.  A
polynomial over randomised byte values, taken modulo 2**64, gives the hash of
any substring from two prefix sums, so no Python loop runs over words.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

#: ASCII white space: the only bytes that separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the base and of its inverse, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            ones = np.ones(size, dtype=np.uint64)
            up, down = ones.copy(), ones.copy()
            up[1:], down[1:] = _BASE, _BASE_INVERSE
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words, the runs of bytes other than ASCII white space."""
    edge = np.flatnonzero(np.diff(~SPACE[data], prepend=False, append=False))
    return edge[0::2], edge[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair of offsets; ``fold_case`` reads A-Z as a-z."""
    up, down = _POWERS.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring items; empty when there are fewer items."""
    n = len(items) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + items[k : k + n]
    return mix(total)


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word windows of a text.

    A text with fewer words than ``width`` has its whole word sequence as the
    only shingle; a text without words has none.
    """
    data = text_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    words = span_hashes(data, starts, ends, fold_case=True)
    return np.unique(window_hashes(words, min(width, len(words))))
