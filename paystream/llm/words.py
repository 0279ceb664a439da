"""Vectorised view of the words of many texts at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Words become 64-bit hashes computed over
whole blocks of texts, so that counting and comparing word sequences needs no
Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_SPACE] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(1 << 12)


@dataclass
class Block:
    """Some neighbouring texts: their bytes, and where each text begins (one more entry than texts)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    def words(self, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and where each text's words begin (one more entry than texts)."""
        inside = ~_SPACE[self.data]
        if not inside.any():
            return np.empty(0, np.uint64), np.zeros(len(self.offsets), np.int64)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[cuts] = inside[cuts]
        starts = np.flatnonzero(begins)
        place = np.zeros(len(self.data), np.int64)
        place[starts[0] :] = np.arange(starts[0], len(self.data)) - np.repeat(starts, np.diff(starts, append=len(self.data)))
        place[~inside] = 0
        powers = _POWERS
        longest = int(place.max()) + 1
        if longest > len(powers):
            powers = _powers(longest)
        values = (_FOLDED if fold_case else _BYTE)[self.data] * powers[place]
        return mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, self.offsets)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``size`` bytes; a longer text is a block of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(texts))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` neighbouring words; fewer words than that make none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out + words[i : i + n]) * _STEP
    return mixed(out)
