"""Words and hashes of many texts at once, over the UTF-8 bytes of an Arrow column.

Working on one flat byte array keeps the per-word cost to a few array
operations, so tasks never build Python strings for single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least n of each."""
    if _tables[0].size < n:
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _tables[k] = np.multiply.accumulate(table)
    return _tables


class Texts:
    """Some consecutive texts: their bytes end to end and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets

    def __len__(self) -> int:
        return self.offsets.size - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.empty(self.data.size + 1, np.uint64)
        sums[0] = 0
        np.cumsum(BYTE_VALUES[self.data] * _powers(self.data.size + 1)[0][: self.data.size], out=sums[1:])
        return sums

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start up to each end; equal
        bytes hash alike wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * _powers(self.data.size + 1)[1][start])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words (runs without ASCII white space), and
        the index of each text's first word, with the total at the end."""
        solid = ~SPACE[self.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < self.data.size)]
        begins[cuts] = solid[cuts]
        ends[cuts - 1] = solid[cuts - 1]
        start = np.flatnonzero(begins)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words[:2])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-byte value over each text."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def word_windows(texts: Texts, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of each window of ``size`` words that lies in
    one text; with ``short``, a text of fewer words gives one window of all."""
    first = texts.words[2]
    count = np.diff(first)
    hashes = texts.word_hashes
    row = np.repeat(np.arange(len(texts)), count)
    left = first[1:][row] - np.arange(hashes.size)
    total = np.zeros(hashes.size, np.uint64)
    for k in range(size):
        factor = np.uint64((_MULTIPLIER * (2 * k + 1)) % (1 << 64))
        if k == 0:
            total += mix(hashes + factor)
        else:
            total[:-k] += np.where(left[:-k] > k, mix(hashes[k:] + factor), np.uint64(0)) if hashes.size > k else 0
    keep = left >= size
    if short:
        begins = first[:-1][(count > 0) & (count < size)]
        keep[begins] = True
    at = np.flatnonzero(keep)
    return row[at], at, mix(total[at])


def column_texts(column: pa.Array, lower: bool = False, size: int = 1 << 20, rows: int = 4096) -> Iterator[tuple[int, Texts]]:
    """The column in pieces of about ``size`` bytes and at most ``rows`` rows,
    each with its first row; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    _, ends, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        to = min(to, at + rows, len(column))
        yield at, Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], lower)
        at = to
