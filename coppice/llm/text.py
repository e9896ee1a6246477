"""Vectorised word scanning and hashing of Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13, so UTF-8 text
needs no decoding. Hashes are 64-bit polynomial sums over a fixed random byte table, mixed at
the end; they are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\r\x0b\x0c"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_OTHER_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that near values land far apart."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least ``n`` of each."""
    got = _powers.get(base)
    if got is None or len(got[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        both = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        got = _powers[base] = (both[0], both[1])
    return got


def _span_sums(codes: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of codes[start:end] for every pair, by prefix sums modulo 2**64."""
    up, down = _powers_of(base, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Slice:
    """Some consecutive rows of a batch: their bytes and, once scanned, their words.

    ``rows`` is the range of rows in the batch, ``offsets`` where each text begins in ``data``,
    ``starts`` and ``ends`` the words' places, ``first`` the index of each row's first word
    (with the total at the end).
    """

    rows: range
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows)), self.counts)

    def hashes(self, lower: bool = False, other: bool = False) -> np.ndarray:
        """A 64-bit hash of every word; ``lower`` treats A-Z as a-z, ``other`` gives a second one."""
        codes = (_LOWER_CODES if lower else _OTHER_CODES if other else _BYTE_CODES)[self.data]
        return _span_sums(codes, _BASE, self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """The index of every word that begins a window of ``size`` words of one text."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.arange(len(self.starts))
        return at[at + size <= last]


def window_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` word hashes from each start."""
    return _span_sums(words, _WORD_BASE, starts, starts + size)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and row offsets, without copying; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    wide = pa.types.is_large_string(column.type)
    if not (wide or pa.types.is_string(column.type)):
        column, wide = column.cast(pa.large_string()), True
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, np.uint8)
    return data, offsets


def slices(column: pa.Array | pa.ChunkedArray, size: int = 1 << 19) -> Iterator[Slice]:
    """Scan whole texts in slices of about ``size`` bytes, so that working arrays stay small."""
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        part = data[offsets[row]:offsets[end]]
        at = offsets[row:end + 1] - offsets[row]
        inside = ~IS_SPACE[part]
        begins, stops = inside.copy(), np.zeros(len(part) + 1, dtype=bool)
        begins[1:] &= ~inside[:-1]
        stops[1:-1] = inside[:-1] & ~inside[1:]
        if len(part):
            stops[-1] = inside[-1]
            edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(part))]
            begins[edges] |= inside[edges]
            stops[edges] |= inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        yield Slice(range(row, end), part, at, starts, ends, np.searchsorted(starts, at))
        row = end
