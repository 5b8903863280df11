"""Words and their 64-bit hashes, for whole Arrow batches at once.

Text operators that count or compare words work on the UTF-8 bytes of a column
with NumPy instead of on Python strings. A batch is cut into blocks of whole
texts of about one megabyte, so memory follows the longest single text and not
the batch. Every text is processed to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# White space as ASCII defines it: space and \t \n \v \f \r.
SPACE_BYTES = b" \t\n\v\f\r"


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table: True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


#: Bytes of words that end at ASCII white space only.
NON_SPACE = ~byte_set(SPACE_BYTES)
#: Digits, ASCII letters and every non-ASCII character.
ALPHANUMERIC = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))
#: ASCII letters and every non-ASCII character.
LETTERS = byte_set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))

#: A-Z to a-z; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


#: A random 64-bit value for each byte, upper case as lower case.
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))[LOWER]
#: The same with upper case kept apart.
BYTE_VALUE_CASED = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table


@dataclass
class Words:
    """Words of consecutive texts: ``bounds[i]:bounds[i + 1]`` are those of text i."""

    data: np.ndarray  # bytes of all texts
    text_bounds: np.ndarray  # where each text starts and ends in data
    start: np.ndarray  # word starts in data
    end: np.ndarray
    hash: np.ndarray  # uint64
    bounds: np.ndarray  # word numbers at which texts start and end

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words within a text, with their first words."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = self.hash[:n].copy()
        for i in range(1, k):
            h = mix(h) + self.hash[i : i + n]
        h = mix(h)
        first = np.arange(n)
        left = np.repeat(self.bounds[1:], np.diff(self.bounds))[:n] - first
        inside = left >= k
        return h[inside], first[inside]


def _hash_words(data, start, end, values) -> np.ndarray:
    """Polynomial hashes of data[start:end], piece by piece of whole words."""
    out = np.empty(len(start), dtype=np.uint64)
    lo = 0
    while lo < len(start):
        at = start[lo]
        hi = max(lo + 1, int(np.searchsorted(end, at + BLOCK_BYTES, side="right")))
        size = int(end[hi - 1] - at)
        cum = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[at : at + size]] * _power_table(_BASE, size)[:size], out=cum[1:])
        s, e = start[lo:hi] - at, end[lo:hi] - at
        out[lo:hi] = (cum[e] - cum[s]) * _power_table(_INVERSE, size + 1)[s]
        lo = hi
    return mix(out)


def words_of(data: np.ndarray, text_bounds: np.ndarray, members: np.ndarray, values=BYTE_VALUE) -> Words:
    """Find the maximal runs of ``members`` bytes in each text and hash them."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = members[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cut = text_bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    joined = cut[inside[cut] & inside[cut + 1]]
    starts[joined] = True
    ends[joined] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    bounds = np.searchsorted(start, text_bounds)
    bounds[-1] = len(start)
    return Words(data, text_bounds, start, end, _hash_words(data, start, end, values), bounds)


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the bounds of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks of about ``size`` bytes: (first, last, bytes, bounds)."""
    data, bounds = column_bytes(column)
    lo = 0
    while lo < len(bounds) - 1:
        hi = int(np.searchsorted(bounds, bounds[lo] + size, side="right")) - 1
        hi = min(max(hi, lo + 1), len(bounds) - 1)
        yield lo, hi, data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def word_blocks(column: pa.Array, members: np.ndarray, size: int = BLOCK_BYTES, values=BYTE_VALUE) -> Iterator[tuple[int, int, Words]]:
    """``blocks`` with the words of each block."""
    for lo, hi, data, bounds in blocks(column, size):
        yield lo, hi, words_of(data, bounds, members, values)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each i; empty ranges give 0."""
    cum = np.concatenate([np.zeros(1, dtype=values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return cum[bounds[1:]] - cum[bounds[:-1]]
