"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All separators are ASCII, so UTF-8 text is
split on its bytes. Texts are handled in slices of a few megabytes, whole
documents at a time; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """At least ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def byte_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each of the ranges that make up ``data``, one after the other."""
    place = np.arange(len(data)) - np.repeat(start, length)
    terms = _BYTE_VALUE[data] * powers(int(length.max(initial=1)))[place]
    return mix(np.add.reduceat(terms, start) + length.astype(np.uint64))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + count`` of every range, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


@dataclass
class WordSlice:
    """Words of consecutive rows ``first_row .. first_row + n_rows`` of a batch.

    ``word_from[i]:word_from[i + 1]`` are row ``i``'s words; ``start`` and
    ``end`` are their byte positions in ``data``.
    """

    first_row: int
    n_rows: int
    data: np.ndarray
    row_from: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    word_from: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.word_from)

    def rows(self) -> np.ndarray:
        """The row (within the slice) of every word."""
        return np.repeat(np.arange(self.n_rows), self.counts())


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and the UTF-8 bytes; nulls become empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return at, raw


def row_slices(at: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows holding about ``limit`` bytes each (a longer row stands alone)."""
    first, n = 0, len(at) - 1
    while first < n:
        last = int(np.searchsorted(at, at[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_slices(column: pa.Array, lower: bool = False) -> Iterator[WordSlice]:
    """Split every text of the column into words and hash each word's bytes."""
    at, raw = text_buffers(column)
    for first, last in row_slices(at):
        data = raw[at[first] : at[last]]
        row_from = at[first : last + 1] - at[first]
        if lower:
            data = _LOWER[data]
        word = ~_SPACE[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        edges = row_from[:-1][row_from[:-1] < len(data)]
        begins[edges] = word[edges]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | begins[1:]
        start = np.flatnonzero(begins)
        end = np.flatnonzero(ends) + 1
        if len(start):
            length = end - start
            hashes = byte_hashes(data[word], np.cumsum(length) - length, length)
        else:
            hashes = np.zeros(0, np.uint64)
        yield WordSlice(
            first, last - first, data, row_from, start, end, hashes, np.searchsorted(start, row_from)
        )


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words that start at each position (the last ones run short).

    The result has ``len(hashes) - size + 1`` entries; callers drop those that
    cross from one document into the next.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power = powers(size)
    if size <= 8:
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total += hashes[i : i + n] * power[i]
        return mix(total)
    # Horner sums over the slice: sum of h[j] * base**(last - j) by doubling.
    total, span = hashes, 1
    for bit in bin(size)[3:]:
        total = total[: len(total) - span] * powers(span + 1)[span] + total[span:]
        span *= 2
        if bit == "1":
            total = total[: len(total) - 1] * np.uint64(_BASE) + hashes[span : span + len(total) - 1]
            span += 1
    return mix(total)
