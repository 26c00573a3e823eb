"""Vectorised hashing of words and shingles straight from Arrow's UTF-8 buffers.

Documents are handled in blocks of about a megabyte, so the memory needed
beside the Arrow batch doesn't depend on how many documents a partition has.
A document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _fold_table() -> np.ndarray:
    """Byte values of words: digits, letters in lower case, and every byte of non-ASCII characters; else 0."""
    table = np.zeros(256, np.uint8)
    for b in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
        table[b] = b
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


FOLD = _fold_table()
#: A random number for each byte value; 0 has none, so that separators don't count.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[0] = 0
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column without nulls."""
    column = column.cast(pa.binary()) if pa.types.is_string(column.type) else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), ends


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets into them) for runs of rows of about ``limit`` bytes."""
    data, ends = buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = FOLD) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of each document's first word and the total).

    A word is a run of bytes that ``fold`` doesn't map to 0, hashed as folded.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = fold[data]
    inside = folded != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    at, end = offsets[filled], offsets[filled + 1] - 1
    opens[at] |= inside[at]
    closes[end] |= inside[end]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[folded] * power[:-1], out=sums[1:])
    return mixed((sums[stop] - sums[start]) * inverse[start]), np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of every shingle, index of its first word, index of each document's first shingle and the total).

    A shingle is ``size`` consecutive words of one document; a document of
    fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(first)
    own = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(own)))
    start = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], own)
    end = np.repeat(first[1:], own)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(start), np.uint64)
    for k in range(size):
        total = total * _MIX + np.where(start + k < end, padded[start + k], np.uint64(0))
    return mixed(total), start, bounds
