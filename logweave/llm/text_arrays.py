"""Arrow text columns as flat numpy arrays: bytes, words and their 64-bit hashes.

Whole batches are handled at once, so the cost per document stays small and no
Python object is made per word. Words are maximal runs of bytes outside
``\\x20`` and ``\\x09-\\x0D``; lower-casing touches A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # text handled at once; one longer document is handled alone

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


class Texts(NamedTuple):
    """Consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` is text ``i``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its values; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(bounds[0])), bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The batches cut into runs of rows of at most ``size`` bytes of text, or one row.

    After the last one, memory that Arrow keeps for later is given back: worker processes outlive their tasks.
    """
    for batch in batches:
        data, bounds = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
            yield Texts(batch.slice(row, end - row), data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
            row = end
        del data, bounds
    pa.default_memory_pool().release_unused()


def tidy(function: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """``function`` on grouped rows, which gives back the memory that Arrow keeps after a large group."""

    def run(group: pa.Table) -> pa.Table:
        large = group.nbytes > SLICE_BYTES
        result = function(group)
        del group
        if large:
            pa.default_memory_pool().release_unused()
        return result

    return run


def words(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACE) -> Words:
    """The words of every text, cut at the bytes marked in ``breaks``; none spans two texts."""
    inside = ~breaks[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    grow = lambda x: np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, x, np.uint64))])
    return grow(_BASE), grow(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """Hashes any byte range of one array in constant time, from running sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(19, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def runs(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, and the bounds of each text's runs.

    A text with fewer words has its whole sequence as one run; one without
    words has none.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= n, counts - n + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(bounds[-1]) - bounds[text] + first[text]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        there = at + k < first[text + 1]
        out = mix(out * np.uint64(_BASE) + np.where(there, padded[at + k], np.uint64(k + 1)))
    return out, bounds
