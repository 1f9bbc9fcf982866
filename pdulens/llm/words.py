"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  These separators are single bytes in UTF-8, so words are
found on the raw buffer of an Arrow string column, without a Python object per
word.  Work arrays cover a bounded block of bytes at a time, so a very long text
needs little more memory than its own bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * BLOCK)
        inverse = pow(_BASE, -1, 1 << 64)
        _POWERS[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
                      for b in (_BASE, inverse)]
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of several texts, one after another.

    hashes: a 64-bit hash of each word; starts, ends: its byte range in `data`;
    bounds: text i has the words bounds[i] to bounds[i + 1].
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data = data
        base = int(offsets[0])
        data = data[base:int(offsets[-1])]
        inside = ~_SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = offsets[1:-1] - base
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
            a, b = starts[at], ends[to - 1]
            up, down = _powers(b - a + 1)
            block = _LOWER[data[a:b]] if lower else data[a:b]
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[:b - a], out=sums[1:])
            s, e = starts[at:to] - a, ends[at:to] - a
            self.hashes[at:to] = (sums[e] - sums[s]) * down[s]
            at = to
        self.hashes = mix(self.hashes)
        self.bounds = np.searchsorted(starts, offsets - base)
        self.starts, self.ends = starts + base, ends + base

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words within a text, and each text's bounds among them."""
        h, sizes = self.hashes, np.diff(self.bounds)
        total = max(0, len(h) - n + 1)
        run = np.zeros(total, np.uint64)
        for k in range(n):
            run = run * np.uint64(0xD6E8FEB86659FD93) + h[k:k + total]
        whole = np.ones(total, bool)
        for k in range(1, n):
            cut = self.bounds[1:-1] - k
            whole[cut[(cut >= 0) & (cut < total)]] = False
        return mix(run[whole]), np.concatenate([[0], np.cumsum(np.maximum(sizes - n + 1, 0))])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def text_groups(column: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about `limit` bytes together (one longer text stands alone):
    first text, end, bytes, offsets."""
    if not len(column):
        return
    data, offsets = text_buffers(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(column))
        yield at, to, data, offsets[at:to + 1]
        at = to


class HashIndex:
    """Finds 64-bit hashes among sorted distinct keys, through a table of their leading bits."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(1, min(22, len(keys).bit_length() + 1)))
        top = (keys >> self.shift).astype(np.int64)
        counts = np.bincount(top, minlength=1 << (64 - int(self.shift)))
        self.first = np.zeros(len(counts) + 1, np.int32)
        np.cumsum(counts, dtype=np.int32, out=self.first[1:])

    def find(self, h: np.ndarray) -> np.ndarray:
        """The place of each hash among the keys, or -1."""
        out = np.full(len(h), -1, np.int32)
        top = (h >> self.shift).astype(np.int64)
        at, end = self.first[top], self.first[top + 1]
        left = np.flatnonzero(at < end)
        at, end, h = at[left], end[left], h[left]
        while len(left):
            hit = self.keys[at] == h
            out[left[hit]] = at[hit]
            at = at + 1
            more = ~hit & (at < end)
            left, at, end, h = left[more], at[more], end[more], h[more]
        return out


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for a text without any."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
