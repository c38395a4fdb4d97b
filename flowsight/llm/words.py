"""Words of whole texts as numpy arrays, for operators that work on Arrow batches.

A batch of texts stays one byte buffer; words are pairs of byte positions in
it, and every word has a 64-bit hash.  All work is vectorised over a slice of
the batch, so memory is bounded by the slice and by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but ASCII white space.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Words are runs of ASCII digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) \
    | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_WEIGHTS = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def hash_limit(share: float) -> int:
    """The signed 64-bit number that this share of all hashes does not exceed."""
    return min(2**63 - 1, max(-2**63, int(share * 2**64) - 2**63))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = tables[0], tables[1]
    return _powers


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, one row at least."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    def __init__(self, texts: pa.Array, kind: np.ndarray = SPACED, lower: bool = False):
        raw = pc.fill_null(texts, "").cast(pa.large_binary())
        bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
        data = raw.buffers()[2]
        data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
        bounds = bounds - bounds[0]
        self.data = _LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        filled = bounds[1:] > bounds[:-1]
        heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
        begins[heads] = inside[1:-1][heads]
        ends[tails] = inside[1:-1][tails]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(raw)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        up, down = _power_table(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def joined(self, begin: int, end: int) -> bytes:
        """Words ``begin`` to ``end``, separated by single spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[begin:end], self.ends[begin:end]))

    def grams(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of runs of ``k`` words at every position, and which of them lie in one text."""
        n = max(0, len(hashes) - k + 1)
        total = np.full(n, k, np.uint64)
        for j in range(k):
            total += hashes[j:n + j] * _WEIGHTS[j]
        return mix(total), self.text[:n] == self.text[k - 1:k - 1 + n]


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values the position of the least, the last one of equals."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    at, least = np.arange(n), values[:n].copy()
    for j in range(1, width):
        better = values[j:n + j] <= least
        least[better] = values[j:n + j][better]
        at[better] = np.flatnonzero(better) + j
    return at
