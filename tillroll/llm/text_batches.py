"""Words and hashes of whole text columns, computed on Arrow batches with numpy.

The jobs that look at every word of every document run inside ``mapInArrow``.
They work on the UTF-8 bytes of many texts at once, so their cost per byte is
a few array passes instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 14

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)

# Word bytes of two word rules: everything but ASCII white space, and digits, letters and non-ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(_lengths(batch.column(text)))
        first, done = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            last = min(last, first + SLICE_ROWS)
            yield batch.slice(first, last - first)
            first, done = last, int(ends[last - 1])


def _lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the n + 1 bounds of the texts; a null is empty."""
    lengths = _lengths(column)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    if data is None or not bounds[-1]:
        return np.zeros(0, np.uint8), bounds
    raw = np.frombuffer(data, np.uint8)
    if starts[-1] - starts[0] == bounds[-1]:
        return raw[starts[0]:starts[-1]], bounds
    return np.concatenate([raw[s:s + n] for s, n in zip(starts, lengths)]), bounds


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table grows when longer texts come."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, np.uint64(base))
        have[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(have)
    return have[:n]


@dataclass
class ByteHashes:
    """Hashes of any byte range of one array in constant time."""

    sums: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "ByteHashes":
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_codes()[data] * _powers(_ODD, len(data)), out=sums[1:])
        return cls(sums)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _powers(_ODD_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice of texts in order: byte range, text number and 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # n + 1 bounds: words of text i are first[i]:first[i + 1]


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``inside`` holds; a run ends where its text ends."""
    mask = np.zeros(len(data) + 2, bool)
    mask[1:-1] = inside[data]
    opens, closes = mask[1:-1] & ~mask[:-2], mask[1:-1] & ~mask[2:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    opens[edges] = mask[1:-1][edges]
    closes[edges - 1] = mask[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(start, end, text, ByteHashes.of(data).ranges(start, end), first)


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    n = max(0, len(values) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_ODD) + values[i:i + n]
    return mix(total + np.uint64(size))


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed integers that Spark stores."""
    return values.view(np.int64)
