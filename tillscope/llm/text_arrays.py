"""Whole texts as flat NumPy arrays: bytes, words, lines and their 64-bit hashes.

Arrow already holds a column of texts as one run of UTF-8 bytes with offsets,
so words and windows of thousands of documents are found and hashed together
without making a Python object for each. Null texts count as empty.

A span's hash is a polynomial over its bytes, taken as the difference of two
prefix sums modulo 2**64 and then mixed; equal spans hash equally wherever
they lie, in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

U64 = np.uint64
#: Text handled at a time; bounds a task's memory however many rows a batch has. A longer text is handled alone.
CHUNK_BYTES = 2 << 20
#: White space: space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


_VALUES = mix(np.arange(1, 257, dtype=U64))
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i up to ``n``."""
    if base not in _POWERS or len(_POWERS[base]) <= n:
        factors = np.full(max(n, CHUNK_BYTES) + 1, base, U64)
        factors[0] = 1
        _POWERS[base] = np.multiply.accumulate(factors)
    return _POWERS[base]


def chunks(array: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(first, end)`` of ``array`` holding at most ``max_bytes`` of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield first, end
        first = end


class Texts:
    """The bytes of several texts in one array; text ``d`` is ``data[offsets[d]:offsets[d + 1]]``."""

    def __init__(self, array: pa.Array):
        array = pc.fill_null(array.cast(pa.large_binary()), b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self._sums: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        return sums_between(flags, self.offsets[:-1], self.offsets[1:])

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of each byte span; with ``lower``, A to Z count as a to z."""
        n = len(self.data)
        if lower not in self._sums:
            sums = np.zeros(n + 1, U64)
            np.cumsum((_LOWER_VALUES if lower else _VALUES)[self.data] * _powers(_BASE, n)[:n], out=sums[1:])
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), n)[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each text's words begin among them (one more than texts)."""
        inside = ~SPACES[self.data]
        return self._runs(inside)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``words``, for the non-empty lines between newlines."""
        return self._runs(self.data != 10)

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(inside)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self.offsets), np.int64)
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        outside_before = np.concatenate(([True], ~inside[:-1])) | cut[:-1]
        outside_after = np.concatenate((~inside[1:], [True])) | cut[1:]
        starts, ends = np.flatnonzero(inside & outside_before), np.flatnonzero(inside & outside_after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[ends] - sums[starts]


def window_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of each one's first word.

    ``firsts`` is what ``Texts.words`` returns third. Texts of fewer words have
    one window: their whole sequence; texts without words have none.
    """
    counts = np.diff(firsts)
    usable = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.arange(usable.sum()) + np.repeat(firsts[:-1] - (np.cumsum(usable) - usable), usable)
    end = np.repeat(firsts[1:], usable)
    total = np.zeros(len(at), U64)
    padded = np.concatenate((words, np.zeros(size, U64)))
    for j in range(size):
        total = total * U64(_BASE) + np.where(at + j < end, padded[at + j], U64(0))
    return mix(total), at


def passage(text: Column, key: Column, chars: int) -> Column:
    """``chars`` characters in a row of a text (all, if it has fewer), from a place that a hash of ``key`` picks."""
    places = F.greatest(F.length(text) - chars + 1, F.lit(1))
    return F.substring(text, (F.pmod(F.xxhash64(key, F.lit("place")), places) + 1).cast("int"), F.lit(chars))


def release_memory() -> None:
    """Give freed memory back to the system; a Python worker otherwise holds the peak of every stage it served."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    # Arrays of NumPy lie in the C library's heap, which glibc can hand back too.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def columns_of(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into chunks of bounded text."""
    for batch in batches:
        for first, end in chunks(batch.column(batch.schema.get_field_index(text))):
            yield batch.slice(first, end - first)
    release_memory()
