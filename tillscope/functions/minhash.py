"""MinHash signatures and LSH band keys.

Each shingle is hashed once to an integer below the Mersenne prime
``P = 2**31 - 1``; hash function ``i`` maps it to ``(a_i * h + b_i) mod P``
with random ``a_i`` in [1, P) and ``b_i`` in [0, P). Position ``i`` of a
signature is the minimum of function ``i`` over the shingle set, so two sets
agree at a position with probability equal to their Jaccard similarity. All
products stay below 2**62, inside a signed 64-bit integer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

PRIME = (1 << 31) - 1
NUM_HASHES = 384
SEED = 42
# Value of every position of the signature of an empty shingle set; real
# values are always below it.
EMPTY_VALUE = PRIME
# Shingle hashes processed at once per batch, bounding task memory.
_BLOCK = 1024


def coefficients(num_hashes: int = NUM_HASHES, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, PRIME, size=num_hashes, dtype=np.int64)
    b = rng.integers(0, PRIME, size=num_hashes, dtype=np.int64)
    return a, b


def shingle_hashes(shingles: Column) -> Column:
    """Each shingle hashed once (xxHash64) and reduced below ``PRIME``."""
    return F.transform(shingles, lambda s: F.pmod(F.xxhash64(s), F.lit(PRIME)))


def signature_batch(hash_lists: pa.ListArray, a: np.ndarray, b: np.ndarray) -> pa.ListArray:
    """Signatures of a batch of hash arrays, vectorised across the batch."""
    k = len(a)
    lengths = pc.fill_null(pc.list_value_length(hash_lists), 0).to_numpy(zero_copy_only=False)
    flat = hash_lists.flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(hash_lists)), lengths)
    mins = np.full((len(hash_lists), k), EMPTY_VALUE, dtype=np.int64)
    for lo in range(0, len(flat), _BLOCK):
        vals = (np.outer(flat[lo : lo + _BLOCK], a) + b) % PRIME  # (block, k)
        seg_owner = owner[lo : lo + _BLOCK]
        seg_starts = np.flatnonzero(np.r_[True, seg_owner[1:] != seg_owner[:-1]])
        rows = seg_owner[seg_starts]
        mins[rows] = np.minimum(mins[rows], np.minimum.reduceat(vals, seg_starts, axis=0))
    ends = np.arange(len(hash_lists) + 1, dtype=np.int32) * np.int32(k)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(mins.reshape(-1)))


def minhash_signature(hashes: Column, num_hashes: int = NUM_HASHES, seed: int = SEED) -> Column:
    """MinHash signature (array<bigint> of ``num_hashes``) of an array of shingle hashes.

    Runs over Arrow batches: NumPy evaluates all hash functions for many
    shingles at once.
    """
    a, b = coefficients(num_hashes, seed)

    @F.arrow_udf(ArrayType(LongType()))
    def _sig(h: pa.Array) -> pa.Array:
        return signature_batch(h, a, b)

    return _sig(hashes)


def digest_key(values: Column) -> Column:
    """A key of 16 characters for an array of whole numbers, the first 96 bits of its MD5.

    Equal arrays give equal keys. Of a billion different ones, any two share a
    key with a chance below one in 10 ** 11.
    """
    return F.substring(F.base64(F.unhex(F.md5(F.array_join(values.cast("array<string>"), ",")))), 1, 16)


def band_keys(signature: Column, bands: int, rows: int) -> Column:
    """Array of ``bands`` bucket keys; key ``k`` stands for positions ``k*rows .. k*rows+rows-1``.

    An index has as many keys as notices times bands, so they are kept short.
    """
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda k: digest_key(F.slice(signature, k * rows + 1, rows)))


def agreement(sig_a: Column, sig_b: Column) -> Column:
    """Share of positions where two signatures are equal."""
    same = F.zip_with(sig_a, sig_b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x) / F.size(sig_a)
