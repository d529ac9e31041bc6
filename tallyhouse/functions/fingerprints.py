"""Fixed-size, order-independent fingerprints for groups of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashes are summed in chunks of this many bits, so a sum over 2^42 rows still fits in 64 bits.
CHUNK_BITS = 21


def multiset_fingerprint(*columns: str) -> Column:
    """Return an aggregate that is equal for groups with the same multiset of rows.

    It combines the XOR of one 64-bit row hash with the sum of another. Both support partial
    aggregation, so a group's rows are never collected. Spark's hash functions skip nulls, so each
    column's null flag is hashed too.
    """
    hash_inputs = [*columns, *(F.isnull(name) for name in columns)]
    xor_hash, sum_hash = (F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2))
    chunks = (
        F.shiftright(sum_hash, CHUNK_BITS * n).bitwiseAND(2**CHUNK_BITS - 1)
        for n in range(3)
    )
    return F.array(F.bit_xor(xor_hash), *map(F.sum, chunks))
