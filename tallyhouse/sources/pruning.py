"""Key range filters for data skipping when looking up a batch's ids in a large table."""

from __future__ import annotations

from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids within a block of this size typically share a Parquet page, so finer ranges would not help.
BLOCK_BITS = 10
MAX_BLOCKS = 4096
MAX_RANGES = 128


def build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering every `key` value in `batch_df`, including null.

    The number of ranges is bounded, so other values may also match. Ranges are split at the largest
    gaps so that an outlier id does not widen them. Scans of a table sorted by id can skip the files
    and pages between ranges.
    """
    for bits in count(BLOCK_BITS, 7):
        blocks_df = batch_df.groupBy(F.shiftright(key, bits)).agg(
            F.min(key), F.max(key)
        )
        block_stats = blocks_df.limit(MAX_BLOCKS + 1).collect()
        if len(block_stats) <= MAX_BLOCKS:
            break

    ranges = sorted(
        (low, high) for block, low, high in block_stats if block is not None
    )
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    largest_gap_indices = sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1]
    splits = sorted(
        {0, len(ranges), *(i for i in largest_gap_indices if gaps[i] > 2**BLOCK_BITS)}
    )
    predicates = [
        f"{key} >= {ranges[start][0]}L AND {key} <= {ranges[stop - 1][1]}L"
        for start, stop in pairwise(splits)
    ]
    if len(ranges) < len(block_stats):
        predicates.append(f"{key} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")
