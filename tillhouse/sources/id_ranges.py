"""Summarize ID sets as min/max ranges for data skipping, so that disjoint sets can be detected without a scan."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import collect_if_small

MAX_RANGES = 32

Ranges = Sequence[Sequence[int]]

_MAX_BLOCKS = 10_000
_BLOCK_BITS = 8


def compute_covering_ranges(df: DataFrame, key: str) -> Ranges:
    """Return up to ``MAX_RANGES`` sorted (min, max) ranges that cover all IDs, split at the largest gaps."""
    ids_df, shift_bits, blocks = df.select(key).dropna(), 0, None
    while blocks is None:
        shift_bits += _BLOCK_BITS
        blocks = collect_if_small(
            ids_df.groupBy(F.shiftright(key, shift_bits)).agg(F.min(key), F.max(key)),
            _MAX_BLOCKS,
        )
    blocks = sorted(block[1:] for block in blocks)
    indices_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
    )
    split_indices = sorted(
        i
        for i in indices_by_gap[: MAX_RANGES - 1]
        if blocks[i][0] - blocks[i - 1][1] > 1
    )
    return [
        (blocks[start][0], blocks[end - 1][1])
        for start, end in pairwise([0, *split_indices, len(blocks)])
        if blocks
    ]


def ranges_overlap(left: Ranges, right: Ranges) -> bool:
    return any(
        left_min <= right_max and right_min <= left_max
        for left_min, left_max in left
        for right_min, right_max in right
    )


def build_range_filter(key: str, ranges: Ranges) -> Column:
    """Build a range predicate that can be pushed down to Parquet row group and page statistics."""
    return F.expr(
        " OR ".join(f"({key} >= {low} AND {key} <= {high})" for low, high in ranges)
        or "false"
    )
