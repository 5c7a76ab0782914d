"""Deterministic sampling: a given seed produces the same sample regardless of input order or partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.chance import Seed, uniform
from tillhouse.operators.joins import lookup_join

# Number of hash buckets for each group's options, so that no task has to hold an entire group.
_BUCKETS = 4096
# Number of blocks the unit interval is split into, so that a draw's bucket can be found with an equi-join.
_BUCKET_BLOCKS = 128


def sample_at_most(
    df: DataFrame, sample_size: int, id_cols: Sequence[str], seed: Seed
) -> DataFrame:
    """Return a uniform sample of exactly ``sample_size`` rows, or all rows if the input is no larger than that.

    The rows with the lowest random values are selected. Values more than ten standard deviations above the expected
    cutoff are filtered out during the scan, so the final sort sees only slightly more than ``sample_size`` rows.
    """
    row_count = df.count()
    if row_count <= sample_size:
        return df
    random_value = uniform(seed, *id_cols)
    cutoff = (sample_size + 10 * math.sqrt(sample_size) + 100) / row_count
    return (
        df.filter(random_value < cutoff)
        .orderBy(random_value, *id_cols)
        .limit(sample_size)
    )


def sample_weighted(
    requests: DataFrame,
    options: DataFrame,
    keys: Sequence[str],
    option_id: str,
    id_cols: Sequence[str],
    seed: Seed,
) -> DataFrame:
    """Sample one option per request from those with matching ``keys``, with probability proportional to ``weight``.

    ``option_id`` uniquely identifies an option within its group. The sampled option's columns are added to each
    request, and requests without options are dropped. Requests with different ``id_cols`` values draw independently.

    Sampling has two stages: each request draws one of its group's hash buckets, then an option within that bucket.
    This is exact and scales to groups of any size. ``options`` is read twice.
    """
    bucket_keys = [*keys, "_bucket"]
    options = options.filter("weight > 0").withColumn(
        "_bucket", F.pmod(F.xxhash64(option_id), F.lit(_BUCKETS))
    )

    buckets = options.groupBy(*bucket_keys).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("_size")
    )
    n_blocks = F.lit(_BUCKET_BLOCKS)
    bucket_draw = uniform(f"{seed}:bucket", *id_cols)
    bucketed_df = _match_draws_to_intervals(
        requests,
        _build_cumulative_intervals(buckets, keys, ["_bucket"], n_blocks),
        keys,
        bucket_draw,
        n_blocks,
    )

    bucket_size = F.count("*").over(Window.partitionBy(*bucket_keys))
    intervals = _build_cumulative_intervals(
        options, bucket_keys, [option_id], bucket_size
    )
    sampled_df = _match_draws_to_intervals(
        bucketed_df,
        intervals,
        bucket_keys,
        uniform(f"{seed}:option", *id_cols),
        F.col("_size"),
    )
    return sampled_df.drop("_bucket", "_size")


def _build_cumulative_intervals(
    options: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_blocks: Column
) -> DataFrame:
    """Compute each option's cumulative probability interval, with one row per block that the interval overlaps."""
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_weight, cumulative_weight, total_weight = (
        F.coalesce(
            F.sum("weight").over(
                group_window.rowsBetween(Window.unboundedPreceding, frame_end)
            ),
            F.lit(0),
        )
        for frame_end in (-1, Window.currentRow, Window.unboundedFollowing)
    )
    intervals = options.withColumns(
        {
            "_from": preceding_weight / total_weight,
            "_to": cumulative_weight / total_weight,
            "_blocks": n_blocks,
        }
    )
    overlapping_blocks = F.expr(
        "explode(sequence(floor(_from * _blocks), floor(_to * _blocks)))"
    )
    return intervals.withColumn("_block", overlapping_blocks).drop("weight", "_blocks")


def _match_draws_to_intervals(
    requests: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    draw: Column,
    n_blocks: Column,
) -> DataFrame:
    draws = requests.withColumns({"_ticket": draw, "_block": F.floor(draw * n_blocks)})
    matches = lookup_join(draws, intervals, [*keys, "_block"]).filter(
        "_from <= _ticket AND _ticket < _to"
    )
    return matches.drop("_ticket", "_block", "_from", "_to")
