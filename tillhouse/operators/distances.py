"""Exact Kolmogorov-Smirnov and Wasserstein distances between two distributions of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import lookup_join


def compare_distributions(
    counts: DataFrame, keys: Sequence[str], sides: tuple[str, str]
) -> DataFrame:
    """Compute, per group, each side's ``_n``, ``_mean`` and population ``_std``, and the distances between sides.

    ``counts`` has one row per group and distinct ``value``, and one frequency column per side.
    ``ks_distance`` is the maximum difference between the two empirical CDFs and ``mover_distance`` (earth mover's
    distance) is the area between them. Both are null if either side is empty.

    Values are range-partitioned, and each partition's cumulative counts are offset by the preceding partitions' totals.
    """
    partition_keys = [*keys, "_run"]
    sorted_df = materialize(
        counts.orderBy(*keys, "value").withColumn("_run", F.spark_partition_id())
    )
    totals = sorted_df.groupBy(*partition_keys).agg(
        F.min("value").alias("first"),
        *(F.sum(side).alias(side) for side in sides),
        *(F.sum(F.col(side) * F.col("value")).alias(f"{side}_sum") for side in sides),
    )
    group_window = Window.partitionBy(*keys)
    offset_window = Window.partitionBy(*keys).orderBy("_run")
    stats = {f"{side}_n": F.sum(side).over(group_window) for side in sides}
    stats |= {
        f"{side}_mean": F.try_divide(
            F.sum(f"{side}_sum").over(group_window), stats[f"{side}_n"]
        )
        for side in sides
    }
    offsets = {
        f"{side}_before": F.sum(side).over(offset_window) - F.col(side)
        for side in sides
    }
    summary = totals.withColumns(
        stats | offsets | {"next_first": F.lead("first").over(offset_window)}
    )
    joined = lookup_join(
        sorted_df,
        materialize(summary.select(*partition_keys, *stats, *offsets, "next_first")),
        partition_keys,
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy("value")

    def ecdf(side: str) -> Column:
        return F.try_divide(
            F.col(f"{side}_before") + F.sum(side).over(partition_window),
            F.col(f"{side}_n"),
        )

    def population_std(side: str) -> Column:
        sum_squares = F.sum(F.col(side) * (F.col("value") - F.col(f"{side}_mean")) ** 2)
        return F.sqrt(F.try_divide(sum_squares, F.col(f"{side}_n"))).alias(
            f"{side}_std"
        )

    width = F.coalesce(
        F.lead("value").over(partition_window), "next_first", "value"
    ) - F.col("value")
    cdf_gaps = joined.withColumns(
        {"gap": F.abs(ecdf(sides[0]) - ecdf(sides[1])), "width": width}
    )
    return cdf_gaps.groupBy(*keys, *stats).agg(
        *map(population_std, sides),
        F.max("gap").alias("ks_distance"),
        F.expr("sum(gap * width) AS mover_distance"),
    )
