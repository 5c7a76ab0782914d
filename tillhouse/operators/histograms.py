"""Equal-width histograms in one or two dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import lookup_join

# Prevents floating-point rounding from assigning a value on a bin's lower edge to the previous bin.
_BIN_EDGE_TOLERANCE = 1e-9


def histogram(
    df: DataFrame, keys: Sequence[str], bins: int = 30, weights: Sequence[str] = ()
) -> DataFrame:
    """Bin the non-null ``value`` column per group, returning ``bin``, ``lower_edge``, ``upper_edge`` and ``count``.

    The bins span the group's range, or a unit interval around a constant value. Empty bins are kept.
    If ``weights`` is given, the sums of those columns replace the count. Scans ``df`` twice.
    """
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = [
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    ]
    ranges = materialize(df.groupBy(*keys).agg(*bounds))
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_index = F.col("bin")
    value_bin = F.least(
        F.floor(
            F.try_divide((F.col("value") - low) * bins, span) + _BIN_EDGE_TOLERANCE
        ),
        F.lit(bins - 1),
    )
    aggs = [F.sum(name).alias(name) for name in weights] or [
        F.count("*").alias("count")
    ]
    counts = (
        lookup_join(df, ranges, keys)
        .groupBy(*keys, value_bin.cast("int").alias("bin"))
        .agg(*aggs)
    )
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (low + span * bin_index / bins).alias("lower_edge"),
        (low + span * (bin_index + 1) / bins).alias("upper_edge"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in weights or ["count"]),
    )


def histogram_2d(
    points: DataFrame, axes: Sequence[str], label: str, bins: int
) -> DataFrame:
    """Aggregate scatter plot points into a grid of at most ``bins`` cells per axis, omitting empty cells.

    Each point is weighted by ``count``. A cell has an ``<axis>_bin`` and a mean coordinate per axis, ``n_rows``,
    ``n_labels``, its most frequent ``label`` (ties go to the lowest) and that label's ``share``. Points with
    a null coordinate are dropped, and a constant axis has one bin. Scans ``points`` twice.
    """
    points = points.select(*axes, label, "count").dropna(subset=list(axes))
    ranges = points.agg(*(F.struct(F.min(axis), F.max(axis)) for axis in axes)).first()
    bin_cols = {}
    for axis, (low, high) in zip(axes, ranges, strict=True):
        scaled = F.coalesce(
            F.try_divide((F.col(axis) - low) * bins, F.lit(high) - low), F.lit(0)
        )
        bin_cols[f"{axis}_bin"] = F.least(
            F.floor(scaled + _BIN_EDGE_TOLERANCE), F.lit(bins - 1)
        ).cast("int")
    n_rows = F.sum("count")
    weighted_sums = [F.sum(F.col(axis) * F.col("count")).alias(axis) for axis in axes]
    by_label = (
        points.withColumns(bin_cols)
        .groupBy(*bin_cols, label)
        .agg(n_rows.alias("count"), *weighted_sums)
    )
    return by_label.groupBy(*bin_cols).agg(
        *((F.sum(axis) / n_rows).alias(axis) for axis in axes),
        n_rows.alias("n_rows"),
        F.count("*").alias("n_labels"),
        F.min_by(label, F.struct(-F.col("count"), label)).alias(label),
        (F.max("count") / n_rows).alias("share"),
    )
