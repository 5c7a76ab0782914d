"""Per-group Gaussian kernel density estimation (KDE): fitting, sampling and evaluation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.chance import Seed, normal
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sampling import sample_weighted

# Groups with fewer values than this fall back to a single normal distribution instead of a KDE.
MIN_KERNEL_VALUES = 5
MIN_DEVIATION = 0.01
GRID_POINTS = 200

# Values are binned at 1/64 of a bandwidth and kernels are truncated at nine bandwidths. The combined
# approximation error is less than 0.2% of a curve's peak density.
_BINS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 9


def scott_bandwidth(count: Column, sample_std: Column) -> Column:
    """Return the bandwidth given by Scott's rule in one dimension, or 0 for a single value."""
    return F.pow(count, -0.2) * F.coalesce(sample_std, F.lit(0.0))


@dataclass(frozen=True)
class Densities:
    """One fitted distribution per group, held in two tables that can be stored and sampled without the source data.

    ``specs`` has one row per group: ``n_values``, ``sample_mean``, ``sample_std``, ``dist_type`` and either
    ``bandwidth`` (for ``kde``) or ``mean`` and ``std`` (for ``normal``). ``support`` has one row per group and
    distinct ``value``, with its ``weight``.
    """

    specs: DataFrame
    support: DataFrame

    @property
    def keys(self) -> list[str]:
        return [
            name for name in self.support.columns if name not in ("value", "weight")
        ]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        min_kernel_values: int = MIN_KERNEL_VALUES,
        default_mean: float = 0.0,
    ) -> "Densities":
        """Fit a distribution to each group's non-null entries in the ``value`` column. Scans ``df`` once.

        An all-null group gets a narrow normal distribution around ``default_mean``.
        """
        value_counts = (
            df.dropna(subset=list(keys))
            .groupBy(*keys, "value")
            .agg(F.count("value").alias("weight"))
        )
        support = materialize(value_counts)
        # Clamp the mean so that a constant group's mean is exact and its standard deviation is 0.
        means = support.groupBy(*keys).agg(
            F.expr(
                "least(greatest(try_divide(sum(value * weight), sum(weight)), min(value)), max(value)) AS mean"
            )
        )
        moments = (
            lookup_join(support, means, keys)
            .groupBy(*keys, "mean")
            .agg(
                F.expr("sum(weight) AS n_values"),
                F.expr("sum(weight * pow(value - mean, 2)) AS squares"),
            )
        )
        count = F.col("n_values")
        sum_squares = F.col("squares")
        use_kde = count >= min_kernel_values
        sample_std = F.sqrt(F.try_divide(sum_squares, count - 1))
        specs = moments.select(
            *keys,
            "n_values",
            F.when(use_kde, "kde").otherwise("normal").alias("dist_type"),
            F.when(~use_kde, F.coalesce("mean", F.lit(default_mean))).alias("mean"),
            F.when(
                ~use_kde,
                F.greatest(
                    F.sqrt(F.try_divide(sum_squares, count)), F.lit(MIN_DEVIATION)
                ),
            ).alias("std"),
            F.when(use_kde, scott_bandwidth(count, sample_std)).alias("bandwidth"),
            F.col("mean").alias("sample_mean"),
            sample_std.alias("sample_std"),
        )
        return cls(materialize(specs), support.filter("weight > 0"))

    def components(self) -> DataFrame:
        """Return each distribution as Gaussian mixture components with ``centre``, ``scale`` and ``weight``."""
        kernels = lookup_join(
            self.support, self.specs.filter("dist_type = 'kde'"), self.keys
        )
        normals = self.specs.filter("dist_type = 'normal'").selectExpr(
            *self.keys, "mean", "std", "1L"
        )
        return kernels.selectExpr(
            *self.keys, "value AS centre", "bandwidth AS scale", "weight"
        ).union(normals)

    def quantiles(self, n_quantiles: int) -> DataFrame:
        """Summarise each distribution as equally likely ``quantiles`` of its kernel centres, plus their ``scale``.

        Nearby centres are binned first, so that no single task has to hold all of a group's values.
        """
        centre_bin = F.coalesce(
            F.floor(F.try_divide(F.col("centre") * _BINS_PER_BANDWIDTH, "scale")),
            F.lit(0),
        )
        aggs = F.expr("sum(centre * weight) / sum(weight) AS centre"), F.expr(
            "sum(weight) AS weight"
        )
        binned = self.components().groupBy(*self.keys, "scale", centre_bin).agg(*aggs)
        probabilities = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
        quantiles = F.percentile("centre", probabilities, F.col("weight")).alias(
            "quantiles"
        )
        return binned.groupBy(*self.keys, "scale").agg(quantiles)

    def sample(
        self, requests: DataFrame, id_cols: Sequence[str], seed: Seed
    ) -> DataFrame:
        """Add a ``value`` sampled from each request's group distribution, dropping requests with no distribution."""
        sampled = sample_weighted(
            requests, self.components(), self.keys, "centre", id_cols, seed
        )
        return sampled.withColumn("value", sample_normal_component(id_cols, seed)).drop(
            "centre", "scale"
        )


def sample_normal_component(id_cols: Sequence[str], seed: Seed) -> Column:
    """Sample from the normal component defined by the ``centre`` and ``scale`` columns."""
    return F.col("centre") + F.col("scale") * normal(seed, *id_cols)


def compute_density_curves(
    df: DataFrame, keys: Sequence[str], n_points: int = GRID_POINTS
) -> DataFrame:
    """Evaluate the KDE of each group's ``value`` column on an evenly spaced grid from its minimum to its maximum.

    Constant groups and groups with fewer than three values are omitted. Values are finely binned before the
    shuffle, and each bin contributes only to grid points within the kernel cutoff. Scans ``df`` twice.
    """
    keys = list(keys)
    grid_params = materialize(
        df.groupBy(*keys)
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("low"),
            ((F.max("value") - F.min("value")) / (n_points - 1)).alias("step"),
            scott_bandwidth(F.count("value"), F.stddev_samp("value")).alias(
                "bandwidth"
            ),
        )
        .filter("n_values > 2 AND step > 0 AND bandwidth > 0")
    )
    low = F.col("low")
    step = F.col("step")
    bandwidth = F.col("bandwidth")
    centre = F.col("centre")
    bins = (
        lookup_join(df.dropna(subset=["value"]), grid_params, keys)
        .groupBy(
            *keys,
            low,
            step,
            bandwidth,
            F.floor((F.col("value") - low) / bandwidth * _BINS_PER_BANDWIDTH),
        )
        .agg(F.avg("value").alias("centre"), F.count("*").alias("weight"))
    )
    first_index = F.greatest(
        F.floor((centre - bandwidth * _KERNEL_CUTOFF - low) / step), F.lit(0)
    )
    last_index = F.least(
        F.ceil((centre + bandwidth * _KERNEL_CUTOFF - low) / step), F.lit(n_points - 1)
    )
    x = low + step * F.col("grid_index")
    kernel_sums = (
        bins.withColumn(
            "grid_index",
            F.explode(F.sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .groupBy(*keys, "grid_index")
        .agg(
            F.sum(
                F.col("weight") * F.exp(F.pow((x - centre) / bandwidth, 2) / -2)
            ).alias("height")
        )
    )
    grid = grid_params.withColumn(
        "grid_index", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    density = F.coalesce("height", F.lit(0.0)) / (
        F.col("n_values") * bandwidth * math.sqrt(math.tau)
    )
    return grid.join(kernel_sums, [*keys, "grid_index"], "left").select(
        *keys,
        "grid_index",
        x.alias("x"),
        "n_values",
        "bandwidth",
        density.alias("density"),
    )
