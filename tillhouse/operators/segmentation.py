"""Model segment shares and attribute distributions, and sample synthetic members from the fitted model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize, union_all
from tillhouse.functions.chance import Seed
from tillhouse.operators.densities import Densities, sample_normal_component
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshaping import melt
from tillhouse.operators.sampling import sample_weighted
from tillhouse.sources.store import TableStore

# Minimum number of members needed to fit a segment's distributions.
MIN_SEGMENT_SIZE = 3


def compute_segment_sizes(
    members: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``segment_rows`` and ``segment_share`` for each ``segment_id`` that is large enough to model.

    The share's denominator counts all members, including those with no segment or in a skipped one.
    """
    sizes = members.groupBy(*group_by, "segment_id").agg(
        F.count("*").alias("segment_rows")
    )
    share = F.col("segment_rows") / F.sum("segment_rows").over(
        Window.partitionBy(*group_by)
    )
    is_eligible = F.col("segment_id").isNotNull() & (
        F.col("segment_rows") >= MIN_SEGMENT_SIZE
    )
    return sizes.withColumn("segment_share", share).filter(is_eligible)


def value_counts(
    members: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Count rows (``n_rows``) per group, ``attribute`` and non-null ``value``, with values cast to string."""
    return (
        melt(members, keys, attributes)
        .groupBy(*keys, "attribute", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def compare_shares(
    real_df: DataFrame, synthetic_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compare real and synthetic shares of each non-null value, with the total variation distance per attribute."""
    combined_df = union_all(
        melt(df, [], attributes).withColumn("is_real", F.lit(is_real))
        for df, is_real in ((real_df, True), (synthetic_df, False))
    )
    counts = combined_df.groupBy("attribute", "value").agg(
        F.expr("count_if(is_real) AS n_real"),
        F.expr("count_if(NOT is_real) AS n_synthetic"),
    )
    shares = counts.selectExpr(
        "attribute",
        "value",
        "coalesce(try_divide(n_real, sum(n_real) OVER (PARTITION BY attribute)), 0) AS real_share",
        "coalesce(try_divide(n_synthetic, sum(n_synthetic) OVER (PARTITION BY attribute)), 0) AS synthetic_share",
    )
    diffs = shares.withColumn("abs_diff", F.expr("abs(real_share - synthetic_share)"))
    return diffs.withColumn(
        "total_variation", F.expr("sum(abs_diff) OVER (PARTITION BY attribute) / 2")
    )


@dataclass(frozen=True)
class SegmentDistributions:
    """A population's segment shares and per-segment attribute distributions.

    ``shares`` has one row per segment, ``values`` holds the ``probability`` of each categorical value per segment,
    and ``densities`` holds a kernel density estimate per segment and numeric attribute.
    """

    categorical: list[str]
    numeric: list[str]
    shares: DataFrame
    values: DataFrame
    densities: Densities

    @classmethod
    def fit(
        cls, members: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
    ) -> "SegmentDistributions":
        """Fit the distributions to rows that have a ``segment_id``. ``members`` is read three times."""
        shares = materialize(compute_segment_sizes(members))
        eligible_members = lookup_join(members, shares, ["segment_id"])
        probabilities = value_counts(
            eligible_members, ["segment_id", "segment_rows"], categorical
        ).selectExpr(
            "segment_id",
            "attribute",
            "value",
            "n_rows",
            "n_rows / segment_rows AS probability",
        )
        numeric_values = melt(eligible_members, ["segment_id"], numeric, "double")
        densities = Densities.fit(
            numeric_values, ["segment_id", "attribute"], min_kernel_values=1
        )
        return cls(list(categorical), list(numeric), shares, probabilities, densities)

    def save(self, store: TableStore, **extra_tables: DataFrame) -> None:
        """Write and publish the distributions, along with any additional model tables."""
        tables = {
            "segment_shares": self.shares,
            "value_probabilities": self.values,
            "density_specs": self.densities.specs,
            "density_support": self.densities.support,
        }
        store.replace_all(tables | extra_tables)
        store.publish(categorical=self.categorical, numeric=self.numeric)

    @classmethod
    def load(cls, store: TableStore) -> "SegmentDistributions":
        densities = Densities(store["density_specs"], store["density_support"])
        attributes = store.notes["categorical"], store.notes["numeric"]
        return cls(
            *attributes,
            store["segment_shares"],
            store["value_probabilities"],
            densities,
        )

    def population(self) -> int:
        """Return the total number of members in the modelled segments."""
        return self.shares.agg(F.sum("segment_rows")).first()[0] or 0

    def synthesize(self, count: int, seed: Seed) -> DataFrame:
        """Generate ``count`` synthetic members, numbered by ``row_no``, or no rows if there are no segments.

        Each member's segment is sampled in proportion to segment size, then each attribute is sampled independently
        from that segment's distribution. Attributes with no observed values in the segment are null.
        """
        row_numbers = self.shares.sparkSession.range(1, count + 1).toDF("row_no")
        segments = self.shares.selectExpr("segment_id", "segment_rows AS weight")
        members = materialize(
            sample_weighted(
                row_numbers, segments, [], "segment_id", ["row_no"], f"{seed}:segment"
            )
        )

        categorical_options = self.values.selectExpr(
            "segment_id", "attribute", "value", "n_rows AS weight"
        )
        numeric_options = self.densities.components().withColumn(
            "value", F.col("centre").cast("string")
        )
        options = materialize(union_all([categorical_options, numeric_options]))
        requests = members.withColumn(
            "attribute", F.explode(F.lit(self.categorical + self.numeric))
        )
        id_cols = ["row_no", "attribute"]
        samples = sample_weighted(
            requests, options, ["segment_id", "attribute"], "value", id_cols, seed
        )
        samples = samples.withColumn("number", sample_normal_component(id_cols, seed))
        source_cols = dict.fromkeys(self.categorical, "value") | dict.fromkeys(
            self.numeric, "number"
        )
        attributes = samples.groupBy("row_no").agg(
            *(
                F.max(F.when(F.col("attribute") == name, F.col(source))).alias(name)
                for name, source in source_cols.items()
            )
        )
        return members.join(attributes, "row_no", "left")
