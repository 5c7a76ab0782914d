"""Train segment models on a dataset and persist the distributions needed to sample new members of each segment."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import materialize
from tillhouse.functions.chance import DEFAULT_SEED
from tillhouse.functions.dates import extract_date_parts
from tillhouse.functions.money import to_usd
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.kmeans import Clustering, FeatureSpace
from tillhouse.operators.profiling import profile
from tillhouse.operators.segmentation import SegmentDistributions
from tillhouse.plans.shoppers.invoices import CALENDAR_ATTRIBUTES, INVOICE_ATTRIBUTES
from tillhouse.plans.shoppers.purchases import SHOPPER_ATTRIBUTES
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table

N_SEGMENTS = 5


class Features(NamedTuple):
    """Feature columns for segmentation. A date column contributes its day, month and year as categorical features."""

    categorical: list[str]
    numeric: list[str]
    date_column: str | None = None

    @classmethod
    def from_classes(cls, column_classes: DataFrame) -> "Features":
        """Infer the features from a column profile, excluding ID and free-text columns."""
        classified_columns = sorted(
            column_classes.select("column_name", "column_class").collect()
        )

        def get_columns(target_class: str) -> list[str]:
            return [
                name
                for name, column_class in classified_columns
                if column_class == target_class
            ]

        return cls(
            get_columns("categorical"),
            get_columns("numeric"),
            min(get_columns("datetime"), default=None),
        )


SHOPPER_FEATURES = Features(SHOPPER_ATTRIBUTES, ["purchase"])
INVOICE_FEATURES = Features(
    [*INVOICE_ATTRIBUTES, "quantity"], ["unit_price", "rating"], "dtme"
)


class Segmentation(NamedTuple):
    members: DataFrame
    space: FeatureSpace
    clustering: Clustering


def cluster_into_segments(
    df: DataFrame, features: Features, k: int = N_SEGMENTS, seed: int = DEFAULT_SEED
) -> Segmentation:
    """Cluster rows into ``k`` segments with k-means. The result's ``members`` are the rows with their ``segment_id``."""
    categorical = features.categorical
    if features.date_column:
        df = df.withColumns(extract_date_parts(features.date_column))
        categorical = categorical + CALENDAR_ATTRIBUTES
    feature_space = FeatureSpace(df, categorical, features.numeric)
    clustering = feature_space.cluster(k, seed)
    return Segmentation(
        feature_space.assign(df, clustering, "segment_id"), feature_space, clustering
    )


def train_segment_model(
    df: DataFrame,
    store: TableStore,
    features: Features | None = None,
    k: int = N_SEGMENTS,
) -> None:
    """Profile a dataset, cluster it into segments and publish the model.

    If ``features`` is omitted, they are inferred from the profile. Writes ``column_classes``, ``members``,
    ``centres`` and the ``SegmentDistributions`` tables to ``store``.
    """
    column_classes = profile(df)
    if features is None:
        column_classes = materialize(column_classes)
        features = Features.from_classes(column_classes)
    members, feature_space, clustering = cluster_into_segments(df, features, k)
    distributions = SegmentDistributions.fit(
        store.replace("members", members),
        feature_space.indicators.attributes,
        feature_space.numeric,
    )
    distributions.save(
        store,
        column_classes=column_classes,
        centres=feature_space.centre_table({k: clustering}),
    )


def learn_shopper_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> TableStore:
    """Train and publish the segment model for the shopper purchases, with amounts converted to USD."""
    store = TableStore(spark, output_dir)
    purchases = read_table(spark, data_dir, "shopper_purchases").withColumn(
        "purchase", to_usd("purchase")
    )
    train_segment_model(purchases, store, SHOPPER_FEATURES)
    return store


def learn_invoice_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> TableStore:
    """Train and publish the segment model for the invoices."""
    store = TableStore(spark, output_dir)
    train_segment_model(
        read_table(spark, data_dir, "commerce_invoices"), store, INVOICE_FEATURES
    )
    return store


def shopper_segment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five shopper segments and return each purchase's segment and that segment's share of all purchases."""
    store = learn_shopper_segments(spark, data_dir, output_dir)
    shares = store["centres"].selectExpr(
        "cluster_id AS segment_id",
        "try_divide(n_rows, sum(n_rows) OVER ()) AS segment_share",
    )
    return lookup_join(
        store["members"].select("row_id", "segment_id"), shares, ["segment_id"]
    )


def invoice_segment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five invoice segments and return each categorical value's probability per segment, including date parts."""
    store = learn_invoice_segments(spark, data_dir, output_dir)
    mean_prices = store["centres"].selectExpr(
        "cluster_id AS segment_id", "mean['unit_price'] AS mean_unit_price"
    )
    segment_stats = (
        store["value_probabilities"]
        .join(store["segment_shares"], "segment_id")
        .join(mean_prices, "segment_id")
    )
    return segment_stats.select(
        "segment_id",
        "attribute",
        "value",
        "segment_rows",
        "segment_share",
        "mean_unit_price",
        "probability",
    )
