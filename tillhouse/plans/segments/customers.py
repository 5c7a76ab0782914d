"""Segment statistics for the customers in the run files: sizes, attributes, order values and silhouette scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.densities import compute_density_curves
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scaling import standardize
from tillhouse.operators.segmentation import compute_segment_sizes, value_counts
from tillhouse.operators.silhouette import mean_silhouettes
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.runs.views import (
    get_current_customers,
    get_customer_segments,
    get_orders,
)
from tillhouse.sources.tables import CUSTOMER_TYPES, read_runs, read_table

CUSTOMER_ATTRIBUTES = {
    "cust1": [
        "gender",
        "city_category",
        "stay_in_current_city_years",
        "marital_status",
    ],
    "cust2": ["branch", "city", "customer_type", "gender", "payment_method"],
}
STORE_CUSTOMER_MEASURES = ["age", "visit_prob"]


def _with_source_system(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "source_system", F.expr("if(cust_type = 'Cust1', 'cust1', 'cust2')")
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and share of each customer segment that is large enough to model."""
    customers = _with_source_system(
        get_customer_segments(read_runs(spark, data_dir, *CUSTOMER_TYPES))
    )
    sizes = compute_segment_sizes(customers, ["source_system"])
    return sizes.withColumnsRenamed(
        {"segment_rows": "n_customers", "segment_share": "share"}
    )


def segment_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-segment probability of every attribute value seen for that customer type, including zeros."""
    attributes = list(
        dict.fromkeys(name for names in CUSTOMER_ATTRIBUTES.values() for name in names)
    )
    segment_keys = ["source_system", "segment_id"]
    customers = _with_source_system(
        get_current_customers(read_runs(spark, data_dir, *CUSTOMER_TYPES))
    )
    customers = materialize(customers.select(*segment_keys, *attributes))
    counts = value_counts(customers, segment_keys, attributes)
    distinct_values = counts.select("source_system", "attribute", "value").distinct()
    combinations = lookup_join(
        distinct_values,
        compute_segment_sizes(customers, ["source_system"]),
        ["source_system"],
    )
    return combinations.join(
        counts, [*segment_keys, "attribute", "value"], "left"
    ).selectExpr(
        *segment_keys,
        "attribute",
        "value",
        "coalesce(n_rows, 0) AS n_customers",
        "coalesce(n_rows, 0) / segment_rows AS probability",
    )


def segment_order_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of order values for each customer segment, on a 200-point grid."""
    orders = get_orders(read_runs(spark, data_dir, "transactions", *CUSTOMER_TYPES))
    order_values = orders.selectExpr(
        "cust_type", "segment_id", "amount AS value"
    ).dropna()
    return compute_density_curves(
        materialize(order_values), ["cust_type", "segment_id"]
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean silhouette scores of the store customer segments, using standardized age and visit probability."""
    customers = get_latest_records(
        read_table(spark, data_dir, "run_cust1"), ["unique_id"]
    )
    features_df = materialize(
        customers.select("segment_id", *STORE_CUSTOMER_MEASURES).dropna()
    )
    scaled_df = standardize(
        features_df, {name: name for name in STORE_CUSTOMER_MEASURES}
    )
    return mean_silhouettes(
        scaled_df, "segment_id", STORE_CUSTOMER_MEASURES
    ).withColumnRenamed("n_points", "n_customers")
