"""Compare the distributions of synthetic purchase amounts in the run files with those in the source datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    union_all,
)
from tillhouse.functions.money import line_total, to_usd
from tillhouse.operators.distances import compare_distributions
from tillhouse.operators.histograms import histogram
from tillhouse.operators.reshaping import melt
from tillhouse.plans.catalog.preparation import cast_invoice_columns
from tillhouse.plans.runs.views import purchases
from tillhouse.sources.store import publish_table
from tillhouse.sources.tables import CUSTOMER_TYPES, read_table

# The shopper dataset records amounts only.
COMPARED_MEASURES = [
    ("cust1", "amount"),
    ("cust2", "amount"),
    ("cust2", "unit_price"),
    ("cust2", "quantity"),
]

_GROUP_KEYS = ["source_system", "measure"]
_SAMPLE_TYPES = ("real", "synthetic")


def synthetic_amount_fidelity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the moments of the real and synthetic values and two distance metrics, per customer type and measure.

    Store customers are compared with the shopper purchases, and online customers with the invoices. The counts of
    both samples over shared bins are published as ``histograms``.
    """
    shoppers = read_table(spark, data_dir, "shopper_purchases").select(
        to_usd("purchase").alias("amount")
    )
    invoices = cast_invoice_columns(
        read_table(spark, data_dir, "commerce_invoices")
    ).withColumn("amount", line_total())
    purchases_df = purchases(read_table(spark, data_dir, "run_transactions"))
    synthetic_df = purchases_df.filter(
        F.col("cust_type").isin(*CUSTOMER_TYPES.values())
    )
    combined_df = union_all(
        [
            shoppers.selectExpr("*", "'cust1' AS source_system", "true AS is_real"),
            invoices.selectExpr("*", "'cust2' AS source_system", "true AS is_real"),
            synthetic_df.selectExpr(
                "*", "lower(cust_type) AS source_system", "false AS is_real"
            ),
        ]
    )
    long_df = melt(
        combined_df,
        ["source_system", "is_real"],
        ["amount", "unit_price", "quantity"],
        "double",
    )
    counts = materialize(
        long_df.filter("source_system = 'cust2' OR attribute = 'amount'")
        .groupBy("source_system", F.col("attribute").alias("measure"), "value")
        .agg(
            F.expr("count_if(is_real) AS real"),
            F.expr("count_if(NOT is_real) AS synthetic"),
        )
    )
    comparison_df, _ = run_concurrently(
        spark,
        [
            lambda: compare_distributions(counts, _GROUP_KEYS, _SAMPLE_TYPES),
            lambda: publish_table(
                histogram(counts, _GROUP_KEYS, weights=_SAMPLE_TYPES),
                output_dir,
                "histograms",
            ),
        ],
    )
    measures_df = create_local_df(
        spark, COMPARED_MEASURES, "source_system string, measure string"
    )
    return measures_df.join(comparison_df, _GROUP_KEYS, "left").fillna(
        0, [f"{sample_type}_n" for sample_type in _SAMPLE_TYPES]
    )
