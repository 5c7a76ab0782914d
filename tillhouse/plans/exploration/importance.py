"""Feature importance for purchase amounts and invoice totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.chance import DEFAULT_SEED
from tillhouse.functions.money import to_usd
from tillhouse.operators.encoding import nullify_baselines
from tillhouse.operators.importance import feature_importance
from tillhouse.plans.shoppers.invoices import INVOICE_ATTRIBUTES
from tillhouse.plans.shoppers.purchases import SHOPPER_ATTRIBUTES
from tillhouse.sources.store import publish_table
from tillhouse.sources.tables import read_table

TOP_FEATURES = 10


def _publish_top_features(importances: DataFrame, output_dir: str | None) -> DataFrame:
    publish_table(
        importances.filter(F.col("list_rank") <= TOP_FEATURES),
        output_dir,
        "top_features",
    )
    return importances


def purchase_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each shopper attribute value's importance for the purchase amount, and publish the top ten."""
    purchases = nullify_baselines(
        read_table(spark, data_dir, "shopper_purchases"), SHOPPER_ATTRIBUTES
    )
    purchases_usd = purchases.withColumn("purchase", to_usd("purchase"))
    return _publish_top_features(
        feature_importance(purchases_usd, SHOPPER_ATTRIBUTES, "purchase", DEFAULT_SEED),
        output_dir,
    )


def invoice_total_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each invoice attribute value's importance for the invoice total, and publish the top ten."""
    invoices = nullify_baselines(
        read_table(spark, data_dir, "commerce_invoices"), INVOICE_ATTRIBUTES
    )
    deduplicated = invoices.select(
        "invoice_id", *INVOICE_ATTRIBUTES, "total"
    ).distinct()
    return _publish_top_features(
        feature_importance(deduplicated, INVOICE_ATTRIBUTES, "total", DEFAULT_SEED),
        output_dir,
    )
