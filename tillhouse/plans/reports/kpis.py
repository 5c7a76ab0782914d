"""KPI tables for the dashboards. An order is a purchase by a customer listed in at least one run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.money import round_to_cents, total
from tillhouse.plans.runs.views import (
    CUSTOMER_KEY,
    get_customer_segments,
    get_orders,
    purchases,
)
from tillhouse.sources.store import publish_table
from tillhouse.sources.tables import Runs, read_runs


def _read_orders(spark: SparkSession, data_dir: str) -> Runs:
    return read_runs(spark, data_dir, "transactions", "cust1", "cust2")


def aggregate_buyer_totals(purchases_df: DataFrame, segments: DataFrame) -> DataFrame:
    """Return segment, spend, order count and days from first to last order for each buyer in ``segments``.

    Purchases are pre-aggregated so that the join processes one row per buyer.
    """
    buyer_totals = purchases_df.groupBy(*CUSTOMER_KEY).agg(
        total("amount").alias("total_amount"),
        F.count("*").alias("total_orders"),
        F.datediff(F.max("day"), F.min("day")).alias("lifetime_days"),
    )
    return buyer_totals.join(segments, CUSTOMER_KEY)


def aggregate_customer_totals(runs: Runs) -> DataFrame:
    """Apply ``aggregate_buyer_totals`` to all customers listed in the runs."""
    return aggregate_buyer_totals(
        purchases(runs["transactions"]), get_customer_segments(runs)
    )


def aggregate_category_totals(
    orders: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Return spend, order count and average order value per category.

    Each row counts as one order, or as ``weight_col`` orders if given.
    """
    n_orders = F.sum(weight_col) if weight_col else F.count("*")
    totals = orders.groupBy("category").agg(
        total("amount").alias("total_spent"), n_orders.alias("total_orders")
    )
    return totals.withColumn("avg_order_value", F.expr("total_spent / total_orders"))


def count_orders_per_day(orders: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count orders per non-null day. Each row counts as one order, or as ``weight_col`` orders if given."""
    n_orders = (
        F.sum(F.when(F.isnotnull("day"), F.col(weight_col)))
        if weight_col
        else F.count("day")
    )
    daily_counts = orders.groupBy("day").agg(n_orders.alias("order_count"))
    return daily_counts.filter("order_count > 0").withColumnRenamed("day", "order_date")


def aggregate_by_category_and_day(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``aggregate_category_totals`` and ``count_orders_per_day`` in a single pass over the orders."""
    subtotals = materialize(
        orders.groupingSets([["category"], ["day"]], "category", "day").agg(
            (F.grouping("day") == 0).alias("by_day"),
            F.sum("amount").alias("amount"),
            F.count("*").alias("n_orders"),
        )
    )
    by_category = subtotals.filter("NOT by_day")
    by_day = subtotals.filter("by_day")
    return aggregate_category_totals(by_category, "n_orders"), count_orders_per_day(
        by_day, "n_orders"
    )


def rank_segments_by_spend(buyer_totals: DataFrame) -> DataFrame:
    agg_exprs = F.sum("total_amount").alias("total_spent"), F.sum("total_orders").alias(
        "total_orders"
    )
    rank = (
        F.rank()
        .over(Window.orderBy(round_to_cents("total_spent").desc()))
        .cast("bigint")
    )
    return (
        buyer_totals.groupBy("segment_id")
        .agg(*agg_exprs)
        .withColumn("spend_rank", rank)
    )


def kpi_clv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's lifetime value: amount spent, number of orders and days active."""
    return publish_table(
        aggregate_customer_totals(_read_orders(spark, data_dir)).drop("segment_id"),
        output_dir,
        "kpi_clv",
    )


def kpi_avg_cat_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish spend, order count and average order value, grouped by the raw category on each order."""
    return publish_table(
        aggregate_category_totals(get_orders(_read_orders(spark, data_dir))),
        output_dir,
        "kpi_avg_cat_orders",
    )


def kpi_purchase_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the number of orders on each purchase day."""
    return publish_table(
        count_orders_per_day(get_orders(_read_orders(spark, data_dir))),
        output_dir,
        "kpi_purchase_frequency",
    )


def kpi_segment_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish customer segments ranked by total spend; ties share a rank."""
    kpi = rank_segments_by_spend(
        aggregate_customer_totals(_read_orders(spark, data_dir))
    )
    return publish_table(kpi, output_dir, "kpi_segment_value")
