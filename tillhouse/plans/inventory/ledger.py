"""Replay observed demand against the reorder rules to derive sales, lost sales, orders and stockouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.replenishment import build_daily_ledger, replay_demand
from tillhouse.plans.inventory.ordering import (
    lead_time_days,
    order_size,
    reorder_point,
    start_stock,
)
from tillhouse.plans.runs.views import get_current_products, get_dated_purchases
from tillhouse.sources.tables import read_runs


def build_reorder_rules(product_snapshots: DataFrame) -> DataFrame:
    """Return the reorder rule for each product whose latest record has a positive EOQ and a lead time."""
    return (
        get_current_products(product_snapshots)
        .filter("eoq > 0 AND lead_days IS NOT NULL")
        .select(
            "product_id",
            start_stock("eoq").alias("start_stock"),
            reorder_point("eoq").alias("reorder_below"),
            order_size("eoq").alias("order_size"),
            lead_time_days().alias("lead_days"),
        )
    )


def aggregate_daily_demand(purchases_df: DataFrame) -> DataFrame:
    """Sum the units demanded per product and day, excluding returns and undated purchases."""
    valid_purchases = purchases_df.filter(
        "product_id IS NOT NULL AND day IS NOT NULL AND quantity > 0"
    )
    return valid_purchases.groupBy("product_id", "day").agg(
        F.sum("quantity").alias("demand")
    )


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, units sold, lost, ordered and received, and closing stock per product and calendar day."""
    runs = read_runs(spark, data_dir, "products", "transactions")
    demand = aggregate_daily_demand(get_dated_purchases(runs["transactions"]))
    sales_days = materialize(
        replay_demand(demand, build_reorder_rules(runs["products"]))
    )
    return build_daily_ledger(
        sales_days, sales_days.agg(F.expr("date_from_unix_date(max(day_no))")).scalar()
    )


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of products with no closing stock and the lost demand for each day."""
    daily_stats = (
        stock_ledger(spark, data_dir)
        .groupBy("day")
        .agg(
            F.expr("count(*) AS n_products"),
            F.expr("count_if(end_stock = 0) AS stockout_count"),
            F.expr("count_if(end_stock = 0) / count(*) AS stockout_rate"),
            F.expr("sum(lost) AS lost_units"),
        )
    )
    return daily_stats.withColumn(
        "mean_stockout_rate", F.expr("avg(stockout_rate) OVER ()")
    )
