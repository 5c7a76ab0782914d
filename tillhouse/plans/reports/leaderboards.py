"""Top-N reports for the dashboards: recent transactions, top products and top customers."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import round_to_cents, order_value
from tillhouse.operators.ranking import top_n_rows
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.runs.views import get_dated_purchases, purchases
from tillhouse.plans.warehouse.loading import PRODUCT_ATTRIBUTES
from tillhouse.sources.tables import CUSTOMER_TYPES, read_runs, read_table

RECENT_DAYS = 365
RECENT_LIMIT = 50
LEADERBOARD_LIMIT = 20


def recent_transactions(
    spark: SparkSession,
    data_dir: str,
    limit: int = RECENT_LIMIT,
    since: dt.date | None = None,
) -> DataFrame:
    """Return the latest transactions on or after ``since``, with their order value.

    ``since`` defaults to one year before the latest run.
    """
    transactions = read_table(spark, data_dir, "run_transactions")
    default_since = transactions.agg(
        F.date_sub(F.max("run_at").cast("date"), RECENT_DAYS)
    ).scalar()
    recent = get_dated_purchases(transactions).filter(
        F.col("day") >= (F.lit(since) if since else default_since)
    )
    latest = top_n_rows(recent, [F.desc("day"), "transaction_id"], limit)
    return latest.select(
        "transaction_id",
        "list_rank",
        F.col("day").alias("date_purchased"),
        "category",
        "unit_price",
        "quantity",
        order_value().alias("order_value"),
    )


def build_leaderboard(
    snapshots: DataFrame,
    purchases_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the top entities in ``snapshots`` by purchase total (``total_sum``), with their latest attributes.

    Entities without purchases are ranked with a total of 0. Purchases are aggregated per key before the join.
    """
    purchase_totals = purchases_df.groupBy(key).agg(F.sum("amount").alias("total_sum"))
    latest = get_latest_records(snapshots.select(key, *attributes, "run_at"), [key])
    totals = latest.join(purchase_totals, key, "left").fillna({"total_sum": 0.0})
    return top_n_rows(totals, [round_to_cents("total_sum").desc(), key], limit).select(
        key, "list_rank", "total_sum", *attributes
    )


def top_products_by_sales(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_LIMIT
) -> DataFrame:
    """Return the top products by sales, with their current inventory attributes."""
    runs = read_runs(spark, data_dir, "products", "transactions")
    return build_leaderboard(
        runs["products"],
        purchases(runs["transactions"]),
        "product_id",
        PRODUCT_ATTRIBUTES,
        limit,
    )


def _top_customers(
    spark: SparkSession, data_dir: str, file: str, attributes: Sequence[str], limit: int
) -> DataFrame:
    runs = read_runs(spark, data_dir, file, "transactions")
    purchases_df = purchases(runs["transactions"]).filter(
        F.col("cust_type") == CUSTOMER_TYPES[file]
    )
    return build_leaderboard(runs[file], purchases_df, "unique_id", attributes, limit)


def top_cust1_by_spend(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_LIMIT
) -> DataFrame:
    """Return the top in-store customers by spend, with their attributes."""
    attributes = [
        "age",
        "gender",
        "city_category",
        "stay_in_current_city_years",
        "marital_status",
        "visit_prob",
    ]
    return _top_customers(spark, data_dir, "cust1", attributes, limit)


def top_cust2_by_spend(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_LIMIT
) -> DataFrame:
    """Return the top online customers by spend, with their attributes."""
    return _top_customers(spark, data_dir, "cust2", ["branch", "city", "gender"], limit)
