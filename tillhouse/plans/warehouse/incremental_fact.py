"""Incremental build of the order fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import date_key, purchase_date
from tillhouse.operators.versions import get_new_records
from tillhouse.plans.runs.views import (
    CUSTOMER_KEY,
    split_backfill_and_latest,
    get_customer_segments,
    skew_join_customers,
)
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_runs

FACT_KEY = ["transaction_id", "date_key", *CUSTOMER_KEY, "product_id"]
MEASURES = ["quantity", "unit_price", "category", "run_id"]


def to_fact_rows(transactions: DataFrame) -> DataFrame:
    """Project raw transactions to the fact table's key, measures and ``run_at``."""
    dated_df = transactions.withColumn(
        "day", purchase_date("date_purchased")
    ).withColumn("date_key", date_key("day"))
    return dated_df.select(*FACT_KEY, *MEASURES, "run_at")


def append_to_order_fact(
    store: TableStore,
    transactions: DataFrame,
    segments: DataFrame,
    full_refresh: bool = False,
) -> None:
    """Append known customers' transactions whose key is not yet in ``fct_order``, and publish the table.

    The key is date, customer, product and transaction, so reloading an increment, or a redelivery that changes
    only the price, adds no rows. Existing rows are never updated, unless ``full_refresh`` overwrites the table
    with only these transactions.
    """
    existing_df = (
        None
        if full_refresh
        else store.matching("fct_order", "transaction_id", transactions)
    )
    new_df = get_new_records(existing_df, to_fact_rows(transactions), FACT_KEY)
    fact_df = skew_join_customers(new_df, segments, transactions).select(
        *FACT_KEY, "segment_id", *MEASURES
    )
    if full_refresh:
        store.replace("fct_order", fact_df.limit(0))
    store.append(
        "fct_order", fact_df.sortWithinPartitions("transaction_id"), by="transaction_id"
    )
    store.publish()


def fct_order_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the order fact table, append the latest run's increment, and return the stored table."""
    runs = read_runs(spark, data_dir, "transactions", "cust1", "cust2")
    store = TableStore(spark, output_dir)
    segments = get_customer_segments(runs)
    transactions = runs["transactions"]
    for increment in split_backfill_and_latest({"transactions": transactions}):
        append_to_order_fact(
            store, increment.get("transactions", transactions), segments
        )
    return store["fct_order"]
