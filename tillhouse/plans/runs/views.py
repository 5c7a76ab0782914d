"""Deduplicated views over the run files, which contain duplicate and redelivered rows.

Transactions keep their earliest record. Customers and products keep their latest snapshot.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import with_column_evaluated_once, union_all
from tillhouse.functions.dates import purchase_date
from tillhouse.functions.money import line_total
from tillhouse.operators.joins import salted_join
from tillhouse.operators.versions import earliest, get_latest_records
from tillhouse.sources.tables import CUSTOMER_TYPES, Runs

# The ID ranges of the two customer types overlap, so customers need a composite key.
CUSTOMER_KEY = ["cust_type", "unique_id"]


def with_day_and_amount(transactions: DataFrame) -> DataFrame:
    """Add the purchase ``day`` and ``amount`` columns, which are null where unknown."""
    return transactions.withColumns(
        {"day": purchase_date("date_purchased"), "amount": line_total()}
    )


def purchases(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions by ID, keeping the earliest record, and add ``day`` and ``amount``."""
    return with_day_and_amount(earliest(transactions, ["transaction_id"]))


def get_dated_purchases(transactions: DataFrame) -> DataFrame:
    """Return the deduplicated purchases whose earliest record has a valid purchase date."""
    return with_column_evaluated_once(
        purchases(transactions), "day", F.col("day")
    ).filter("day IS NOT NULL")


def union_customer_snapshots(runs: Runs) -> DataFrame:
    """Union both customer files, tagging each row with its ``cust_type``."""
    return union_all(
        runs[file].withColumn("cust_type", F.lit(cust_type))
        for file, cust_type in CUSTOMER_TYPES.items()
    )


def get_current_customers(runs: Runs) -> DataFrame:
    """Return the latest record for each customer of either type."""
    return get_latest_records(union_customer_snapshots(runs), CUSTOMER_KEY)


def get_customer_segments(runs: Runs) -> DataFrame:
    """Return each customer's key and current ``segment_id``."""
    return get_latest_records(
        union_customer_snapshots(runs).select(*CUSTOMER_KEY, "segment_id", "run_at"),
        CUSTOMER_KEY,
    ).drop("run_at")


def get_current_products(products: DataFrame) -> DataFrame:
    """Return the latest record for each product."""
    return get_latest_records(products, ["product_id"])


def skew_join_customers(
    purchases_df: DataFrame, customers: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Join purchases to customers, salting the customer keys that are skewed in ``raw_transactions``."""
    return salted_join(
        purchases_df,
        customers,
        CUSTOMER_KEY,
        ["transaction_id"],
        counted=raw_transactions,
    )


def get_orders(runs: Runs) -> DataFrame:
    """Return the purchases of customers that appear in any run, with each customer's current ``segment_id``."""
    return skew_join_customers(
        purchases(runs["transactions"]),
        get_customer_segments(runs),
        runs["transactions"],
    )


class Delivery(NamedTuple):
    """One file delivered by one run. ``run_at`` is a timezone-naive ISO string, so it sorts chronologically."""

    run_at: str
    run_id: str
    file: str
    n_rows: int

    @property
    def folder_day(self) -> str:
        return self.run_at[:10].replace("-", "")


def list_deliveries(runs: Runs) -> list[Delivery]:
    """List the files delivered by each run, oldest first. The result grows with the number of runs, not rows."""
    if not runs:
        return []
    delivery_keys = union_all(
        df.select("run_at", "run_id", F.lit(file).alias("file"))
        for file, df in runs.items()
    )
    row_counts = delivery_keys.groupBy("run_at", "run_id", "file").count()
    return sorted(
        Delivery(*row)
        for row in row_counts.withColumn("run_at", F.expr("string(run_at)")).collect()
    )


def select_deliveries(runs: Runs, deliveries: Collection[Delivery]) -> Runs:
    """Filter ``runs`` to the rows of the given deliveries, omitting files with no matching delivery."""
    selected = {}
    for file, df in runs.items():
        timestamps = sorted(
            {
                f"TIMESTAMP_NTZ '{delivery.run_at}'"
                for delivery in deliveries
                if delivery.file == file
            }
        )
        if timestamps:
            selected[file] = df.filter(f"run_at IN ({', '.join(timestamps)})")
    return selected


def split_backfill_and_latest(runs: Runs) -> list[Runs]:
    """Split an archive into incremental batches: a backfill of all earlier runs, if any, then the latest run."""
    deliveries = list_deliveries(runs)
    backfill = [
        delivery for delivery in deliveries if delivery.run_at < deliveries[-1].run_at
    ]
    batches = [backfill, deliveries[len(backfill) :]] if backfill else [deliveries]
    return [select_deliveries(runs, batch) for batch in batches]
