"""Daily sales metrics, updated incrementally from the transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import new_output_path
from tillhouse.sources.store import TableStore
from tillhouse.streaming.inbox import (
    append_new_purchases,
    replay_archive,
    start_batch_updates,
)


def update_daily_metrics(store: TableStore, batch: DataFrame) -> None:
    """Add the batch's new transactions to the per-day totals in ``daily_metrics``."""
    new_purchases = append_new_purchases(
        store, batch, "day", "cust_type", "amount"
    ).filter("day IS NOT NULL")
    increments = new_purchases.fillna({"amount": 0.0}).selectExpr(
        "day",
        "1L AS n_purchases",
        "amount AS daily_sales",
        "if(cust_type = 'Cust1', amount, 0) AS cust1_sales",
        "if(cust_type = 'Cust2', amount, 0) AS cust2_sales",
        "if(cust_type = 'Cust1', 1L, 0) AS cust1_purchases",
        "if(cust_type = 'Cust2', 1L, 0) AS cust2_purchases",
    )
    metrics = (
        increments.unionByName(store["daily_metrics"])
        if "daily_metrics" in store
        else increments
    )
    store.replace(
        "daily_metrics",
        metrics.groupBy("day").agg(
            *(F.sum(name).alias(name) for name in metrics.columns[1:])
        ),
    )
    store.publish()


def start_daily_metrics(
    arrivals: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the ``daily_metrics`` table in ``output_dir``."""
    return start_batch_updates(arrivals, output_dir, update_daily_metrics, interval)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all runs and return daily purchase counts and sales, in total and by customer type."""
    output_dir = new_output_path(spark, "daily-metrics")
    replay_archive(
        spark, data_dir, lambda arrivals: start_daily_metrics(arrivals, output_dir)
    )
    return TableStore(spark, output_dir)["daily_metrics"]
