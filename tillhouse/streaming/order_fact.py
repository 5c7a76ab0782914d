"""The order fact table, updated incrementally from the transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import materialize, new_output_path
from tillhouse.plans.runs.views import get_customer_segments
from tillhouse.plans.warehouse.incremental_fact import append_to_order_fact
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import CUSTOMER_TYPES, read_runs
from tillhouse.streaming.inbox import replay_archive, start_batch_updates


def start_order_fact(
    arrivals: DataFrame,
    segments: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends new orders from customers in ``segments`` to ``fct_order`` in ``output_dir``."""
    return start_batch_updates(
        arrivals,
        output_dir,
        lambda store, batch: append_to_order_fact(store, batch, segments),
        interval,
    )


def stream_incremental_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all runs and return the order fact table."""
    output_dir = new_output_path(spark, "order-fact")
    segments = materialize(
        get_customer_segments(read_runs(spark, data_dir, *CUSTOMER_TYPES))
    )
    replay_archive(
        spark,
        data_dir,
        lambda arrivals: start_order_fact(arrivals, segments, output_dir),
    )
    return TableStore(spark, output_dir)["fct_order"].drop("run_id")
