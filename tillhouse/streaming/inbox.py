"""The streaming source for transactions, and helpers for running queries on it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.execution import create_local_df, get_parallelism, new_scratch_path
from tillhouse.operators.versions import get_new_records
from tillhouse.plans.runs.views import split_backfill_and_latest, with_day_and_amount
from tillhouse.session import default_settings
from tillhouse.sources.files import Location
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table, run_schema

# State grows with the number of products or keys, so use RocksDB to keep it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

StartQuery = Callable[[DataFrame], StreamingQuery]


def read_inbox(
    spark: SparkSession, inbox_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream transactions from the Parquet files in ``inbox_dir``, oldest file first."""
    reader = spark.readStream.schema(run_schema("transactions"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_dir)


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint under ``output_dir``, so checkpoint and output share a lifecycle."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )


def start_stateful_query(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a stateful query using RocksDB and one state partition per core, unless the session overrides these."""
    # A query copies the session's settings when it starts.
    with default_settings(
        spark,
        ROCKSDB_STATE_SETTINGS
        | {"spark.sql.shuffle.partitions": str(get_parallelism(spark))},
    ):
        return start(writer, output_dir, interval)


def start_parquet_append(
    df: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a stateful query that appends its results to a Parquet table exactly once."""
    writer = df.writeStream.format("parquet").option("path", f"{output_dir}/rows")
    return start_stateful_query(df.sparkSession, writer, output_dir, interval)


def read_committed_output(
    spark: SparkSession, output_dir: str, schema: str
) -> DataFrame:
    """Read the rows written by committed batches of ``start_parquet_append``."""
    location = Location(spark, f"{output_dir}/rows")
    return (
        spark.read.schema(schema).parquet(location.path)
        if location.exists()
        else create_local_df(spark, [], schema)
    )


def await_completion(query: StreamingQuery) -> StreamingQuery:
    """Block until an ``availableNow`` query has processed all of its input."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def start_batch_updates(
    arrivals: DataFrame,
    output_dir: str,
    update_fn: Callable[[TableStore, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the tables in ``output_dir``.

    Spark may retry a batch after a failure, so ``update_fn`` must be idempotent: it has to skip keys that are
    already stored and commit all of its tables atomically.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        update_fn(TableStore(batch.sparkSession, output_dir), batch)

    return start(arrivals.writeStream.foreachBatch(process_batch), output_dir, interval)


def start_exactly_once_updates(
    arrivals: DataFrame,
    output_dir: str,
    update_fn: Callable[[TableStore, DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's updates with its batch ID and skips already committed batches."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, output_dir)
        if batch_id > store.notes.get("batch_id", -1):
            update_fn(store, batch, batch_id)
            store.publish(batch_id=batch_id)

    return start(arrivals.writeStream.foreachBatch(process_batch), output_dir, interval)


def append_new_purchases(
    store: TableStore, batch: DataFrame, *columns: str
) -> DataFrame:
    """Append the batch's previously unseen transactions to the ``purchases`` table and return the appended rows."""
    new_records = get_new_records(
        store.matching("purchases", "transaction_id", batch), batch, ["transaction_id"]
    )
    return store.append(
        "purchases",
        with_day_and_amount(new_records).select("transaction_id", *columns),
        by="transaction_id",
    )


def replay_deliveries(
    deliveries: Sequence[DataFrame], *query_starters: StartQuery
) -> None:
    """Write the deliveries to a new inbox in order, running each query to completion after every write."""
    spark = deliveries[0].sparkSession
    inbox_dir = new_scratch_path(spark, "inbox")
    for delivery in deliveries:
        delivery.write.mode("append").parquet(inbox_dir)
        for start_query in query_starters:
            await_completion(start_query(read_inbox(spark, inbox_dir)))


def replay_archive(
    spark: SparkSession, data_dir: str, *query_starters: StartQuery
) -> None:
    """Replay the archived transactions in run order: a backfill of all earlier runs, then the latest run."""
    transactions = read_table(spark, data_dir, "run_transactions")
    loads = split_backfill_and_latest({"transactions": transactions})
    replay_deliveries(
        [load.get("transactions", transactions) for load in loads], *query_starters
    )
