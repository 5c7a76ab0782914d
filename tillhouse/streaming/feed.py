"""An exactly-once feed of the purchases after a consumer's cursor."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import create_local_df, materialize, new_output_path
from tillhouse.functions.dates import purchase_date
from tillhouse.session import default_settings
from tillhouse.sources.store import TableStore
from tillhouse.streaming.inbox import replay_archive, start_stateful_query

START_DATE = dt.date(2023, 12, 31)
CURSOR = 100
FEED_SCHEMA = "step int, transaction_id bigint, day date"
FEED_KEY = ["step", "transaction_id"]
# How long the bounded feed retains a key in its deduplication state.
DEDUP_WINDOW = "1 hour"

# Disable row count tracking, which costs one disk lookup per row for state that is never evicted.
_NO_STATE_ROW_COUNT_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def _filter_after_cursor(
    transactions: DataFrame, start_date: dt.date, cursor: int
) -> DataFrame:
    purchases = transactions.select(
        "transaction_id", purchase_date("date_purchased").alias("day")
    )
    return purchases.select(
        F.datediff("day", F.lit(start_date)).alias("step"), "*"
    ).filter(F.col("step") > cursor)


def deduplicate_after_cursor(
    transactions: DataFrame, start_date: dt.date, cursor: int
) -> DataFrame:
    """Return the distinct purchases whose ``step`` (days since ``start_date``) is greater than ``cursor``.

    Accepts batch or streaming input. When streaming, Spark's state store retains every emitted key.
    """
    return _filter_after_cursor(transactions, start_date, cursor).dropDuplicates(
        FEED_KEY
    )


def start_feed(
    arrivals: DataFrame,
    output_dir: str,
    start_date: dt.date,
    cursor: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends purchases after the cursor to the Parquet directory ``<output_dir>/feed``."""
    writer = deduplicate_after_cursor(arrivals, start_date, cursor).writeStream.format(
        "parquet"
    )
    with default_settings(arrivals.sparkSession, _NO_STATE_ROW_COUNT_SETTINGS):
        return start_stateful_query(
            arrivals.sparkSession,
            writer.option("path", f"{output_dir}/feed"),
            output_dir,
            interval,
        )


def read_feed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the feed's output, excluding files from uncommitted batches."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{output_dir}/feed")


def stream_since_cursor(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = START_DATE,
    cursor: int = CURSOR,
) -> DataFrame:
    """Stream all runs and return the feed for a consumer at ``cursor``."""
    output_dir = new_output_path(spark, "feed")
    replay_archive(
        spark,
        data_dir,
        lambda arrivals: start_feed(arrivals, output_dir, start_date, cursor),
    )
    return read_feed(spark, output_dir)


def start_bounded_feed(
    arrivals: DataFrame,
    output_dir: str,
    start_date: dt.date,
    cursor: int,
    interval: str | None = None,
    memory: str = DEDUP_WINDOW,
) -> StreamingQuery:
    """Like ``start_feed``, but use bounded state and append to the ``feed`` table in ``output_dir``.

    Duplicates arriving within ``memory`` of a key's first arrival are dropped, after which the key is evicted. The
    watermark uses processing time rather than purchase date, so no row is late unless the clock moves back by more than
    ``memory``. Remaining rows are anti-joined against the stored feed, reading only parts with overlapping ID ranges.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        store = TableStore(batch.sparkSession, output_dir)
        candidates = materialize(batch.drop("arrived_at"))
        existing = store.matching("feed", "transaction_id", candidates)
        new_purchases = (
            candidates
            if existing is None
            else candidates.join(existing, FEED_KEY, "anti")
        )
        store.append(
            "feed",
            new_purchases.sortWithinPartitions("transaction_id"),
            by="transaction_id",
        )
        store.publish()

    timestamped = _filter_after_cursor(arrivals, start_date, cursor).withColumn(
        "arrived_at", F.current_timestamp()
    )
    deduplicated = timestamped.withWatermark(
        "arrived_at", memory
    ).dropDuplicatesWithinWatermark(FEED_KEY)
    return start_stateful_query(
        arrivals.sparkSession,
        deduplicated.writeStream.foreachBatch(write_batch),
        output_dir,
        interval,
    )


def stream_bounded_feed(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = START_DATE,
    cursor: int = CURSOR,
    memory: str = DEDUP_WINDOW,
) -> DataFrame:
    """Stream all runs and return the feed for a consumer at ``cursor``, keeping only recent keys in state."""
    output_dir = new_output_path(spark, "feed")
    replay_archive(
        spark,
        data_dir,
        lambda arrivals: start_bounded_feed(
            arrivals, output_dir, start_date, cursor, None, memory
        ),
    )
    return TableStore(spark, output_dir).get("feed") or create_local_df(
        spark, [], FEED_SCHEMA
    )
