"""Order fact table partitioned by purchase date, so loads and queries touch only the relevant partitions::

    <root>/fct_order/refresh=<random name>/date_key=YYYYMMDD/part-*.parquet

Refreshes are copy-on-write: each partition with new rows is rewritten in full to a new directory, and then the
``refreshes`` table is published, recording how many rows each run added to each partition and where. Unlike an
in-place overwrite, this cannot lose a partition if the job fails midway, and never deletes files a reader is using.
"""

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df, materialize, get_parallelism
from tillhouse.functions.money import line_total, total
from tillhouse.operators.versions import get_new_records
from tillhouse.plans.runs.views import (
    CUSTOMER_KEY,
    split_backfill_and_latest,
    get_customer_segments,
    list_deliveries,
    select_deliveries,
    skew_join_customers,
)
from tillhouse.plans.warehouse.incremental_fact import FACT_KEY, to_fact_rows
from tillhouse.sources.files import Location
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_runs

RECENT_DAYS = 365
FACT_SCHEMA = (
    "transaction_id bigint, cust_type string, unique_id bigint, product_id bigint, segment_id int, quantity int,"
    " unit_price double, category string, run_id string, run_at timestamp_ntz, date_key int"
)
REFRESHES_SCHEMA = (
    "date_key int, run_at timestamp_ntz, n_added bigint, version int, refresh string"
)

# The partition value Spark uses in the directory name for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DailyFact:
    """The latest published version of the fact table under ``root``.

    Partitions are identified by ``date_key``, which is ``None`` for rows without a date.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._store = TableStore(spark, root)
        self._rows_dir = f"{self._store.root}/fct_order"

    def refreshes(self) -> DataFrame:
        """Return the refresh log, with one row per run and partition it added rows to."""
        return (
            self._store["refreshes"]
            if "refreshes" in self._store
            else create_local_df(self.spark, [], REFRESHES_SCHEMA)
        )

    def folders(self) -> dict[int | None, str]:
        """Map each date key to its current partition directory. Safe to collect, as there is one entry per day."""
        latest_refreshes = (
            self.refreshes()
            .groupBy("date_key")
            .agg(F.max_by("refresh", "version"))
            .collect()
        )
        return {
            date_key: f"{self._rows_dir}/refresh={refresh_id}/date_key={date_key or _NULL_PARTITION}"
            for date_key, refresh_id in latest_refreshes
        }

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted partition directories, for cleanup under a retention policy."""
        table_dir = Location(self.spark, self._rows_dir)
        all_paths = {
            f"{table_dir.path}/{refresh_dir}/{partition_dir}"
            for refresh_dir in table_dir.names()
            for partition_dir in (table_dir / refresh_dir).names()
        }
        return sorted(all_paths - set(self.folders().values()))

    def read(self, date_keys: Iterable[int | None] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default. Files in other partitions are not listed or opened."""
        partition_paths = self.folders()
        empty_df = create_local_df(self.spark, [], FACT_SCHEMA)
        paths = [
            partition_paths[key]
            for key in (partition_paths if date_keys is None else date_keys)
            if key in partition_paths
        ]
        reader = self.spark.read.schema(FACT_SCHEMA).option("basePath", self._rows_dir)
        return reader.parquet(*paths).select(*empty_df.columns) if paths else empty_df

    def newest_day(self) -> DataFrame:
        """Read the partition for the latest purchase date."""
        return self.read(sorted(filter(None, self.folders()))[-1:])

    def since(self, start_date: dt.date | None = None) -> DataFrame:
        """Read rows dated on or after ``start_date``. Defaults to the 365 days ending on the latest purchase date."""
        keys_by_date = {
            dt.date.fromisoformat(f"{key:08d}"): key for key in self.folders() if key
        }
        start_ordinal = (
            start_date.toordinal()
            if start_date
            else max(keys_by_date, default=dt.date.min).toordinal() - RECENT_DAYS + 1
        )
        return self.read(
            key for day, key in keys_by_date.items() if day.toordinal() >= start_ordinal
        )

    def apply(self, transactions: DataFrame, segments: DataFrame) -> list[str]:
        """Insert rows with new keys from pending runs, and return the timestamps of those runs.

        Only customers in ``segments`` are loaded. Multiple runs are applied in one batch, producing the same rows
        and refresh history as applying them sequentially.
        """
        runs = {"transactions": transactions}
        applied_runs = set(self._store.notes.get("applied_runs", []))
        deliveries = {
            f"{delivery.run_at} {delivery.n_rows}": delivery
            for delivery in list_deliveries(runs)
        }
        pending = [
            delivery
            for run_key, delivery in deliveries.items()
            if run_key not in applied_runs
        ]
        if pending:
            self._refresh(
                to_fact_rows(select_deliveries(runs, pending)["transactions"]), segments
            )
            self._store.publish(applied_runs=sorted(applied_runs | set(deliveries)))
        return sorted({delivery.run_at for delivery in pending})

    def _refresh(self, incoming_df: DataFrame, segments: DataFrame) -> None:
        # The date is part of the key, so only partitions in the incoming batch need checking for duplicates.
        existing_df = (
            self.read(_collect_date_keys(incoming_df)) if self._store.version else None
        )
        new_df = materialize(
            skew_join_customers(
                get_new_records(existing_df, incoming_df, FACT_KEY),
                segments,
                incoming_df,
            )
        )
        refresh_id = f"r{uuid.uuid4().hex}"
        # Range partitioning writes one file for a low-volume date and splits a high-volume date across tasks.
        sort_cols = ["date_key", "transaction_id"]
        merged_df = (
            self.read(_collect_date_keys(new_df))
            .unionByName(new_df)
            .repartitionByRange(get_parallelism(self.spark), *sort_cols)
        )
        writer = merged_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            "date_key"
        )
        writer.parquet(f"{self._rows_dir}/refresh={refresh_id}")
        log_entries = new_df.groupBy("date_key", "run_at").agg(
            F.count("*").alias("n_added")
        )
        log_entries = log_entries.withColumns(
            {"version": F.lit(self._store.version), "refresh": F.lit(refresh_id)}
        )
        self._store.replace(
            "refreshes", self.refreshes().unionByName(log_entries).repartition(1)
        )

    def describe(self) -> DataFrame:
        """Return the row count, customer count, sales and refresh statistics of each partition."""
        per_customer = (
            self.read()
            .groupBy("date_key", *CUSTOMER_KEY)
            .agg(F.count("*"), total(line_total()))
        )
        partition_stats = per_customer.toDF(
            "date_key", *CUSTOMER_KEY, "n_rows", "sales"
        ).groupBy("date_key")
        partition_stats = partition_stats.agg(
            *map(
                F.expr,
                ["sum(n_rows) n_rows", "count(*) n_customers", "sum(sales) sales"],
            )
        )
        refresh_stats = (
            self.refreshes()
            .groupBy(F.col("date_key").alias("day"))
            .agg(
                F.expr("count(DISTINCT run_at) AS n_refreshes"),
                F.expr("max(run_at) AS refreshed_at"),
                F.expr(
                    "sum(n_added) - min_by(n_added, struct(version, run_at)) AS backfilled_rows"
                ),
            )
        )
        summary = partition_stats.join(refresh_stats, F.expr("date_key <=> day")).drop(
            "day"
        )
        return summary.withColumn(
            "is_latest", F.expr("coalesce(date_key = max(date_key) OVER (), false)")
        )


def _collect_date_keys(df: DataFrame) -> list[int | None]:
    return [row.date_key for row in df.select("date_key").distinct().collect()]


def fact_partitions_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending runs to the date-partitioned order fact table and return a summary of each partition."""
    runs = read_runs(spark, data_dir, "transactions", "cust1", "cust2")
    fact = DailyFact(spark, output_dir)
    transactions = runs["transactions"]
    segments = materialize(get_customer_segments(runs))
    for batch in split_backfill_and_latest({"transactions": transactions}):
        fact.apply(batch.get("transactions", transactions), segments)
    return fact.describe()


def read_latest_orders(spark: SparkSession, fact_dir: str) -> DataFrame:
    """Read the orders for the latest purchase date from a date-partitioned fact table."""
    return DailyFact(spark, fact_dir).newest_day()


def read_recent_orders(
    spark: SparkSession, fact_dir: str, since: dt.date | None = None
) -> DataFrame:
    """Read orders on or after ``since`` from a date-partitioned fact table. Defaults to its latest 365 days."""
    return DailyFact(spark, fact_dir).since(since)
