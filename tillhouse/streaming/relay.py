"""Staging and event-time helpers for chaining streaming queries.

A stateful operator processes all rows for a key in one task. To avoid skew, an upstream query pre-aggregates each
micro-batch across all tasks and stages only those aggregates for the downstream stateful query.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.sources.files import Location

# Event time is scaled to one second per calendar day. Watermarks start in 1970 and pandas timestamps end in 2262, so
# without scaling some valid purchase dates would be dropped and others would fail the query.
MILLISECONDS_PER_DAY = 1000

_EPOCH_ORDINAL = dt.date(1970, 1, 1).toordinal()


def date_to_ordinal(day: ColumnOrName) -> Column:
    """Convert a date to its ordinal, matching ``datetime.date.toordinal``."""
    return (F.unix_date(day) + _EPOCH_ORDINAL).cast("bigint")


def ordinal_to_date(ordinal: ColumnOrName) -> Column:
    """Convert an ordinal to a date, or null if it is out of range."""
    return F.date_from_unix_date((as_column(ordinal) - _EPOCH_ORDINAL).try_cast("int"))


def with_event_time_watermark(df: DataFrame, grace_days: float) -> DataFrame:
    """Derive the event-time column ``clock`` from ``day_no`` and set a watermark delay of ``grace_days``."""
    timestamped = df.withColumn("clock", F.timestamp_seconds("day_no"))
    return timestamped.withWatermark(
        "clock", f"{round(grace_days * MILLISECONDS_PER_DAY)} milliseconds"
    )


class StagingFolder:
    """A staging directory of named batches. Writes are atomic and idempotent per name."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self._folder = Location(spark, path)
        self._schema = schema

    def has_sent(self, name: str) -> bool:
        return (self._folder / f"sent-{name}").exists()

    def require_settled(self, last_batch_id: int) -> None:
        """Raise if the batch after ``last_batch_id`` staged its rows but was interrupted before committing."""
        if self.has_sent(str(last_batch_id + 1)):
            raise RuntimeError(
                "A batch was stopped halfway. Run its query again first."
            )

    def send(self, name: str, df: DataFrame) -> None:
        if not self.has_sent(name):
            with self._folder.temporary("_staging") as temp_dir:
                df.write.parquet(temp_dir.path)
                temp_dir.move_to(self._folder / f"sent-{name}")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self._schema).parquet(
            f"{self._folder.path}/sent-*"
        )

    def everything(self) -> DataFrame:
        paths = [
            f"{self._folder.path}/{name}" for name in self._folder.names("sent-.*")
        ]
        return self.spark.read.schema(self._schema).parquet(*paths)
