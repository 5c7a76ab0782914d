"""Deduplicate versioned records and merge batches into stored tables.

Records are deduplicated within each input partition before the shuffle (Spark plans a partial window group limit for
``row_number() = 1``), so even a key with a billion duplicates shuffles only one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import union_all

# Maximum number of rows in a batch whose keys are broadcast.
MAX_BROADCAST_KEYS = 1_000_000


class AffectedRowFilter:
    """Identify the stored rows that a batch may change, without shuffling the stored table.

    If the batch has too many rows to broadcast its keys, all stored rows are treated as affected.
    """

    def __init__(self, batch_df: DataFrame, keys: Sequence[str]):
        self._is_small = batch_df.count() <= MAX_BROADCAST_KEYS
        self._keys = F.broadcast(
            batch_df.select(*keys).toDF(*(f"_touched_{key}" for key in keys))
        )
        self._equal = [F.col(key).eqNullSafe(F.col(f"_touched_{key}")) for key in keys]

    def split(self, existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``existing_df`` into potentially affected rows and unaffected rows."""
        if not self._is_small:
            return existing_df, existing_df.limit(0)
        return existing_df.join(self._keys, self._equal, "semi"), existing_df.join(
            self._keys, self._equal, "anti"
        )


def _first(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_version", row_number).filter("_version = 1").drop("_version")


def earliest(
    df: DataFrame, keys: Sequence[str], order_col: str = "run_at"
) -> DataFrame:
    """Return the record with the lowest ``order_col`` for each key, preserving nulls in its other columns."""
    return _first(df, keys, F.asc(order_col))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_col: str = "run_at"
) -> DataFrame:
    """Return the record with the highest ``order_col`` for each key, preserving nulls in its other columns."""
    return _first(df, keys, F.desc(order_col))


def upsert(
    existing_df: DataFrame | None,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_col: str = "run_at",
) -> DataFrame:
    """Merge a batch into the existing table, inserting new keys and replacing the entire row for existing keys.

    ``created_at`` and ``updated_at`` are derived from the batch's ``order_col``. The latest version from either side
    is kept, so batches can be replayed, regrouped or applied out of order. For small batches, unaffected existing
    rows pass through without a shuffle.
    """
    incoming_df = batch_df.withColumn("created_at", F.col(order_col)).withColumnRenamed(
        order_col, "updated_at"
    )
    payload = F.struct(
        *(name for name in batch_df.columns if name not in (*keys, order_col))
    )

    def merge_versions(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*keys).agg(
            F.max_by(payload, "updated_at").alias("newest"),
            F.min("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
        )
        return latest_df.select(*keys, "newest.*", "created_at", "updated_at")

    if existing_df is None:
        return merge_versions(incoming_df)
    affected_df, unaffected_df = AffectedRowFilter(batch_df, keys).split(existing_df)
    return merge_versions(incoming_df.unionByName(affected_df)).unionByName(
        unaffected_df
    )


def get_new_records(
    existing_df: DataFrame | None,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_col: str = "run_at",
) -> DataFrame:
    """Return the records to insert into an append-only table: the earliest batch record for each new key.

    Key comparison is null-safe. Existing keys are unioned with the batch and sorted first, so the batch is shuffled
    only once. For a table with a long history, pass only the rows returned by ``TableStore.matching``.
    """
    if existing_df is None:
        return earliest(batch_df, keys, order_col)
    combined_df = union_all(
        [batch_df, existing_df.select(*keys, F.lit(True).alias("_stored"))]
    )
    deduplicated_df = _first(
        combined_df, keys, F.asc_nulls_last("_stored"), F.asc(order_col)
    )
    return deduplicated_df.filter("_stored IS NULL").drop("_stored")


def highest_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, used as the offset for new keys, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0
