"""Register tables and views in the session catalog so that they can be queried with SQL."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import quoted


class Database:
    """A database of external Parquet tables in the session catalog.

    Each table version is written to its own directory and only then renamed to the target table name. Replacing a
    table therefore never deletes files, and a failed write leaves the existing table unchanged.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def kind(self, name: str) -> str:
        """Return the object type: ``table``, ``view`` or ``missing``."""
        return {None: "missing", "VIEW": "view"}.get(self._type(name), "table")

    def prepare(self, location: str, table_names: Iterable[str]) -> None:
        """Create the database if it doesn't exist. Fails if any of ``table_names`` is a managed table."""
        managed_tables = [name for name in table_names if self._type(name) == "MANAGED"]
        if managed_tables:
            raise FileExistsError(
                f"Replacing the managed tables {', '.join(managed_tables)} would delete their files."
            )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {{path}}",
            path=location,
        )

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        location: str,
        bucket_spec: tuple[int, str] | None = None,
    ) -> None:
        """Replace a table with ``df``, written to a new directory under ``location``.

        ``bucket_spec`` is an optional (number of buckets, bucket column) pair.
        """
        version = uuid.uuid4().hex
        writer = df.write
        if bucket_spec:
            num_buckets, key = bucket_spec
            # Write one file per bucket, except that a bucket with a skewed key is split across several tasks.
            rebalanced_df = df.withColumn(
                "_bucket", F.pmod(F.hash(key), F.lit(num_buckets))
            ).hint("rebalance", "_bucket")
            writer = (
                rebalanced_df.drop("_bucket")
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
        staging_table = self.qualified(f"{name}_{version}")
        writer.saveAsTable(
            staging_table, format="parquet", path=f"{location}/{name}/{version}"
        )
        self._release(name)
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.qualified(name)}")

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view. The tables it references are resolved by name at query time."""
        if self.kind(name) == "table":
            self._release(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _type(self, name: str) -> str | None:
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        return (
            catalog.getTable(qualified_name).tableType
            if catalog.tableExists(qualified_name)
            else None
        )

    def _release(self, name: str) -> None:
        """Drop a view or external table. Managed tables are skipped because dropping them would delete their files."""
        if object_type := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(self._type(name)):
            self.spark.sql(f"DROP {object_type} {self.qualified(name)}")
