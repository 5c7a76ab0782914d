"""A versioned store of Parquet tables with atomic multi-table commits.

Each write creates a new directory (a part), and a numbered manifest lists the parts that make up each table::

    <root>/<table>/<random name>/part-*.parquet
    <root>/_manifests/00000007.json

Writes only become visible when the next manifest is created, so a job can fail at any point and be rerun safely.
Files are never overwritten or deleted, so readers of an earlier version are unaffected.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.execution import run_concurrently, create_local_df, new_output_path
from tillhouse.sources.files import Location
from tillhouse.sources.id_ranges import (
    compute_covering_ranges,
    ranges_overlap,
    build_range_filter,
)

MAX_BROADCAST_IDS = 1_000_000
# Tiered compaction: this many parts at the same level are merged into one, so each row is rewritten O(log n) times.
PARTS_PER_MERGE = 16


class TableStore:
    """The latest committed tables under ``root``, plus any uncommitted writes made through this instance.

    If ``root`` is omitted, the store uses a new directory in the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_output_path(spark, "tables")).rstrip("/")
        self._manifests = Location(spark, f"{self.root}/_manifests")
        manifest_files = self._manifests.names(r"\d+\.json")
        manifest = (
            json.loads((self._manifests / manifest_files[-1]).first_line())
            if manifest_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._indexed: dict[str, dict] = manifest.get("indexed", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        return self._scan(table["parts"], StructType.fromJson(table["schema"]))

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or ``None`` if it doesn't exist."""
        return self[name] if name in self else None

    def matching(self, name: str, key: str, batch_df: DataFrame) -> DataFrame | None:
        """Return a superset of the rows whose integer ``key`` is in ``batch_df``, or ``None`` if the table is missing.

        Parts appended ``by`` this key are pruned unless their ID ranges overlap the batch's, and predicate pushdown
        skips data outside the batch's ranges in the remaining parts. If few enough batch IDs are at or below the
        maximum stored ID, they are broadcast for a semi join, so that only exact matches are shuffled downstream.
        """
        if name not in self:
            return None
        batch_ranges = compute_covering_ranges(batch_df, key)
        table = self._tables[name]
        part_ranges = {
            part: self._indexed.get(part, {}).get(key, batch_ranges)
            for part in table["parts"]
        }
        parts = [
            part
            for part, ranges in part_ranges.items()
            if ranges_overlap(ranges, batch_ranges)
        ]
        pruned_df = self._scan(parts, StructType.fromJson(table["schema"])).filter(
            build_range_filter(key, batch_ranges)
        )
        if not parts:
            return pruned_df
        lookup_keys_df = batch_df.select(key).filter(
            F.col(key) <= max(part_ranges[part][-1][1] for part in parts)
        )
        return (
            pruned_df.join(F.broadcast(lookup_keys_df), key, "semi")
            if lookup_keys_df.count() <= MAX_BROADCAST_IDS
            else pruned_df
        )

    def highest_per_part(self, name: str, key: str) -> DataFrame:
        """Return the maximum ``key`` of each part appended ``by`` that key, from the index and without a file scan."""
        part_ranges = (
            self._indexed.get(part, {}).get(key) for part in self._tables[name]["parts"]
        )
        return create_local_df(
            self.spark,
            [(ranges[-1][1],) for ranges in part_ranges if ranges],
            f"{key} bigint",
        )

    def start_over(self) -> None:
        """Clear all tables and notes so that they are excluded from the next commit."""
        self.notes, self._tables = {}, {}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        return self._write(name, df, keep=False)

    def append(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Append ``df`` to the table and return only the new rows, read back from storage.

        If ``by`` names an integer column, its ID ranges are indexed for ``matching``, and small parts are compacted
        and sorted by that column.
        """
        written_df = self._write(name, df, keep=True)
        if by:
            self._index_last_part(name, written_df, by)
        return written_df

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace multiple tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def write_screened(
        self,
        name: str,
        df: DataFrame,
        reason_col: str,
        append_by: str | None = None,
        evidence: Sequence[str] = (),
    ) -> DataFrame:
        """Write rows with a null ``reason_col`` to the table and the rest to ``rejected_<name>``, in a single pass.

        Both tables are replaced, or appended to if ``append_by`` is set (see ``append``). Only the rejected table
        includes ``reason_col`` and the ``evidence`` columns. Returns the accepted rows.
        """
        part = self._new_part(name)
        status = F.when(F.col(reason_col).isNull(), "accepted").otherwise("rejected")
        df.withColumn("side", status).write.partitionBy("side").parquet(
            f"{self.root}/{part}"
        )
        part_dir = Location(self.spark, f"{self.root}/{part}")
        accepted_parts = [
            f"{part}/{partition}" for partition in part_dir.names("side=accepted")
        ]
        rejected_parts = [
            f"{part}/{partition}" for partition in part_dir.names("side=rejected")
        ]
        schema = StructType(
            [field for field in df.schema if field.name not in (reason_col, *evidence)]
        )
        self._record(name, accepted_parts, schema, keep=bool(append_by))
        self._record(
            f"rejected_{name}", rejected_parts, df.schema, keep=bool(append_by)
        )
        accepted_df = self._scan(accepted_parts, schema)
        if accepted_parts and append_by:
            self._index_last_part(name, accepted_df, append_by)
        return accepted_df

    def publish(self, **notes: Any) -> None:
        """Atomically commit all writes and ``notes``. Fails if another job has committed since this version."""
        manifest = {
            "version": self.version + 1,
            "notes": {**self.notes, **notes},
            "tables": self._tables,
        }
        referenced_parts = {
            part for table in self._tables.values() for part in table["parts"]
        }
        manifest["indexed"] = {
            part: entry
            for part, entry in self._indexed.items()
            if part in referenced_parts
        }
        (self._manifests / f"{manifest['version']:08d}.json").create(
            json.dumps(manifest)
        )
        self.version, self.notes = manifest["version"], manifest["notes"]

    def unused_folders(self) -> list[str]:
        """List the directories that the current version doesn't reference, for cleanup under a retention policy."""
        referenced_dirs = {
            tuple(part.split("/")[:2])
            for table in self._tables.values()
            for part in table["parts"]
        }
        return [
            f"{self.root}/{name}/{dir_name}"
            for name in sorted(self._tables)
            for dir_name in Location(self.spark, f"{self.root}/{name}").names()
            if (name, dir_name) not in referenced_dirs
        ]

    @staticmethod
    def _new_part(name: str) -> str:
        return f"{name}/{uuid.uuid4().hex}"

    def _write(self, name: str, df: DataFrame, keep: bool) -> DataFrame:
        part = self._new_part(name)
        df.write.parquet(f"{self.root}/{part}")
        self._record(name, [part], df.schema, keep)
        return self._scan([part], df.schema)

    def _index_last_part(
        self, name: str, part_df: DataFrame, key: str, level: int = 0
    ) -> None:
        parts = self._tables[name]["parts"]
        self._indexed[parts[-1]] = {
            key: compute_covering_ranges(part_df, key),
            "_merges": level,
        }
        same_level_parts = [
            part
            for part in parts
            if self._indexed.get(part, {}).get("_merges") == level
        ]
        if len(same_level_parts) >= PARTS_PER_MERGE:
            self._tables[name]["parts"] = [
                part for part in parts if part not in same_level_parts
            ]
            compacted_df = self._write(
                name,
                self._scan(same_level_parts, part_df.schema).orderBy(key),
                keep=True,
            )
            self._index_last_part(name, compacted_df, key, level + 1)

    def _record(
        self, name: str, parts: list[str], schema: StructType, keep: bool
    ) -> None:
        existing_parts = self._tables[name]["parts"] if keep and name in self else []
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "parts": existing_parts + parts,
        }

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{part}" for part in parts)
        )


def publish_tables(
    spark: SparkSession, root: str | None, tables: Mapping[str, DataFrame]
) -> TableStore:
    """Replace the given tables in a single commit and return the store."""
    store = TableStore(spark, root)
    store.replace_all(tables)
    store.publish()
    return store


def publish_table(df: DataFrame, root: str | None, name: str) -> DataFrame:
    """Replace and commit a single table, and return its rows read back from storage."""
    store = TableStore(df.sparkSession, root)
    written_df = store.replace(name, df)
    store.publish()
    return written_df
