"""Helpers for running multi-step jobs: shared scratch space, lineage truncation and bounded collects."""

import json
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.files import Location

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# A task can aggregate or sort this many rows of typical width in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000

_scratch_roots: dict[tuple[str, str], str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that folder would exist on one
    machine only, so there the missing setting is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output path."""
    return f"{get_shared_dir(spark)}/tillhouse/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for temporary data scoped to this application."""
    return (
        f"{_get_scratch_root(spark, get_shared_dir(spark))}/{label}-{uuid.uuid4().hex}"
    )


def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    cache_key = (spark.sparkContext.applicationId, shared)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = (
            Location(spark, f"{shared}/tillhouse").until_exit("scratch").path
        )
    return _scratch_roots[cache_key]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so the result survives executor loss.

    Unlike a checkpoint, a Parquet table has accurate size statistics. Spark therefore broadcasts it exactly when
    it is small enough, without first shuffling the large side of the join based on a pessimistic estimate.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; otherwise return ``None`` so the caller can fall back."""
    head = rows.take(limit + 1)
    return head if len(head) <= limit else None


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    A cluster may still be scaling up, so its shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_for_cpu(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before a CPU-bound step.

    Spark sizes partitions by bytes and would otherwise run such a step in only a few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession))


def repartition_scan_if_needed(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has so few partitions that most cores would be idle."""
    return (
        repartition_for_cpu(scan_df)
        if scan_df.rdd.getNumPartitions() * 2 < get_parallelism(scan_df.sparkSession)
        else scan_df
    )


def repartition_by_key(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by ``keys`` before a group-by, scaling the partition count with the estimated ``n_rows``.

    Adaptive query execution only coalesces the session's shuffle partitions, so more rows would otherwise mean
    larger tasks. There is no map-side aggregation before this shuffle, so it suits keys with few rows each.
    """
    return rows.repartition(
        max(get_parallelism(rows.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)),
        *keys,
    )


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column whose expression is evaluated once per row, at this point in the plan.

    Catalyst inlines a regular column's expression into every filter on it, but cannot inline a generator's output.
    """
    return rows.withColumn(name, F.explode(F.array(expression)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising. The actions inherit the caller's job group.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing the values to the JVM in one call rather than one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
