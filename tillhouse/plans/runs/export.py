"""Export runs to daily folders of CSV files, and report on the contents of those folders."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.execution import (
    run_concurrently,
    create_local_df,
    new_output_path,
    new_scratch_path,
    union_all,
)
from tillhouse.functions.dates import folder_day
from tillhouse.functions.text import size_text
from tillhouse.operators.versions import get_new_records
from tillhouse.plans.runs.views import Delivery, list_deliveries
from tillhouse.sources.run_folders import RunFolders
from tillhouse.sources.tables import RUN_KEYS, Runs, read_runs, run_schema

MODES = ("prod", "test")


def get_run_folders(
    spark: SparkSession, output_dir: str | None = None, mode: str = "prod"
) -> RunFolders:
    """Return the run folders for ``mode``. Test runs are stored separately so that they are never loaded."""
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {MODES}, not {mode!r}.")
    return RunFolders(spark, f"{output_dir or new_output_path(spark, 'runs')}/{mode}")


def export_runs(
    runs: Runs, folders: RunFolders, keep_repeats: bool = False
) -> list[Delivery]:
    """Append each row to the folder for its run date, skipping ids that the folder already contains.

    Rows are deduplicated per day, keeping the earliest version. This makes the export idempotent, so an interrupted
    one can be completed by rerunning it. With ``keep_repeats``, every row is written. Returns all input deliveries.
    """
    deliveries = list_deliveries(runs)
    existing_days = folders.days()

    def export_table(table: str) -> None:
        last_run_ids = {
            delivery.folder_day: delivery.run_id
            for delivery in deliveries
            if delivery.file == table
        }
        df = runs[table].withColumn("run_day", F.to_date("run_at"))
        if not keep_repeats:
            overlapping_days = [day for day in existing_days if day in last_run_ids]
            existing_df = (
                folders.read(table, run_schema(table), overlapping_days)
                if overlapping_days
                else None
            )
            df = get_new_records(existing_df, df, [RUN_KEYS[table], "run_day"])
        folders.add(table, df, last_run_ids)

    run_concurrently(
        folders.spark,
        [
            partial(export_table, table)
            for table in {delivery.file for delivery in deliveries}
        ],
    )
    return deliveries


def unpack_runs(spark: SparkSession, data_dir: str, keep_repeats: bool = False) -> str:
    """Extract the archived runs to run folders for reprocessing, and return their root path."""
    folders = RunFolders(spark, new_scratch_path(spark, "runs"))
    export_runs(read_runs(spark, data_dir), folders, keep_repeats)
    return folders.root.path


def unpack_latest_day(spark: SparkSession, data_dir: str) -> str:
    """Like ``unpack_runs``, but write only the latest day's folder, filtering out other days at the scan."""
    runs = read_runs(spark, data_dir)
    folders = RunFolders(spark, new_scratch_path(spark, "runs"))
    latest_day_df = union_all(df.select("run_at") for df in runs.values()).selectExpr(
        "string(date(max(run_at)))"
    )
    day_start = F.lit(latest_day_df.first()[0]).cast("timestamp_ntz")
    export_runs(
        {table: df.filter(F.col("run_at") >= day_start) for table, df in runs.items()},
        folders,
    )
    return folders.root.path


def run_folder_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "prod",
) -> DataFrame:
    """Export all runs and report, per folder and table, the rows received, stored and appended by later runs."""
    folders = get_run_folders(spark, output_dir, mode)
    deliveries = export_runs(read_runs(spark, data_dir), folders)

    input_counts, last_run_ids = Counter(), {}
    for delivery in deliveries:
        input_counts[delivery.folder_day, delivery.file] += delivery.n_rows
        last_run_ids[delivery.folder_day, delivery.file] = delivery.run_id
    input_counts_df = create_local_df(
        spark,
        [(*key, n_rows, last_run_ids[key]) for key, n_rows in input_counts.items()],
        "run_time string, table_name string, offered_rows bigint, last_run_id string",
    )

    def read_stored_rows(table: str) -> DataFrame:
        df = folders.read(
            table,
            run_schema(table),
            [day for day, name in input_counts if name == table],
        )
        return df.select("run_at", F.lit(table).alias("table_name"))

    run_counts_df = (
        union_all(map(read_stored_rows, RUN_KEYS))
        .groupBy("table_name", "run_at")
        .count()
    )
    stored_counts_df = run_counts_df.groupBy(
        folder_day("run_at").alias("run_time"), "table_name"
    ).agg(
        F.expr("sum(count) AS stored_rows"),
        F.expr("sum(count) - min_by(count, run_at) AS appended_rows"),
    )
    return input_counts_df.join(stored_counts_df, ["run_time", "table_name"]).select(
        "run_time",
        "table_name",
        "offered_rows",
        "stored_rows",
        "appended_rows",
        "last_run_id",
    )


def describe_folders(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Return the row count and size in bytes per run folder and table; ``folder_rank`` 1 is the latest folder."""
    files_by_table = (
        RunFolders(spark, runs_dir).files().groupBy("run_time", "table_name")
    )
    sizes = files_by_table.agg(
        F.sum("row_count").alias("row_count"), F.sum("size_bytes").alias("size_bytes")
    )
    return sizes.select(
        "run_time",
        "table_name",
        F.dense_rank().over(Window.orderBy(F.desc("run_time"))).alias("folder_rank"),
        "row_count",
        "size_bytes",
        size_text("size_bytes").alias("size_text"),
    )


def run_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all runs without deduplication and report the size of each table in each folder."""
    return describe_folders(spark, unpack_runs(spark, data_dir, keep_repeats=True))
