"""Read raw source datasets, each supplied as a ``<name>.csv`` file with a header row."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import run_concurrently, new_scratch_path
from tillhouse.sources.csv_files import csv_writer, read_csv
from tillhouse.sources.tables import SCHEMAS, read_table

DELIMITERS = {"commerce_invoices": ";"}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw source dataset with its declared schema."""
    return read_csv(
        spark, f"{source_dir}/{name}.csv", SCHEMAS[name], DELIMITERS.get(name, ",")
    )


def unpack_sources(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Export archived Parquet tables as source CSV files for reprocessing, and return the output directory."""
    source_dir = new_scratch_path(spark, "sources")

    def export_table(name: str) -> None:
        csv_writer(read_table(spark, data_dir, name), DELIMITERS.get(name, ",")).save(
            f"{source_dir}/{name}.csv"
        )

    run_concurrently(spark, [partial(export_table, name) for name in names])
    return source_dir
