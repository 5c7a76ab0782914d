"""Read and write run outputs, partitioned by day::

    <root>/run_time=YYYYMMDD/id=<run id>_<table>.csv

An output is a single CSV file or a directory of CSV files. A table's data for a day is the union of its outputs.
For tables where each run writes a full snapshot, such as metrics, only the latest output applies.
"""

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import folder_day
from tillhouse.sources.csv_files import csv_writer, read_csv
from tillhouse.sources.files import Location, write_partitions_to_paths


class RunFolders:
    """Reads and writes the daily run partitions under a root directory. Days are formatted as YYYYMMDD."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def days(self) -> list[str]:
        """List the days that have a partition, oldest first."""
        return [name.partition("=")[2] for name in self.root.names(r"run_time=\d{8}")]

    def outputs(self, table: str, day: str) -> list[str]:
        """List a table's output paths for one day."""
        partition_dir = self.root / f"run_time={day}"
        return [
            f"{partition_dir.path}/{name}"
            for name in partition_dir.names(rf"id=.*_{table}\.csv(\.gz)?")
        ]

    def read(
        self, table: str, schema: StructType, days: Sequence[str], **options: object
    ) -> DataFrame:
        """Read a table for ``days``, adding the partition date as ``run_day``. See ``read_csv`` for ``options``."""
        df = read_csv(
            self.spark,
            [path for day in days for path in self.outputs(table, day)],
            schema,
            **options,
        )
        partition_day = F.substring_index(F.input_file_name(), "/run_time=", -1).substr(
            1, 8
        )
        return df.withColumn("run_day", F.to_date(partition_day, "yyyyMMdd"))

    def add(self, table: str, df: DataFrame, run_ids: Mapping[str, str]) -> None:
        """Append rows to the partitions given by the date column ``run_day``.

        An output that receives rows is named after that day's run ID in ``run_ids``. A day in ``run_ids`` with
        no new or existing data gets a header-only file.
        """

        def prepare_output_path(run_day: str) -> Location:
            day = run_day.replace("-", "")
            output = self._output(table, day, run_ids[day])
            for existing_output in (
                Location(self.spark, path) for path in self.outputs(table, day)
            ):
                if existing_output.is_folder() and not output.exists():
                    existing_output.move_to(output)
            return output

        self._write(
            table,
            df,
            run_ids,
            prepare_output_path,
            lambda day: bool(self.outputs(table, day)),
        )

    def restate(self, table: str, df: DataFrame, run_ids: Mapping[str, str]) -> None:
        """Write a full snapshot for each day and run in ``run_ids``, unless it exists. Earlier outputs are unchanged."""

        def get_output_path(run_day: str) -> Location:
            day = run_day.replace("-", "")
            return self._output(table, day, run_ids[day])

        pending_run_ids = {
            day: run_id
            for day, run_id in run_ids.items()
            if not get_output_path(day).exists()
        }
        pending_df = df.filter(folder_day("run_day").isin(list(pending_run_ids)))
        self._write(
            table,
            pending_df,
            pending_run_ids,
            get_output_path,
            lambda day: get_output_path(day).exists(),
        )

    def newest_output(self, table: str) -> list[str]:
        """Return the last-modified output in the table's latest partition as a one-item list, or an empty list."""
        outputs = next(
            filter(None, (self.outputs(table, day) for day in reversed(self.days()))),
            [],
        )
        return sorted(
            outputs, key=lambda path: Location(self.spark, path).modified_at()
        )[-1:]

    def _write(
        self,
        table: str,
        df: DataFrame,
        run_ids: Mapping[str, str],
        get_output_path: Callable[[str], Location],
        has_output: Callable[[str], bool],
    ) -> None:
        write_partitions_to_paths(csv_writer(df), self.root, "run_day", get_output_path)
        for day, run_id in run_ids.items():
            if not has_output(day):
                csv_writer(df.drop("run_day").limit(0)).save(
                    self._output(table, day, run_id).path
                )

    def _output(self, table: str, day: str, run_id: str) -> Location:
        return self.root / f"run_time={day}/id={quote(run_id, safe='')}_{table}.csv"

    def files(self) -> DataFrame:
        """Return the path, day, table, size, modification time and row count of each data file that has records."""
        reader = self.spark.read.schema("first_column string")
        reader = reader.options(
            header=True,
            escape='"',
            multiLine=True,
            lineSep="\n",
            recursiveFileLookup=True,
        )
        records_df = reader.csv(
            [f"{self.root.path}/run_time={day}" for day in self.days()]
        )
        files_df = records_df.groupBy(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        ).agg(F.count("*").alias("row_count"))
        path_pattern = r"/run_time=(\d{8})/id=[^/]*_([^/_]+)\.csv(\.gz)?(/[^/]+)?$"
        return files_df.withColumns(
            {
                "run_time": F.regexp_extract("path", path_pattern, 1),
                "table_name": F.regexp_extract("path", path_pattern, 2),
            }
        ).filter(F.col("run_time") != "")
