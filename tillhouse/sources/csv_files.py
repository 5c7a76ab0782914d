"""Read and write CSV with headers, round-tripping nulls, empty strings, whitespace, quotes and line breaks."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.execution import create_local_df, union_all
from tillhouse.functions import quoted
from tillhouse.sources.files import Location

# Multiline CSV files aren't splittable, so cap each file at a size that one task can handle.
ROWS_PER_FILE = 1_000_000
# Below this size, splitting a file gains too little to justify scanning it for multiline values.
SPLITTABLE_BYTES = 8 << 20
# Spark reads an empty field as this marker and the marker as null, so a quoted "" remains an empty string.
# The marker consists of Unicode noncharacters and is never written.
_NULL_MARKER = chr(0xFFFF) + chr(0xFFFE)
_BYTE_ORDER_MARK = chr(0xFEFF)


class Header(NamedTuple):
    names: tuple[str, ...]
    line_end: str


def csv_writer(df: DataFrame, delimiter: str = ",") -> DataFrameWriter:
    """Return a CSV writer that writes a header, nulls as empty fields and empty strings as ``""``."""
    return df.write.format("csv").options(
        header=True,
        sep=delimiter,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def write_csv(df: DataFrame, path: str, delimiter: str = ",") -> DataFrame:
    """Write a new directory of CSV files and return a DataFrame that reads it back. Fails if the path exists."""
    csv_writer(df, delimiter).save(path)
    return _scan(df.sparkSession, [path], df.schema, delimiter, "\n", multiline=True)


def read_header(spark: SparkSession, path: str, delimiter: str = ",") -> Header:
    """Read the header of a CSV file, or of the first file in a directory. ``names`` is empty if there is none."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    files = (
        [location / name for name in location.names()[:1]]
        if location.is_folder()
        else [location]
    )
    line = files[0].first_line().removeprefix(_BYTE_ORDER_MARK) if files else ""
    column_names = next(csv.reader([line], delimiter=delimiter), [])
    return Header(tuple(column_names), "\r\n" if line.endswith("\r") else "\n")


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    delimiter: str = ",",
    multiline: bool | None = None,
    mistyped: str | None = None,
) -> DataFrame:
    """Read CSV files with headers into the given schema.

    Columns are matched by name, ignoring case and order. Extra columns, such as an unnamed leading index, are
    dropped, and missing columns are null. A value that can't be parsed as its declared type raises an error. If
    ``mistyped`` is set, the value becomes null instead, and its raw string is stored in a map column of that name,
    keyed by column name.

    Files are split across tasks unless a value contains a line break. Large files are first scanned in parallel to
    detect this; pass ``multiline`` explicitly to skip the scan.
    """
    paths_by_header = defaultdict(list)
    for path in [paths] if isinstance(paths, str) else paths:
        paths_by_header[read_header(spark, path, delimiter)].append(path)
    read_schema = (
        StructType([StructField(name, StringType()) for name in schema.names])
        if mistyped
        else schema
    )
    column_types = {field.name.lower(): field.dataType for field in read_schema}
    dfs = []
    for header, group_paths in paths_by_header.items():
        fields = [
            StructField(name, column_types.get(name.lower(), StringType()))
            for name in header.names
        ]
        if fields:
            is_multiline = (
                _may_be_multiline(spark, group_paths, fields, delimiter)
                if multiline is None
                else multiline
            )
            group_df = _scan(
                spark,
                group_paths,
                StructType(fields),
                delimiter,
                header.line_end,
                is_multiline,
            )
            dfs.append(project_to_schema(group_df, read_schema))
    df = union_all(dfs) if dfs else create_local_df(spark, [], read_schema)
    return _try_cast_to_schema(df, schema, mistyped) if mistyped else df


def _may_be_multiline(
    spark: SparkSession, paths: list[str], fields: list[StructField], delimiter: str
) -> bool:
    if not any(field.dataType == StringType() for field in fields):
        return False
    if (
        max(Location(spark, path).mean_file_bytes() for path in paths)
        < SPLITTABLE_BYTES
    ):
        return True
    escaped_sep = re.escape(delimiter)
    field_pattern = f'(?:(?:"[^"]*+")++|[^"{escaped_sep}]*+)'
    record_pattern = (
        f"^{_BYTE_ORDER_MARK}?{field_pattern}(?:{escaped_sep}{field_pattern})*+\r?\\z"
    )
    return (
        not spark.read.text(paths, lineSep="\n")
        .filter(~F.col("value").rlike(record_pattern))
        .isEmpty()
    )


def _try_cast_to_schema(
    raw_df: DataFrame, schema: StructType, mistyped: str
) -> DataFrame:
    cast_columns = {
        field.name: F.col(quoted(field.name)).try_cast(field.dataType)
        for field in schema
    }
    cast_failures = [
        F.when(
            value.isNull() & (F.col(quoted(name)) != ""),
            F.struct(F.lit(name), F.col(quoted(name)).alias("text")),
        )
        for name, value in cast_columns.items()
    ]
    return raw_df.withColumns(
        cast_columns
        | {mistyped: F.map_from_entries(F.array_compact(F.array(*cast_failures)))}
    )


def _scan(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    sep: str,
    line_end: str,
    multiline: bool,
) -> DataFrame:
    reader = spark.read.schema(schema).options(
        header=True,
        # Validate each file's header against the schema, unless a column is unnamed, which Spark can't validate.
        enforceSchema="" in schema.names,
        sep=sep,
        escape='"',
        lineSep=line_end,
        multiLine=multiline,
        nullValue=_NULL_MARKER,
        mode="FAILFAST",
    )
    return reader.csv(paths)


def project_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order, matching names case-insensitively. Missing columns are null."""
    source_columns = {name.lower(): quoted(name) for name in df.columns}

    def build_cast_sql(field: StructField) -> str:
        source = source_columns.get(field.name.lower(), "NULL")
        return (
            f"CAST({source} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    return df.selectExpr(*map(build_cast_sql, schema))


def discover_columns(
    column_names: Sequence[str], hints: Mapping[str, Sequence[str]]
) -> dict[str, str] | None:
    """Map each role to the first column name containing one of its hints. Return ``None`` if any role is unmatched."""
    column_by_role = {}
    for role, substrings in hints.items():
        matches = [
            name
            for name in column_names
            if any(substring in name.lower() for substring in substrings)
        ]
        if not matches:
            return None
        column_by_role[role] = matches[0]
    return column_by_role
