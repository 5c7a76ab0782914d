"""Column profiling: null counts, cardinality and column classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from tillhouse.execution import create_local_df
from tillhouse.functions import quoted
from tillhouse.functions.dates import leading_date

# A column whose name contains one of these keywords is classified as an identifier.
ID_KEYWORDS = ("sku", "id")
MAX_CATEGORIES = 50
MIN_DATE_PERCENT = 90


def _cell_struct_sql(field: StructField) -> str:
    """Build SQL that casts a field to a common (bigint, double, string) schema, so one aggregation covers all columns."""
    name = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        cast_args = (name, "NULL", "NULL")
    elif isinstance(field.dataType, DoubleType | FloatType):
        cast_args = ("NULL", name, "NULL")
    else:
        cast_args = ("NULL", "NULL", name)
    return "bigint({}), double({}), string({})".format(*cast_args)


def _build_column_metadata(rows: DataFrame) -> DataFrame:
    fields = [
        (
            position,
            field.name,
            isinstance(field.dataType, NumericType),
            field.dataType == StringType(),
        )
        for position, field in enumerate(rows.schema)
    ]
    return create_local_df(
        rows.sparkSession,
        fields,
        "position int, column_name string, numeric boolean, textual boolean",
    )


def profile(
    rows: DataFrame,
    max_categories: int = MAX_CATEGORIES,
    id_words: Sequence[str] = ID_KEYWORDS,
) -> DataFrame:
    """Return each column's exact ``n_rows``, ``n_nulls`` and ``n_distinct``, and its ``column_class``.

    The first matching class applies: ``id`` (by name, or all values unique), ``datetime`` (over 90% of the rows
    start with a date), ``categorical`` (low cardinality), ``numeric``, ``text``. All columns are profiled in one scan.
    """
    stack_args = ", ".join(
        f"{position}, {_cell_struct_sql(field)}"
        for position, field in enumerate(rows.schema)
    )
    value_counts = (
        rows.selectExpr(
            f"stack({len(rows.columns)}, {stack_args}) AS (position, whole, fraction, text)"
        )
        .groupBy("position", "whole", "fraction", "text")
        .count()
    )
    is_null = F.expr("whole IS NULL AND fraction IS NULL AND text IS NULL")
    counts = value_counts.groupBy("position").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(is_null, F.col("count"))).alias("n_nulls"),
        F.count_if(~is_null).alias("n_distinct"),
        F.sum(F.when(leading_date("text").isNotNull(), F.col("count"))).alias(
            "n_dates"
        ),
    )
    column_stats = (
        _build_column_metadata(rows).join(counts, "position", "left").fillna(0)
    )
    column_class = _classify_column(max_categories, id_words).alias("column_class")
    return column_stats.select(
        "column_name", "n_rows", "n_nulls", "n_distinct", column_class
    )


def _classify_column(max_categories: int, id_words: Sequence[str]) -> Column:
    n_rows = F.col("n_rows")
    n_distinct = F.col("n_distinct")
    is_identifier = n_distinct == n_rows
    for word in id_words:
        is_identifier |= F.lower("column_name").contains(word)
    return (
        F.when(is_identifier, "id")
        .when(
            F.col("textual") & (F.col("n_dates") * 100 > n_rows * MIN_DATE_PERCENT),
            "datetime",
        )
        .when(n_distinct <= max_categories, "categorical")
        .when(F.col("numeric"), "numeric")
        .otherwise("text")
    )


def estimate_distinct(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Return each column's exact non-null count ``n_values`` and its HyperLogLog estimate ``approx_distinct``.

    Only fixed-size sketches are shuffled, and they are unaffected by row order or duplicates.
    """
    hash_exprs = ", ".join(
        f"if({name} IS NULL, NULL, xxhash64({name}))"
        for name in map(quoted, rows.columns)
    )
    counts = (
        rows.selectExpr(f"posexplode(array({hash_exprs})) AS (position, hash)")
        .groupBy("position")
        .agg(
            F.count("hash").alias("n_values"),
            F.approx_count_distinct("hash", relative_error).alias("approx_distinct"),
        )
    )
    column_stats = (
        _build_column_metadata(rows).join(counts, "position", "left").fillna(0)
    )
    return column_stats.select("column_name", "n_values", "approx_distinct")
