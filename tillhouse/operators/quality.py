"""Data quality checks for constraints that Parquet tables don't enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import quoted

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48


def violated_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the sorted names of the rules whose violation condition is true for a row, or null if there are none."""
    names = F.array_compact(
        F.array(*(F.when(rules[name], name) for name in sorted(rules)))
    )
    return F.when(F.greatest(F.lit(False), *rules.values()), names)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and ``null_count`` for every column in a single scan."""
    non_null_counts = F.array(*(F.count(quoted(name)) for name in df.columns))
    counts = df.agg(
        F.count("*").alias("n_rows"),
        F.map_from_arrays(F.lit(df.columns), non_null_counts).alias("filled"),
    )
    return counts.selectExpr(
        "explode(filled) AS (column_name, n_filled)", "n_rows"
    ).selectExpr("column_name", "n_rows", "n_rows - n_filled AS null_count")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``n_rows``. Keys containing nulls are ignored."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the foreign keys with no matching parent, with their ``n_rows``. Keys containing nulls are ignored."""
    foreign_keys = (
        child_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
    )
    return foreign_keys.join(
        parent_df.select(*keys).distinct(), list(keys), "left_anti"
    )


def not_exactly_one(first_col: str, second_col: str) -> Column:
    """Return true where both columns are null or both are non-null."""
    return F.col(first_col).isNull() == F.col(second_col).isNull()


def freshness_status(
    age_hours: Column,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
) -> Column:
    """Return ``pass``, ``warn`` or ``error`` based on the age of a source's latest row; ``error`` if it is empty."""
    return (
        F.when(age_hours <= warn_after, "pass")
        .when(age_hours <= error_after, "warn")
        .otherwise("error")
    )


def has_type(df: DataFrame, column: str, allowed_types: Sequence[str]) -> bool:
    """Return whether the column exists and its SQL type is one of ``allowed_types``."""
    return dict(df.dtypes).get(column) in allowed_types


def check_table(
    df: DataFrame,
    key: str,
    required: Sequence[str] = (),
    types: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return a one-row summary counting all rows, the rows failing each check, and the rows failing any check.

    The key must be unique and non-null, the ``required`` columns must be non-null, and each column in ``types`` must
    have one of its listed types. A type mismatch fails every row.
    """
    has_type_mismatch = not all(
        has_type(df, column, allowed) for column, allowed in (types or {}).items()
    )
    incomplete_sql = (
        " OR ".join(f"{quoted(name)} IS NULL" for name in required) or "false"
    )
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("n"), F.count_if(F.expr(incomplete_sql)).alias("incomplete")
    )
    return key_counts.withColumns(
        {"keyless": F.col(key).isNull(), "mistyped": F.lit(has_type_mismatch)}
    ).selectExpr(
        "coalesce(sum(n), 0) AS row_count",
        "coalesce(sum(n) FILTER (WHERE keyless), 0) AS null_key_rows",
        "coalesce(sum(n) FILTER (WHERE n > 1 AND NOT keyless), 0) AS duplicate_key_rows",
        "coalesce(sum(incomplete), 0) AS incomplete_rows",
        "coalesce(sum(n) FILTER (WHERE mistyped), 0) AS mistyped_rows",
        "coalesce(sum(if(keyless OR n > 1 OR mistyped, n, incomplete)), 0) AS failing_rows",
    )
