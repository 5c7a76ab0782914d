"""Reshape DataFrames: unpivot, select columns by name and replicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import repartition_for_cpu
from tillhouse.functions import quoted

_REPEATS_PER_BLOCK = 10_000


def melt(
    df: DataFrame,
    keep: Sequence[str],
    attributes: Sequence[str],
    value_type: str = "string",
) -> DataFrame:
    """Unpivot ``attributes`` into ``attribute`` and ``value``, retaining the ``keep`` columns and dropping null values."""
    cast_exprs = [
        f"CAST({name} AS {value_type}) AS {name}" for name in map(quoted, attributes)
    ]
    typed_df = df.selectExpr(
        *map(quoted, keep), *cast_exprs or [f"CAST(NULL AS {value_type}) AS nothing"]
    )
    return typed_df.unpivot(list(keep), None, "attribute", "value").filter(
        "value IS NOT NULL"
    )


def select_columns_containing(
    df: DataFrame, substring: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and any column whose name contains ``substring``."""
    return df.select(
        *(quoted(name) for name in df.columns if name in keep or substring in name)
    )


def repeat_rows(df: DataFrame, times: int | str, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times (a constant or a column name), numbering the copies from 1 in ``index_col``.

    Copies are generated in blocks, which are repartitioned across all cores.
    """
    blocks = df.withColumn(
        "_first",
        F.expr(f"explode(sequence(1, greatest({times}, 1), {_REPEATS_PER_BLOCK}))"),
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {_REPEATS_PER_BLOCK - 1}, {times})))"
    )
    return (
        repartition_for_cpu(blocks.filter(f"_first <= {times}"))
        .withColumn(index_col, copy_index)
        .drop("_first")
    )
