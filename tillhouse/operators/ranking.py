"""Row numbering and top-N selection without shuffling a whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import literal_array, materialize
from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import salted_join


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, beginning at ``start``.

    The rows are globally sorted and materialized, then each partition is offset by the total row count of the
    preceding partitions. Only one summary row per partition is collected to the driver.
    """
    temp_cols = {
        "_partition": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(temp_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = start - min_id
        start += n_rows
    row_number = F.col("_slot") + F.get(literal_array(offsets, "bigint"), "_partition")
    return sorted_df.withColumn(output_col, row_number).drop(*temp_cols)


def add_group_numbers(
    df: DataFrame, keys: Sequence[str], output_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Add the 1-based dense rank of each row's key, or null if the key contains a null.

    The join is salted on ``salt_cols`` to spread skewed groups across tasks.
    """
    group_numbers = add_row_numbers(
        df.select(*keys).dropna().distinct(), keys, output_col
    )
    return salted_join(df, group_numbers, keys, salt_cols, "left")


def top_n_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str = "list_rank"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Each partition emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "list_rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
