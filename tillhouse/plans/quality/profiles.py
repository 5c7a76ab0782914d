"""Column profiles of the source datasets and the largest tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import union_all
from tillhouse.operators.profiling import estimate_distinct, profile
from tillhouse.sources.tables import read_table


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        profile_fn(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the source datasets and classify it as id, datetime, categorical, numeric or text."""
    return _profile_tables(
        spark,
        data_dir,
        ["shopper_purchases", "commerce_invoices", "catalog_listings"],
        profile,
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the two transaction tables, scanning each table once."""
    return _profile_tables(
        spark, data_dir, ["run_transactions", "store_transactions"], estimate_distinct
    )
