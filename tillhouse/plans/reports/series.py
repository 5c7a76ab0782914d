"""Sales time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.money import total
from tillhouse.operators.calendar import forward_fill, running_total
from tillhouse.plans.runs.views import get_dated_purchases
from tillhouse.sources.tables import read_table


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative sales per product, gap-filled from its first sale to the last sale of any product."""
    purchases_df = get_dated_purchases(
        read_table(spark, data_dir, "run_transactions")
    ).filter("product_id IS NOT NULL")
    daily_sales = materialize(
        purchases_df.groupBy("product_id", "day").agg(
            total("amount").alias("daily_sales")
        )
    )
    cumulative_sales = daily_sales.withColumn(
        "cumulative_sales", running_total("daily_sales", ["product_id"])
    )
    return forward_fill(
        cumulative_sales,
        ["product_id"],
        daily_sales.agg(F.max("day")).scalar(),
        zeroed=["daily_sales"],
    )
