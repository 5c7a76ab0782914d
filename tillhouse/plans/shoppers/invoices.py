"""Customer statistics and features derived from invoices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import extract_date_parts, leading_date
from tillhouse.functions.text import plain_decimal
from tillhouse.operators.encoding import IndicatorEncoder
from tillhouse.operators.ranking import add_row_numbers, top_n_per_group
from tillhouse.plans.catalog.preparation import INVOICE_CUSTOMER_COLUMNS
from tillhouse.sources.store import publish_table
from tillhouse.sources.tables import read_table

INVOICE_ATTRIBUTES = [
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "payment_method",
    "time_of_day",
    "day_name",
]
CALENDAR_ATTRIBUTES = ["date", "month", "year"]
VISIT_DAYS = 7


def _read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commerce_invoices")


def invoice_customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice count, shopping days, average basket size and average total per invoice-derived customer."""
    invoices = (
        _read_invoices(spark, data_dir)
        .dropna(subset=INVOICE_CUSTOMER_COLUMNS)
        .select(
            "invoice_id",
            *INVOICE_CUSTOMER_COLUMNS,
            "total",
            leading_date("dtme").alias("day"),
            plain_decimal("quantity").alias("items")
        )
    )
    metrics = {
        "n_invoices": F.count("*"),
        "n_days": F.count_distinct("day"),
        "avg_basket_size": F.avg("items"),
        "avg_total": F.avg("total"),
    }
    customers = (
        invoices.distinct()
        .groupBy(*INVOICE_CUSTOMER_COLUMNS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return add_row_numbers(customers, INVOICE_CUSTOMER_COLUMNS, "customer_id").select(
        "customer_id", *metrics
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each invoice as a sorted array of active indexes, and publish the mapping as ``indicators``."""
    invoices = _read_invoices(spark, data_dir).withColumns(extract_date_parts("dtme"))
    encoder = IndicatorEncoder(invoices, INVOICE_ATTRIBUTES + CALENDAR_ATTRIBUTES)
    publish_table(encoder.table, output_dir, "indicators")
    distinct_invoices = invoices.select("invoice_id", *encoder.attributes).distinct()
    return encoder.encode(distinct_invoices, "indexes").select(
        "invoice_id",
        F.array_remove("indexes", -1).alias("hot_indexes"),
        F.lit(encoder.count).alias("n_indicators"),
    )


def top_visit_days(
    spark: SparkSession, data_dir: str, count: int = VISIT_DAYS
) -> DataFrame:
    """Return the top ``count`` days of the month for each branch, ranked by purchase probability."""
    days = _read_invoices(spark, data_dir).select(
        "branch", F.dayofmonth(leading_date("dtme")).alias("day_of_month")
    )
    counts = (
        days.groupBy("branch", "day_of_month")
        .agg(F.count("*").alias("n_rows"))
        .dropna()
    )
    probabilities = counts.withColumn(
        "probability",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("branch")),
    )
    top_days = top_n_per_group(
        probabilities, ["branch"], [F.desc("n_rows"), "day_of_month"], count
    )
    return top_days.select(
        "branch", "list_rank", "day_of_month", "n_rows", "probability"
    )
