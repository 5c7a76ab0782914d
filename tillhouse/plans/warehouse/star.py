"""The star schema: staging views over the warehouse, five dimensions, the order fact, and data quality tests."""

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, union_all
from tillhouse.functions.dates import date_key, weekday_name
from tillhouse.functions.money import line_total
from tillhouse.operators.calendar import explode_date_range
from tillhouse.operators.joins import salted_join
from tillhouse.operators.quality import check_table
from tillhouse.operators.versions import upsert
from tillhouse.plans.runs.views import (
    CUSTOMER_KEY,
    split_backfill_and_latest,
    list_deliveries,
    purchases,
    skew_join_customers,
)
from tillhouse.plans.warehouse.loading import (
    PRODUCT_ATTRIBUTES,
    upsert_customer_lookup,
    register_customers,
    with_customer_key,
)
from tillhouse.sources.store import TableStore, publish_table
from tillhouse.sources.tables import CUSTOMER_TYPES, Runs, read_runs, read_table

CALENDAR_START = dt.date(2023, 1, 1)
FACT_CUSTOMER_COLUMNS = ["source_system", "unique_id", "segment_id"]

# Data quality tests per model: primary key, additional non-null columns, and allowed column types.
MODEL_TESTS = {
    "fct_order": {"key": "transaction_id"},
    "dim_customers": {"key": "customer_id"},
    "dim_cust1_ext": {"key": "customer_id", "required": ["segment_id"]},
    "dim_cust2_ext": {"key": "customer_id", "required": ["segment_id"]},
    "dim_products": {"key": "product_id"},
    "dim_date": {
        "key": "date_key",
        "types": {"real_date": ["date", "timestamp", "timestamp_ntz"]},
    },
}

Warehouse = TableStore | Mapping[str, DataFrame]


def stage_customers(customers: DataFrame) -> DataFrame:
    """Stage either customer table: rename its audit columns for the marts, and drop ``run_id`` and null keys."""
    renamed_df = customers.withColumnsRenamed(
        {"created_at": "signup_date", "updated_at": "last_purchase_date"}
    )
    return renamed_df.filter("unique_id IS NOT NULL").drop("run_id")


def stage_lookup(lookup: DataFrame) -> DataFrame:
    return lookup.filter("cust1_id IS NOT NULL OR cust2_id IS NOT NULL")


def stage_products(products: DataFrame) -> DataFrame:
    valid_df = products.filter("product_id IS NOT NULL")
    return valid_df.select(
        "product_id", *PRODUCT_ATTRIBUTES, "created_at", "updated_at"
    )


def stage_transactions(transactions: DataFrame, *carried: str) -> DataFrame:
    return transactions.filter("transaction_id IS NOT NULL").select(
        "transaction_id",
        "customer_id",
        "product_id",
        "unit_price",
        "quantity",
        "date_purchased",
        "category",
        "created_at",
        line_total().alias("total_amount"),
        *carried,
    )


def build_customer_dimension(lookup: DataFrame, loaded_at: Column) -> DataFrame:
    """Return one row per customer of either type. The lookup already has ``created_at``, so no join is needed."""
    return (
        stage_lookup(lookup)
        .selectExpr(
            "if(cust1_id IS NULL, 'cust2', 'cust1') AS source_system",
            "coalesce(cust1_id, cust2_id) AS unique_id",
            "customer_id",
            "cust1_id",
            "cust2_id",
            "segment_id",
            "run_id",
            "created_at AS signup_date",
        )
        .withColumn("record_loaded_at", loaded_at)
    )


def build_customer_extension(warehouse: Warehouse, source_system: str) -> DataFrame:
    """Return the attributes specific to one customer type, keyed by the surrogate ``customer_id``."""
    id_map = stage_lookup(warehouse["customers_lookup"]).selectExpr(
        "customer_id", f"{source_system}_id AS unique_id"
    )
    return id_map.join(stage_customers(warehouse[source_system]), "unique_id").drop(
        "unique_id"
    )


def build_date_dimension(
    spark: SparkSession, today: Column, start: dt.date = CALENDAR_START
) -> DataFrame:
    """Return one row per day from ``start`` (inclusive) to ``today`` (exclusive)."""
    bounds = spark.range(0, 1, 1, 1).select(
        F.date_sub(today.cast("date"), 1).alias("yesterday")
    )
    return bounds.select(
        explode_date_range(F.lit(start), F.col("yesterday")).alias("real_date")
    ).select(
        "real_date",
        date_key("real_date").alias("date_key"),
        F.year("real_date").alias("year"),
        F.month("real_date").alias("month"),
        F.dayofmonth("real_date").alias("day"),
        weekday_name("real_date").alias("weekday_name"),
    )


def order_fact(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per warehouse transaction of a customer in the dimension, with its date key and segment.

    The join is skipped if the transactions already have the customer columns from their ``customer_id`` lookup.
    """
    if not set(FACT_CUSTOMER_COLUMNS) <= set(transactions.columns):
        dim_df = customers.select("customer_id", *FACT_CUSTOMER_COLUMNS)
        transactions = salted_join(
            transactions.drop(*FACT_CUSTOMER_COLUMNS),
            dim_df,
            ["customer_id"],
            ["transaction_id"],
        )
    return stage_transactions(transactions, *FACT_CUSTOMER_COLUMNS).select(
        "transaction_id",
        date_key("date_purchased").alias("date_key"),
        "customer_id",
        *FACT_CUSTOMER_COLUMNS,
        "product_id",
        "quantity",
        "unit_price",
        "category",
        "total_amount",
    )


def build_star_models(warehouse: Warehouse, now: Column) -> dict[str, DataFrame]:
    """Build the order fact and the five dimensions as of ``now``."""
    customers = build_customer_dimension(warehouse["customers_lookup"], now)
    return {
        # Sort by date so that date range queries can skip data using Parquet statistics.
        "fct_order": order_fact(
            warehouse["transactions"], customers
        ).sortWithinPartitions("date_key"),
        "dim_customers": customers,
        "dim_cust1_ext": build_customer_extension(warehouse, "cust1"),
        "dim_cust2_ext": build_customer_extension(warehouse, "cust2"),
        "dim_products": stage_products(warehouse["products"]),
        "dim_date": build_date_dimension(customers.sparkSession, now),
    }


def build_star(warehouse: Warehouse, marts: TableStore, as_of: str | None) -> DataFrame:
    """Rebuild and test the six models, publish them with the ``test_report``, and return that report.

    ``as_of`` is used instead of the current time, so reruns produce identical tables.
    Test failures are reported but do not remove any rows.
    """
    marts.replace_all(build_star_models(warehouse, F.lit(as_of).cast("timestamp_ntz")))
    results = union_all(
        check_table(marts[model], **tests).selectExpr(f"'{model}' AS model", "*")
        for model, tests in MODEL_TESTS.items()
    )
    report = results.withColumn(
        "status", F.expr("if(failing_rows = 0, 'pass', 'fail')")
    )
    stored_report = marts.replace("test_report", report.repartition(1))
    marts.publish(as_of=as_of)
    return stored_report


def build_customer_tables(runs: Runs) -> dict[str, DataFrame]:
    """Build the two customer tables and their lookup directly from the runs."""
    tasks = [
        partial(materialize, upsert(None, runs[file], ["unique_id"]))
        for file in CUSTOMER_TYPES
    ]
    cust1, cust2 = run_concurrently(runs["cust1"].sparkSession, tasks)
    return {
        "cust1": cust1,
        "cust2": cust2,
        "customers_lookup": upsert_customer_lookup(None, cust1, cust2),
    }


def build_warehouse_view(runs: Runs) -> dict[str, DataFrame]:
    """Build the five warehouse tables directly from the runs, bypassing the loader's validation.

    Only transactions whose customer appears in no run are dropped, as they have no surrogate key.
    """
    tables = build_customer_tables(runs)
    lookup = with_customer_key(tables["customers_lookup"])
    id_map = lookup.select(
        *CUSTOMER_KEY,
        "customer_id",
        F.lower("cust_type").alias("source_system"),
        "segment_id",
    )
    purchases_df = purchases(runs["transactions"]).withColumns(
        {"date_purchased": F.col("day"), "created_at": F.col("run_at")}
    )
    return tables | {
        "products": upsert(None, runs["products"], ["product_id"]),
        "transactions": skew_join_customers(purchases_df, id_map, runs["transactions"]),
    }


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and test the whole star schema from all runs, and return the stored order fact."""
    runs = read_runs(spark, data_dir)
    warehouse, deliveries = run_concurrently(
        spark, [lambda: build_warehouse_view(runs), lambda: list_deliveries(runs)]
    )
    marts = TableStore(spark, output_dir)
    build_star(warehouse, marts, as_of=deliveries[-1].run_at if deliveries else None)
    return marts["fct_order"]


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a stable surrogate key per customer across loads, and publish the unified customer dimension."""
    store = TableStore(spark, output_dir)
    for batch in split_backfill_and_latest(read_runs(spark, data_dir, *CUSTOMER_TYPES)):
        register_customers(store, batch)
        store.publish()
    dim_df = store.replace(
        "dim_customers",
        build_customer_dimension(store["customers_lookup"], F.localtimestamp()),
    )
    store.publish()
    return dim_df.drop("record_loaded_at")


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension from 2023 up to, but excluding, the date of the latest run."""
    today = (
        read_table(spark, data_dir, "run_transactions").agg(F.max("run_at")).scalar()
    )
    return publish_table(build_date_dimension(spark, today), output_dir, "dim_date")


def dim_cust1_ext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-store customers' attributes, keyed by the surrogate ``customer_id``."""
    return build_customer_extension(
        build_customer_tables(read_runs(spark, data_dir, *CUSTOMER_TYPES)), "cust1"
    )


def dim_cust2_ext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online customers' attributes, keyed by the surrogate ``customer_id``."""
    return build_customer_extension(
        build_customer_tables(read_runs(spark, data_dir, *CUSTOMER_TYPES)), "cust2"
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product, with its first-seen and last-seen timestamps."""
    return stage_products(
        upsert(None, read_table(spark, data_dir, "run_products"), ["product_id"])
    )


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions, with the customer surrogate key, parsed date and total amount."""
    return stage_transactions(
        build_warehouse_view(read_runs(spark, data_dir))["transactions"]
    )
