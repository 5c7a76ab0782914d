"""Publish the warehouse tables, staging views, star schema and KPIs to the SQL catalog."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    new_output_path,
    get_parallelism,
    union_all,
)
from tillhouse.functions.money import total
from tillhouse.plans.reports import kpis
from tillhouse.plans.warehouse.loading import (
    PRODUCT_ATTRIBUTES,
    WAREHOUSE_KEYS,
    load_new_runs,
)
from tillhouse.plans.warehouse.star import MODEL_TESTS, build_star_models
from tillhouse.sources.database import Database
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_runs

_AUDIT_DATES = "created_at AS signup_date, updated_at AS last_purchase_date"
# The SELECT list and WHERE condition of each warehouse table's staging view.
STAGING_VIEWS = {
    "cust1": (
        f"* EXCEPT (run_id, created_at, updated_at), {_AUDIT_DATES}",
        "unique_id IS NOT NULL",
    ),
    "cust2": (
        f"* EXCEPT (run_id, created_at, updated_at), {_AUDIT_DATES}",
        "unique_id IS NOT NULL",
    ),
    "products": (
        f"product_id, {', '.join(PRODUCT_ATTRIBUTES)}, created_at, updated_at",
        "product_id IS NOT NULL",
    ),
    "customers_lookup": ("*", "cust1_id IS NOT NULL OR cust2_id IS NOT NULL"),
    "transactions": (
        "transaction_id, customer_id, product_id, unit_price, quantity, date_purchased, category, created_at,"
        " unit_price * quantity AS total_amount",
        "transaction_id IS NOT NULL",
    ),
}
KPI_TABLES = (
    "kpi_clv",
    "kpi_avg_cat_orders",
    "kpi_purchase_frequency",
    "kpi_segment_value",
)
CATALOG_OBJECTS = (
    *WAREHOUSE_KEYS,
    *(f"stg_{table}" for table in STAGING_VIEWS),
    *MODEL_TESTS,
    *KPI_TABLES,
)
# Bucketed identically by ``customer_id``, so that joining them needs no shuffle.
CUSTOMER_BUCKETED_TABLES = ("fct_order", "dim_customers")
# The expression that sums to total sales, for each object that covers all sales.
AMOUNT_EXPRESSIONS = {
    **dict.fromkeys(
        ["transactions", "stg_transactions", "fct_order"], "unit_price * quantity"
    ),
    "kpi_clv": "total_amount",
    "kpi_avg_cat_orders": "total_spent",
    "kpi_segment_value": "total_spent",
}


def publish_warehouse(
    warehouse: TableStore,
    database: Database,
    location: str,
    now: Column,
    n_buckets: int | None = None,
) -> None:
    """Rebuild all ``CATALOG_OBJECTS`` from this warehouse as of ``now``. Other objects are left unchanged.

    Each layer is built from the published layer upstream of it. ``n_buckets`` defaults to one bucket per core.
    """
    spark = database.spark
    bucket_spec = (n_buckets or get_parallelism(database.spark), "customer_id")

    def publish_tables(tables: Mapping[str, DataFrame]) -> None:
        writes = [
            partial(
                database.replace_table,
                name,
                df,
                location,
                bucket_spec if name in CUSTOMER_BUCKETED_TABLES else None,
            )
            for name, df in tables.items()
        ]
        run_concurrently(spark, writes)

    database.prepare(location, CATALOG_OBJECTS)
    publish_tables({table: warehouse[table] for table in WAREHOUSE_KEYS})
    for table, (columns, condition) in STAGING_VIEWS.items():
        database.replace_view(
            f"stg_{table}",
            f"SELECT {columns} FROM {database.qualified(table)} WHERE {condition}",
        )
    publish_tables(
        build_star_models(
            {table: database[table] for table in WAREHOUSE_KEYS},
            _evaluate_to_literal(spark, now),
        )
    )
    publish_tables(_build_kpi_tables(database["fct_order"], database["dim_customers"]))


def _evaluate_to_literal(spark: SparkSession, value: Column) -> Column:
    """Evaluate a scalar expression once, eagerly, so its subquery is not rerun for every table that uses it."""
    value_df = spark.range(0, 1, 1, 1).select(value.alias("value"))
    return spark.createDataFrame(value_df.toArrow(), value_df.schema).scalar()


def _build_kpi_tables(fact: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    day = F.expr(
        "make_date(int(date_key DIV 10000), int(date_key DIV 100 % 100), date_key % 100)"
    )
    cust_type = F.initcap("source_system").alias("cust_type")
    orders = fact.select(
        "unique_id",
        "category",
        cust_type,
        day.alias("day"),
        F.col("total_amount").alias("amount"),
    )
    buyers = materialize(
        kpis.aggregate_buyer_totals(
            orders, customers.select(cust_type, "unique_id", "segment_id")
        )
    )
    order_kpis = kpis.aggregate_by_category_and_day(orders)
    return dict(
        zip(
            KPI_TABLES,
            (
                buyers.drop("segment_id"),
                *order_kpis,
                kpis.rank_segments_by_spend(buyers),
            ),
            strict=True,
        )
    )


def verify_objects(
    database: Database, names: Sequence[str] = CATALOG_OBJECTS
) -> DataFrame:
    """Return each object's ``kind``, ``row_count`` and ``total_amount``. Missing objects have null metrics."""
    kinds = {name: database.kind(name) for name in names}
    metrics = [
        create_local_df(
            database.spark,
            [],
            "object_name string, row_count bigint, total_amount double",
        )
    ]
    for name in (name for name, kind in kinds.items() if kind != "missing"):
        amount = (
            total(F.expr(AMOUNT_EXPRESSIONS[name]))
            if name in AMOUNT_EXPRESSIONS
            else F.lit(None).cast("double")
        )
        metrics.append(
            database[name]
            .agg(F.lit(name), F.count("*"), amount)
            .toDF(*metrics[0].columns)
        )
    objects_df = create_local_df(
        database.spark, kinds.items(), "object_name string, kind string"
    )
    return objects_df.join(union_all(metrics), "object_name", "left")


def verify_database(spark: SparkSession, database: str) -> DataFrame:
    """Report the row count and total amount of each expected object in a database, or flag it as missing."""
    return verify_objects(Database(spark, database))


def warehouse_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    location: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Load new runs, publish the warehouse, views, star schema and KPIs to a database, and verify each object.

    The loader's own tables are stored in ``<location>/loads``. ``database`` and ``location`` are generated if omitted.
    """
    target = Database(spark, database or f"retail_{uuid.uuid4().hex}")
    location = location or new_output_path(spark, "database")
    runs = read_runs(spark, data_dir)
    warehouse = TableStore(spark, f"{location}/loads")
    load_new_runs(warehouse, runs)
    publish_warehouse(
        warehouse,
        target,
        location,
        runs["transactions"].agg(F.max("run_at")).scalar(),
        n_buckets,
    )
    return verify_objects(target)
