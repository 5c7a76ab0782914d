"""Validate a loaded warehouse against the constraints that a relational database would enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import create_local_df, union_all
from tillhouse.functions.money import total
from tillhouse.operators.joins import salted_join
from tillhouse.operators.quality import (
    not_exactly_one,
    find_orphan_keys,
    find_duplicate_keys,
)
from tillhouse.plans.runs.views import CUSTOMER_KEY
from tillhouse.plans.warehouse.loading import WAREHOUSE_KEYS, with_customer_key
from tillhouse.plans.warehouse.star import Warehouse, build_customer_tables
from tillhouse.sources.tables import CUSTOMER_TYPES, read_runs

# Surrogate keys start at 1, so this sentinel never matches a customer.
_UNKNOWN_CUSTOMER_ID = 0


def count_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Return the violation count (``n_rows``) and a ``passed`` flag per table and ``constraint_name``.

    In versioned tables (those with a ``run_at`` column), keys only need to be unique within a run.
    """
    lookup, products, transactions = (
        warehouse[name] for name in ("customers_lookup", "products", "transactions")
    )

    def with_unit_count(df: DataFrame) -> DataFrame:
        return df.withColumn("n_rows", F.lit(1))

    violations = {}
    for name, key in WAREHOUSE_KEYS.items():
        version_cols = ["run_at"] if "run_at" in warehouse[name].columns else []
        violations[name, f"unique:{key}"] = find_duplicate_keys(
            warehouse[name], [key, *version_cols]
        )
    for file in CUSTOMER_TYPES:
        key = f"{file}_id"
        violations["customers_lookup", f"unique:{key}"] = find_duplicate_keys(
            lookup, [key]
        )
        parent_df = warehouse[file].withColumnRenamed("unique_id", key)
        violations["customers_lookup", f"references:{key}"] = find_orphan_keys(
            lookup, parent_df, [key]
        )
    violations |= {
        ("customers_lookup", "exactly_one:cust1_id,cust2_id"): with_unit_count(
            lookup.filter(not_exactly_one("cust1_id", "cust2_id"))
        ),
        ("products", "not_null:category"): with_unit_count(
            products.filter("category IS NULL")
        ),
        ("products", "not_null:unit_price"): with_unit_count(
            products.filter("unit_price IS NULL")
        ),
        ("transactions", "references:customer_id"): find_orphan_keys(
            transactions, lookup, ["customer_id"]
        ),
        ("transactions", "references:product_id"): find_orphan_keys(
            transactions, products, ["product_id"]
        ),
    }
    constraints = create_local_df(
        lookup.sparkSession, violations, "table_name string, constraint_name string"
    )
    violation_counts = (
        df.select(
            F.lit(table).alias("table_name"),
            F.lit(constraint).alias("constraint_name"),
            "n_rows",
        )
        for (table, constraint), df in violations.items()
    )
    totals = (
        union_all([constraints, *violation_counts])
        .groupBy(*constraints.columns)
        .agg(total("n_rows").alias("n_rows"))
    )
    return totals.withColumn("passed", F.col("n_rows") == 0)


def dq_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse constraints that the runs would violate if loaded without rejecting or skipping rows.

    A later run may overwrite a customer or a product, but not a transaction.
    """
    runs = read_runs(spark, data_dir)
    lookup = build_customer_tables(runs)["customers_lookup"]
    customer_ids = with_customer_key(lookup).select(*CUSTOMER_KEY, "customer_id")
    joined = salted_join(
        runs["transactions"].drop("run_at"),
        customer_ids,
        CUSTOMER_KEY,
        ["transaction_id"],
        "left",
    )
    fallback_id = F.when(F.col("unique_id").isNotNull(), _UNKNOWN_CUSTOMER_ID)
    transactions = joined.withColumn(
        "customer_id", F.coalesce("customer_id", fallback_id)
    )
    return count_constraint_violations(
        runs | {"customers_lookup": lookup, "transactions": transactions}
    )
