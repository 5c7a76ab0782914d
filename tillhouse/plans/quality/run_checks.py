"""Validate the run files against the constraints that the warehouse relies on."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import (
    run_concurrently,
    repartition_by_key,
    create_local_df,
    union_all,
)
from tillhouse.functions.dates import purchase_date
from tillhouse.operators.quality import (
    violated_rule_names,
    freshness_status,
    count_nulls,
    find_orphan_keys,
)
from tillhouse.plans.runs.views import union_customer_snapshots
from tillhouse.plans.warehouse.loading import REQUIRED_PRODUCT_COLUMNS
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import (
    CUSTOMER_TYPES,
    RUN_KEYS,
    Runs,
    read_runs,
    read_table,
)

# Maximum lengths, in characters, of the warehouse's string columns.
MAX_LENGTHS = {
    "gender": 10,
    "stay_in_current_city_years": 10,
    "marital_status": 10,
    "city_category": 20,
    "customer_type": 20,
    "payment_method": 20,
    "run_id": 20,
    "branch": 50,
    "city": 50,
    "category": 100,
}
REQUIRED_COLUMNS = {"products": REQUIRED_PRODUCT_COLUMNS}


def _build_row_rules(file: str, columns: list[str]) -> dict[str, Column]:
    """Map each ``rule:column`` that applies to a file to its violation condition."""
    rules = {
        f"too_long:{name}": F.length(name) > MAX_LENGTHS[name]
        for name in columns
        if name in MAX_LENGTHS
    }
    rules |= {
        f"missing:{name}": F.col(name).isNull()
        for name in REQUIRED_COLUMNS.get(file, [])
    }
    if file == "transactions":
        date = F.col("date_purchased")
        cust_type = F.col("cust_type")
        rules["invalid:date_purchased"] = (
            date.isNotNull() & purchase_date(date).isNull()
        )
        rules["invalid:cust_type"] = cust_type.isNull() | ~cust_type.isin(
            *CUSTOMER_TYPES.values()
        )
    return rules


def validate_run_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate the run files, store the valid rows, and return the rejected ones.

    Rejected rows are quarantined in ``rejected_<file>`` with all their errors.
    """
    store = TableStore(spark, output_dir)

    def validate_file(file: str) -> DataFrame:
        df = read_table(spark, data_dir, f"run_{file}").distinct()
        with_errors = df.withColumn(
            "errors", violated_rule_names(_build_row_rules(file, df.columns))
        )
        store.write_screened(file, with_errors, "errors")
        rejected = store[f"rejected_{file}"]
        return rejected.selectExpr(
            f"'run_{file}' AS table_name",
            f"{RUN_KEYS[file]} AS row_id",
            "run_at",
            "errors",
        )

    rejected_dfs = run_concurrently(
        spark, [partial(validate_file, file) for file in RUN_KEYS]
    )
    store.publish()
    return union_all(rejected_dfs)


def _collect_run_ids(runs: Runs) -> DataFrame:
    """Return every row's id and run timestamp, partitioned by table and id.

    Most ids occur only once, so partial aggregation would not reduce the shuffle.
    """
    ids = union_all(
        df.selectExpr(
            f"'run_{file}' AS table_name", f"{RUN_KEYS[file]} AS key_id", "run_at"
        )
        for file, df in runs.items()
    )
    return repartition_by_key(ids, ["table_name", "key_id"], ids.count())


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key violations: transaction ids duplicated anywhere, and other ids duplicated within a run."""
    grouped = _collect_run_ids(read_runs(spark, data_dir)).groupBy(
        "table_name", "key_id"
    )
    counts = grouped.agg(
        F.count("*").alias("n_rows"), F.count_distinct("run_at").alias("n_runs")
    )
    duplicate_count = F.expr("n_rows - if(table_name = 'run_transactions', 1, n_runs)")
    return counts.withColumn("surplus_rows", duplicate_count).filter("surplus_rows > 0")


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the run files."""
    return union_all(
        count_nulls(df).selectExpr(
            f"'run_{file}' AS table_name", "*", "null_count = 0 AS passed"
        )
        for file, df in read_runs(spark, data_dir).items()
    )


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and product ids in transactions or store sales that have no parent record."""
    runs = read_runs(spark, data_dir)
    transactions = runs["transactions"]
    store_sales, store_products = (
        read_table(spark, data_dir, name)
        for name in ("store_transactions", "store_products")
    )
    relations = {
        "transaction_cust1": (
            transactions.filter("cust_type = 'Cust1'"),
            runs["cust1"],
            "unique_id",
        ),
        "transaction_cust2": (
            transactions.filter("cust_type = 'Cust2'"),
            runs["cust2"],
            "unique_id",
        ),
        "transaction_product": (transactions, runs["products"], "product_id"),
        "store_product": (store_sales, store_products, "product_id"),
    }
    return union_all(
        find_orphan_keys(child_df, parent_df, [key]).selectExpr(
            f"'{name}' AS relation", f"{key} AS missing_id", "n_rows"
        )
        for name, (child_df, parent_df, key) in relations.items()
    )


def dq_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's freshness status and age, measured from its last new id to the latest run."""
    runs = read_runs(spark, data_dir)
    records = (
        _collect_run_ids(runs)
        .groupBy("table_name", "key_id")
        .agg(F.min("run_at").alias("created_at"), F.max("run_at").alias("delivered_at"))
    )
    table_names = create_local_df(
        spark, [(f"run_{file}",) for file in runs], "table_name string"
    )
    sources = (
        union_all([records, table_names])
        .groupBy("table_name")
        .agg(
            F.max("created_at").alias("newest_created_at"),
            F.expr("max(max(delivered_at)) OVER () AS checked_at"),
        )
    )
    with_age = sources.withColumn(
        "age_hours", F.expr("(checked_at - newest_created_at)::decimal(20, 6) / 3600D")
    )
    return with_age.withColumn("status", freshness_status(F.col("age_hours")))


def dq_customer_id_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer ids found in ``both`` customer files or ``neither``, which can't be resolved by id alone."""
    runs = read_runs(spark, data_dir, "transactions", "cust1", "cust2")
    with_buyer_id = runs["transactions"].filter("unique_id IS NOT NULL")
    buyers = with_buyer_id.groupBy("unique_id").agg(
        F.count_distinct("transaction_id").alias("n_transactions")
    )
    customer_ids = (
        union_customer_snapshots(runs)
        .groupBy("unique_id")
        .agg(F.expr("any(cust_type = 'Cust1') AND any(cust_type = 'Cust2') AS twice"))
    )
    ambiguous = buyers.join(customer_ids, "unique_id", "left").filter(
        "twice IS NOT FALSE"
    )
    return ambiguous.selectExpr(
        "unique_id", "if(twice, 'both', 'neither') AS problem", "n_transactions"
    )
