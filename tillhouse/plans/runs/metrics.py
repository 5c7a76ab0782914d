"""Compute daily metrics, write them to each run folder, and read them back as chart series."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    new_output_path,
    union_all,
)
from tillhouse.functions.dates import folder_day, purchase_date
from tillhouse.functions.money import round_to_cents, line_total, total
from tillhouse.operators.calendar import fill_missing_days, running_total, step_number
from tillhouse.plans.inventory.ledger import stockout_days
from tillhouse.plans.runs.export import get_run_folders
from tillhouse.plans.runs.views import (
    CUSTOMER_KEY,
    get_dated_purchases,
    list_deliveries,
)
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.run_folders import RunFolders
from tillhouse.sources.tables import (
    BIGINT,
    CUSTOMER_TYPES,
    DOUBLE,
    RUN_KEYS,
    TEXT,
    Runs,
    columns,
    read_runs,
    read_table,
)

# Columns of a run folder's metrics file that are used for charts.
METRICS_COUNTS = ["total_cust1", "total_cust2", "total_products", "stockout_count"]
METRICS_FILE_SCHEMA = columns(
    **{"Current Date": TEXT},
    Avg_Purchases_Cust1=DOUBLE,
    Avg_Purchases_Cust2=DOUBLE,
    Total_Daily_Purchase=DOUBLE,
    **dict.fromkeys(METRICS_COUNTS, BIGINT),
)
# Metrics file types: sales delivered by one day's runs, and all days to date with entity counts and stockouts.
SALES_FILE = "metrics"
COMPLETE_FILE = "allmetrics"
ENTITY_FILES = ("cust1", "cust2", "products")


def count_entities(runs: Runs) -> DataFrame:
    """Return a single row with the distinct counts of products and of each customer type across all runs."""
    ids = union_all(
        runs[table].selectExpr(f"'{table}' AS file", f"{RUN_KEYS[table]} AS id")
        for table in ENTITY_FILES
    )
    return ids.distinct().selectExpr(
        *(f"count_if(file = '{table}') AS total_{table}" for table in ENTITY_FILES)
    )


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products and customers of each type."""
    return count_entities(read_runs(spark, data_dir, *ENTITY_FILES))


def daily_metrics(
    runs: Runs, average_over: str = "all", also_days: Sequence[dt.date] = ()
) -> DataFrame:
    """Return total, cumulative and per-customer-type sales, average purchases and entity counts for each day.

    A customer type's average purchase is the sum of its buyers' mean purchase amounts that day, divided by a count
    chosen by ``average_over``: ``all`` counts all customers and products, as the metrics files always have, and
    ``type`` counts only that type's customers. The date range spans the days with purchases and ``also_days``.
    """
    if average_over not in ("all", "type"):
        raise ValueError("average_over must be 'all' or 'type'.")
    entity_totals = count_entities(runs).first().asDict()
    per_buyer = get_dated_purchases(runs["transactions"]).groupBy("day", *CUSTOMER_KEY)
    buyer_days = per_buyer.agg(
        total("amount").alias("sales"), F.count("*").alias("n_purchases")
    )
    buyer_days = union_all(
        [
            buyer_days,
            create_local_df(buyer_days.sparkSession, zip(also_days), "day date"),
        ]
    )

    sales_aggs, average_aggs = [], []
    for table, cust_type in CUSTOMER_TYPES.items():
        matches_type = F.col("cust_type") == cust_type
        denominator = (
            sum(entity_totals.values())
            if average_over == "all"
            else entity_totals[f"total_{table}"]
        )
        sum_of_means = total(
            F.when(
                matches_type & F.col("unique_id").isNotNull(),
                F.expr("sales / n_purchases"),
            )
        )
        sales_aggs.append(
            total(F.when(matches_type, F.col("sales"))).alias(f"{table}_sales")
        )
        average_aggs.append(
            (sum_of_means / denominator if denominator else F.lit(0.0)).alias(
                f"avg_purchases_{table}"
            )
        )
    daily_df = buyer_days.groupBy("day").agg(
        total("sales").alias("daily_sales"), *sales_aggs, *average_aggs
    )

    return fill_missing_days(daily_df).select(
        "day",
        step_number().alias("step"),
        "daily_sales",
        running_total("daily_sales").alias("cumulative_sales"),
        *daily_df.columns[2:],
        *(
            F.lit(count).cast("bigint").alias(name)
            for name, count in entity_totals.items()
        ),
    )


def daily_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily metrics of all runs to ``metrics.csv`` and return them."""
    folder = output_dir or new_output_path(spark, "metrics")
    return write_csv(daily_metrics(read_runs(spark, data_dir)), f"{folder}/metrics.csv")


def export_metrics_files(transactions: DataFrame, folders: RunFolders) -> None:
    """Write a metrics file to each run folder, covering the purchases first delivered that day, as of its last run.

    A day with only redelivered purchases gets a header-only file.
    """
    metrics_df = (
        get_dated_purchases(transactions)
        .groupBy(F.to_date("run_at").alias("run_day"), "day")
        .agg(
            F.expr(
                "avg(amount) FILTER (WHERE cust_type = 'Cust1') AS Avg_Purchases_Cust1"
            ),
            F.expr(
                "avg(amount) FILTER (WHERE cust_type = 'Cust2') AS Avg_Purchases_Cust2"
            ),
            F.expr("sum(amount) AS Total_Daily_Purchase"),
        )
        .withColumn("day", folder_day("day"))
        .withColumnRenamed("day", "Current Date")
    )
    run_ids = {
        delivery.folder_day: delivery.run_id
        for delivery in list_deliveries({"transactions": transactions})
    }
    folders.restate(SALES_FILE, metrics_df, run_ids)


def publish_metrics(
    report: DataFrame,
    stockouts: DataFrame,
    folders: RunFolders,
    run_day: str,
    run_id: str,
) -> None:
    """Write the daily metrics and any known ``stockout_count`` to a single file, unless this run already has one."""
    metrics_df = report.join(
        stockouts.select("day", "stockout_count"), "day", "left"
    ).repartition(1)
    dated_df = metrics_df.withColumns(
        {"day": folder_day("day"), "run_day": purchase_date(F.lit(run_day))}
    )
    renamed_df = dated_df.withColumnsRenamed(
        {"day": "Current Date", "daily_sales": "Total_Daily_Purchase"}
    )
    folders.restate(
        COMPLETE_FILE,
        renamed_df.sortWithinPartitions("run_day", "step"),
        {run_day: run_id},
    )


def _read_chart_series(spark: SparkSession, runs_dir: str, file_type: str) -> DataFrame:
    metrics_df = read_csv(
        spark, RunFolders(spark, runs_dir).newest_output(file_type), METRICS_FILE_SCHEMA
    ).fillna(0)
    return metrics_df.withColumn("day", purchase_date("Current Date")).select(
        step_number().alias("step"),
        "day",
        F.col("Avg_Purchases_Cust1").alias("cust1_avg_purchase"),
        F.col("Avg_Purchases_Cust2").alias("cust2_avg_purchase"),
        round_to_cents("Total_Daily_Purchase")
        .cast("bigint")
        .alias("total_daily_purchases"),
        *METRICS_COUNTS,
        F.expr(
            "coalesce(try_divide(stockout_count, total_products), 0) AS stockout_rate"
        ),
        F.expr("int(count(*) OVER ()) AS total_steps"),
        F.expr("max(day) OVER () AS latest_date"),
    )


def read_metrics_feed(spark: SparkSession, runs_dir: str, since: int = 0) -> DataFrame:
    """Read the latest sales metrics file as a chart series of the steps after ``since``, filling nulls with 0.

    Every row also includes the file's total step count and its latest date, from which the next run resumes.
    """
    series = _read_chart_series(spark, runs_dir, SALES_FILE)
    return series.drop(*METRICS_COUNTS, "stockout_rate").filter(F.col("step") > since)


def read_stockout_feed(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read the latest complete metrics file as a chart series with entity counts and stockouts, filling nulls with 0."""
    series = _read_chart_series(spark, runs_dir, COMPLETE_FILE).drop("total_steps")
    return series.select("day", *series.drop("day").columns)


def stockout_metrics_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metrics and stockouts for all days to the latest run's folder, and read them back as a chart series."""
    runs = read_runs(spark, data_dir)
    folders = get_run_folders(spark, output_dir)
    report, stockouts, deliveries = run_concurrently(
        spark,
        [
            lambda: materialize(daily_metrics(runs)),
            lambda: stockout_days(spark, data_dir),
            lambda: list_deliveries(runs),
        ],
    )
    latest_run = (
        (deliveries[-1].folder_day, deliveries[-1].run_id)
        if deliveries
        else (f"{dt.date.today():%Y%m%d}", "none")
    )
    publish_metrics(report, stockouts, folders, *latest_run)
    return read_stockout_feed(spark, folders.root.path)


def metrics_feed_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every run folder's metrics file and read the latest one as a chart series."""
    folders = get_run_folders(spark, output_dir)
    export_metrics_files(read_table(spark, data_dir, "run_transactions"), folders)
    return read_metrics_feed(spark, folders.root.path)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run using only its own rows: days covered, sales by customer type, entity counts and stockouts."""
    runs = read_runs(spark, data_dir)
    sales = runs["transactions"].select(
        "run_at",
        "transaction_id",
        "quantity",
        purchase_date("date_purchased").alias("day"),
        *(
            F.when(F.col("cust_type") == cust_type, line_total()).alias(
                f"{table}_sales"
            )
            for table, cust_type in CUSTOMER_TYPES.items()
        ),
    )
    daily_sales = (
        sales.distinct()
        .groupBy("run_at", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("cust1_sales", "cust2_sales", "quantity")
            )
        )
    )
    entity_rows = union_all(
        runs[table].withColumns({"file": F.lit(table), "id": F.col(RUN_KEYS[table])})
        for table in ENTITY_FILES
    )
    entities = entity_rows.select("run_at", "file", "id", "stock").distinct()
    summary = (
        union_all([daily_sales, entities])
        .groupBy("run_at")
        .agg(
            F.count("day").alias("n_days"),
            total("cust1_sales").alias("cust1_sales"),
            total("cust2_sales").alias("cust2_sales"),
            total("quantity").alias("units_sold"),
            *(
                F.expr(f"count_if(file = '{table}') AS total_{table}")
                for table in ENTITY_FILES
            ),
            F.expr("count_if(stock = 0) AS stockout_count"),
        )
    )
    return summary.withColumn(
        "stockout_rate", F.try_divide("stockout_count", "total_products")
    )
