"""Tests for the date-partitioned fact table and for publishing the warehouse to the catalog."""

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import RUNS
from tests.support import (
    assert_same_table,
    with_read_counter,
    get_executed_plan,
    run_sql,
    to_sorted_tuples,
)
from tillhouse.execution import create_local_df, materialize
from tillhouse.plans.reports import kpis
from tillhouse.plans.runs.views import get_customer_segments
from tillhouse.plans.warehouse import sql, star
from tillhouse.plans.warehouse.daily_fact import DailyFact, fact_partitions_refresh
from tillhouse.plans.warehouse.publishing import (
    CATALOG_OBJECTS,
    publish_warehouse,
    verify_database,
    warehouse_catalog_publish,
)
from tillhouse.sources.database import Database
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_runs


def get_scanned_date_partitions(df):
    return {re.search(r"date_key=(\w+)", path)[1] for path in df.inputFiles()}


@pytest.fixture(scope="module")
def offers(spark, odd_dir):
    runs = read_runs(spark, odd_dir)
    return runs["transactions"], materialize(get_customer_segments(runs))


def test_incremental_refresh_matches_full_load_after_failed_publish(
    spark, odd_dir, offers, tmp_path, monkeypatch
):
    transactions_df, segments_df = offers
    DailyFact(spark, str(tmp_path)).apply(
        transactions_df.filter(F.col("run_id") == RUNS[0][0]), segments_df
    )
    rows_before_failure = to_sorted_tuples(DailyFact(spark, str(tmp_path)).read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableStore, "publish", lambda *_, **__: 1 / 0)
        DailyFact(spark, str(tmp_path)).apply(transactions_df, segments_df)

    fact = DailyFact(spark, str(tmp_path))
    assert to_sorted_tuples(fact.read()) == rows_before_failure
    assert len(fact.apply(transactions_df, segments_df)) == len(RUNS) - 1
    assert fact.apply(transactions_df, segments_df) == []
    assert_same_table(fact.describe(), run_sql(sql.FACT_PARTITIONS_REFRESH, odd_dir))
    expected = run_sql(sql.FCT_ORDER_INCREMENTAL, odd_dir)
    assert_same_table(fact.read().select(*expected.column_names), expected)


def test_prunes_partitions_on_read_and_rewrites_only_affected_partitions(
    spark, offers, tmp_path
):
    (transactions_df, segments_df), fact = offers, DailyFact(spark, str(tmp_path))
    fact.apply(transactions_df, segments_df)
    partition_dirs = fact.folders()
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    resent_df = transactions_df.withColumn(
        "run_at", F.expr("TIMESTAMP_NTZ '2024-06-01 00:00:00'")
    )
    backfill_dates = F.explode(F.lit(["2024-02-29", "20230501", "20230502.0"]))
    fact.apply(
        resent_df.union(resent_df.withColumn("date_purchased", backfill_dates)),
        segments_df,
    )

    changed_partitions = {
        day
        for day, directory in fact.folders().items()
        if directory != partition_dirs.get(day)
    }
    assert changed_partitions == {20230501, 20230502, 20240229}
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert fact.superseded_folders() == [partition_dirs[20240229]]
    assert get_scanned_date_partitions(fact.newest_day()) == {"20240430"}
    assert get_scanned_date_partitions(fact.since(dt.date(2024, 4, 18))) == {
        "20240418",
        "20240430",
    }
    assert get_scanned_date_partitions(fact.since()) == {
        str(day) for day in fact.folders() if day and day > 20230501
    }


def test_fact_table_without_runs_has_no_partitions(spark, empty_dir, tmp_path):
    assert not fact_partitions_refresh(spark, empty_dir, str(tmp_path)).count()
    assert not DailyFact(spark, str(tmp_path)).since().count()


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("database"))
    return (
        Database(spark, "shop"),
        location,
        warehouse_catalog_publish(spark, odd_dir, "shop", location, 4).toArrow(),
    )


def test_fact_table_joins_customer_dimension_without_shuffle(
    spark, published, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        spark.sql(
            "SELECT * FROM shop.fct_order JOIN shop.dim_customers USING (customer_id)"
        )
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_staging_views_and_kpis_are_consistent_with_loaded_tables(odd_dir, published):
    database = published[0]
    staging_fns = {
        "cust1": star.stage_customers,
        "cust2": star.stage_customers,
        "products": star.stage_products,
    }
    staging_fns |= {
        "customers_lookup": star.stage_lookup,
        "transactions": star.stage_transactions,
    }
    for table, staging_fn in staging_fns.items():
        assert_same_table(database[f"stg_{table}"], staging_fn(database[table]))
    lifetime_value_sql = f"""
        SELECT cust_type, unique_id, coalesce(sum(unit_price * quantity), 0) AS total_amount, count(*) AS total_orders,
            (max(date_purchased) - min(date_purchased))::INT AS lifetime_days
        FROM ({sql.WAREHOUSE_LOAD_INCREMENTAL}) GROUP BY ALL"""
    assert_same_table(database["kpi_clv"], run_sql(lifetime_value_sql, odd_dir))


def test_publish_computes_load_timestamp_once_and_scans_fact_table_twice(
    spark, odd_dir, published, tmp_path
):
    fact_read_counters = []

    class ReadCountingDatabase(Database):
        def __getitem__(self, name):
            if name != "fct_order":
                return super().__getitem__(name)
            fact_df, read_counter = with_read_counter(super().__getitem__(name))
            fact_read_counters.append(read_counter)
            return fact_df

    transactions_df = read_runs(spark, odd_dir)["transactions"]
    instrumented_df, read_counter = with_read_counter(transactions_df)
    warehouse = TableStore(spark, f"{published[1]}/loads")
    database = ReadCountingDatabase(spark, "watched")
    publish_warehouse(
        warehouse,
        database,
        str(tmp_path),
        instrumented_df.agg(F.max("run_at")).scalar(),
    )
    assert read_counter.value == transactions_df.count()
    assert (
        sum(counter.value for counter in fact_read_counters)
        == 2 * spark.table("watched.fct_order").count()
    )
    expected_df = transactions_df.agg(F.max("run_at").alias("record_loaded_at"))
    assert_same_table(
        database["dim_customers"].select("record_loaded_at").distinct(), expected_df
    )


def test_single_pass_aggregation_distinguishes_null_categories_from_null_days(spark):
    day = dt.date(2024, 2, 29)
    rows = [
        ("kites", day, 2.0),
        ("kites", day, 2.0),
        ("kites", None, 5.0),
        (None, day, None),
        (None, None, 1.0),
    ]
    orders_df = create_local_df(
        spark, [*rows, ("", day, None)], "category string, day date, amount double"
    )
    by_category_df, by_day_df = kpis.aggregate_by_category_and_day(orders_df)
    assert to_sorted_tuples(by_category_df) == [
        (None, 1.0, 2, 0.5),
        ("", 0.0, 1, 0.0),
        ("kites", 9.0, 3, 3.0),
    ]
    assert to_sorted_tuples(by_day_df) == [(day, 4)]
    assert_same_table(by_category_df, kpis.aggregate_category_totals(orders_df))
    assert_same_table(by_day_df, kpis.count_orders_per_day(orders_df))
    assert all(
        df.isEmpty() for df in kpis.aggregate_by_category_and_day(orders_df.limit(0))
    )


def test_republish_restores_own_catalog_objects_and_preserves_others(
    spark, odd_dir, published
):
    database, location, report = published
    files = list(Path(location).rglob("*.parquet"))
    spark.sql(
        "INSERT INTO shop.transactions (transaction_id, unit_price, quantity) VALUES (-1, 2.5, 2)"
    )
    assert to_sorted_tuples(
        database["stg_transactions"].filter("transaction_id = -1"), "total_amount"
    ) == [(5.0,)]
    spark.sql("CREATE VIEW shop.theirs AS SELECT 7 AS answer")
    spark.sql("DROP TABLE shop.dim_date")
    assert ("dim_date", "missing", None, None) in to_sorted_tuples(
        verify_database(spark, "shop")
    )

    assert_same_table(
        warehouse_catalog_publish(spark, odd_dir, "shop", location, 4), report
    )
    tables = spark.sql("SHOW TABLES IN shop").filter("NOT isTemporary").collect()
    assert {row.tableName for row in tables} == {*CATALOG_OBJECTS, "theirs"}
    assert all(path.exists() for path in files)


def test_managed_table_is_never_replaced(spark, tmp_path):
    database = Database(spark, "managed")
    assert database.kind("products") == "missing"
    database.prepare(str(tmp_path), CATALOG_OBJECTS)
    spark.range(3).write.saveAsTable("managed.products")
    with pytest.raises(FileExistsError, match="products"):
        database.prepare(str(tmp_path), CATALOG_OBJECTS)
    assert database["products"].count() == 3
