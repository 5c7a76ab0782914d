"""Tests that incremental load cost scales with batch size and that reused output directories stay up to date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_tables
from tests.support import (
    assert_same_table,
    sum_plan_metric,
    count_shuffled_rows,
    to_sorted_tuples,
)
from tillhouse.execution import create_local_df, materialize
from tillhouse.operators import versions
from tillhouse.plans.runs.metrics import metrics_feed_read, stockout_metrics_feed
from tillhouse.plans.runs.views import skew_join_customers
from tillhouse.plans.warehouse import loading
from tillhouse.plans.warehouse.loading import (
    upsert_customer_lookup,
    load_new_runs,
    validate_transactions,
)
from tillhouse.sources.checkpoints import parse_and_validate_lines
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_runs


def listing(spark, start, end, day):
    run_at_expr = f"TIMESTAMP_NTZ '2024-05-{day:02d} 00:00:00' AS run_at"
    return spark.range(start, end).selectExpr(
        "id AS unique_id", f"{day} AS segment_id", f"'{day}' AS run_id", run_at_expr
    )


@pytest.fixture(scope="module")
def customers(spark):
    stored_df = materialize(
        versions.upsert(None, listing(spark, 0, 20_000, 1), ["unique_id"])
    )
    return stored_df, materialize(
        upsert_customer_lookup(None, stored_df, stored_df.limit(0))
    )


def test_small_batch_upsert_does_not_shuffle_unaffected_rows(
    spark, customers, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    (stored_df, lookup_df), batch_df = customers, listing(spark, 19_990, 20_010, 2)

    def upsert_batch():
        merged_df = versions.upsert(stored_df, batch_df, ["unique_id"])
        typed_batch_df = batch_df.withColumn("cust_type", F.lit("Cust1"))
        return merged_df, upsert_customer_lookup(
            lookup_df, materialize(merged_df), stored_df.limit(0), typed_batch_df
        )

    broadcast_results = upsert_batch()
    assert all(
        count_shuffled_rows(df) <= 60 and df.count() == 20_010
        for df in broadcast_results
    )
    monkeypatch.setattr(versions, "MAX_BROADCAST_KEYS", 0)
    for broadcast_df, shuffled_df in zip(
        broadcast_results, upsert_batch(), strict=True
    ):
        assert count_shuffled_rows(shuffled_df) >= 20_000
        assert_same_table(broadcast_df, shuffled_df)


def test_load_joins_spread_hot_customer_and_product_keys_across_partitions(
    spark, customers, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    stored_df, lookup_df = customers
    df = listing(spark, 0, 20_000, 2).selectExpr(
        *(
            "unique_id AS transaction_id",
            "'Cust1' AS cust_type",
            "7L AS unique_id",
            "7L AS product_id",
            "run_id",
        ),
        *(
            "1D AS unit_price",
            "1 AS quantity",
            "'20240501' AS date_purchased",
            "'kites' AS category",
            "run_at",
        ),
    )
    validated_df = validate_transactions(
        df,
        lookup_df,
        stored_df.withColumnRenamed("unique_id", "product_id"),
        in_run_order=True,
    )
    orders_df = skew_join_customers(
        df, stored_df.selectExpr("unique_id", "'Cust1' AS cust_type"), df
    )
    for joined_df in (validated_df.filter("reason IS NULL"), orders_df):
        counts = [
            count
            for (count,) in to_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
        assert sum(counts) == 20_000 and max(counts) < 12_000


def test_loading_new_run_does_not_scan_earlier_runs(spark, tmp_path, monkeypatch):
    store, batches = TableStore(spark), []
    listing(spark, 0, 20_000, 1).write.parquet(f"{tmp_path}/archive")
    load_new_runs(store, {"cust1": spark.read.parquet(f"{tmp_path}/archive")})
    listing(spark, 0, 10, 2).write.parquet(f"{tmp_path}/archive", mode="append")
    monkeypatch.setattr(
        loading, "_load", lambda _, batch, **__: batches.append(batch["cust1"])
    )
    load_new_runs(store, {"cust1": spark.read.parquet(f"{tmp_path}/archive")})
    assert (
        batches[0].count() == 10 and sum_plan_metric(batches[0], "numOutputRows") < 100
    )


@pytest.mark.parametrize("other_id", ["'b'", "''", "NULL", "string(X'FF')"])
def test_loads_all_rows_of_run_timestamp_regardless_of_run_id(
    spark, tmp_path, other_id
):
    # The run id with invalid UTF-8 is synthetic.
    run = {
        "run_id": "a",
        "run_at": dt.datetime(2024, 1, 1),
        "unique_id": 1,
        "cust_type": "Cust1",
    }
    transactions = [
        run | {"transaction_id": transaction_id} for transaction_id in (1, 1, 2, 2)
    ]
    runs = read_runs(
        spark,
        write_tables(tmp_path, {"run_cust1": [run], "run_transactions": transactions}),
    )
    # Runs are sorted by timestamp and id, so a run with a null id needs a distinct timestamp.
    overrides = {
        "run_id": other_id,
        "run_at": f"run_at + make_dt_interval(int({other_id} IS NULL))",
    }
    runs["transactions"] = runs["transactions"].withColumns(
        {
            name: F.expr(f"if(transaction_id = 2, {value}, {name})")
            for name, value in overrides.items()
        }
    )
    store = TableStore(spark)
    load_new_runs(store, runs)
    assert to_sorted_tuples(store["transactions"], "transaction_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("loads", "highest"),
    [([[None, 900, 900, 4], [4, 7]], [900, 900]), ([[], [None], [-3]], [0, 0, 0])],
)
def test_max_transaction_id_is_recorded_without_scanning_stored_rows(
    spark, tmp_path, monkeypatch, loads, highest
):
    store, scanned_files = TableStore(spark), []

    def spy_highest_key(df, key):
        scanned_files.extend(df.inputFiles() if key == "transaction_id" else [])
        return versions.highest_key(df, key)

    monkeypatch.setattr(loading, "highest_key", spy_highest_key)
    for day, (ids, expected) in enumerate(zip(loads, highest, strict=True), start=1):
        run = {
            "run_id": str(day),
            "run_at": dt.datetime(2024, 1, day),
            "unique_id": 1,
            "cust_type": "Cust1",
        }
        rejected = run | {"transaction_id": 5_000, "cust_type": None}
        transactions = [
            rejected,
            *(run | {"transaction_id": transaction_id} for transaction_id in ids),
        ]
        (tmp_path / str(day)).mkdir()
        tables = {
            "run_cust1": [run] if day == 1 else [],
            "run_transactions": transactions,
        }
        load_new_runs(
            store, read_runs(spark, write_tables(tmp_path / str(day), tables))
        )
        store = TableStore(spark, store.root)
        assert store.notes["max_transaction_id"] == expected
    assert not scanned_files


def test_feeds_sharing_output_dir_refresh_after_second_run_on_same_day(spark, tmp_path):
    transactions = []
    product = {"product_id": 1, "eoq": 3.0, "lead_days": 9}
    for run_number, run_id in enumerate("ba", start=1):
        run = {"run_id": run_id, "run_at": dt.datetime(2024, 2, 1, run_number)}
        transaction = {
            "transaction_id": run_number,
            "date_purchased": f"2024010{run_number}",
            "quantity": 5,
            "unit_price": 2.0,
        }
        transactions.append(transaction | run | {"product_id": 1})
        (tmp_path / run_id).mkdir()
        data_dir = write_tables(
            tmp_path / run_id,
            {"run_transactions": transactions, "run_products": [product | run]},
        )
        feeds = [
            (metrics_feed_read, "total_steps", run_number),
            (stockout_metrics_feed, "stockout_count", 1),
        ]
        for feed, column, expected in feeds if run_number == 1 else reversed(feeds):
            actual = to_sorted_tuples(
                feed(spark, data_dir, f"{tmp_path}/out"),
                "total_daily_purchases",
                column,
            )
            assert actual == [(10, expected)] * run_number


def test_line_is_valid_only_if_it_is_exactly_one_json_object(spark):
    # The malformed lines are synthetic.
    record = '{"type":"Cust1","unique_id":1}'
    suffixes = ["] garbage", "]", ",", ",1", ',"x"]', " {}", "][" + record, ',"']
    lines_df = create_local_df(
        spark,
        [(f" {record} ",), ("",), *((record + suffix,) for suffix in suffixes)],
        "line_text string",
    )
    assert to_sorted_tuples(parse_and_validate_lines(lines_df), "problem") == [
        (None,),
        *[("not_json",)] * (len(suffixes) + 1),
    ]
