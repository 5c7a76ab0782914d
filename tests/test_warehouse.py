"""Tests for warehouse loads and builds: batching, reruns and failures must not change the published tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_tables
from tests.support import assert_same_table, run_sql, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.plans.quality.run_checks import validate_run_rows
from tillhouse.plans.quality.warehouse_checks import (
    count_constraint_violations,
    dq_warehouse_constraints,
)
from tillhouse.plans.runs.views import (
    split_backfill_and_latest,
    get_customer_segments,
    list_deliveries,
    select_deliveries,
)
from tillhouse.plans.warehouse import loading, refresh, sql
from tillhouse.plans.warehouse.incremental_fact import append_to_order_fact
from tillhouse.plans.warehouse.loading import (
    load_new_runs,
    load_newest_folder,
    verify_tables,
)
from tillhouse.plans.warehouse.star import (
    MODEL_TESTS,
    build_date_dimension,
    star_schema_build,
)
from tillhouse.sources.files import Location, exclusive_lease
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_runs


def _raise_connection_error(*_arguments, **_options):
    raise ConnectionError("The cluster went away.")


@pytest.fixture
def delivered_folder(tmp_path):
    """Run folders in the upstream format: single CSV files, irregular headers, no run time, no online customers."""
    files = {
        "20240101/id=1_cust1.csv": "unique_id\n99\n",
        "20240102/id=2_cust1.csv": "Unique_ID,segment_id,nickname\n1,0,x\n2,,y\n",
        "20240102/id=2_products.csv": "product_id,category,unit_price,EOQ\n10,Toys,2.5,7.5\n11,,1,1\n",
        "20240102/id=2_transactions.csv": "transaction_id,unique_id,product_id,date_purchased,cust_type\n"
        "1,1,10,20240101,Cust1\n2,1,,,Cust1\n3,1,11,20240101,Cust1\n4,1,10,20240230,Cust1\n5,1,10,20240101,Cust2\n",
    }
    for name, content in files.items():
        path = tmp_path / "runs" / f"run_time={name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    return str(tmp_path / "runs")


def test_incremental_load_matches_full_load(spark, odd_dir):
    runs = read_runs(spark, odd_dir)
    store = TableStore(spark)
    deliveries = list_deliveries(runs)
    for cutoff in sorted({delivery.run_at for delivery in deliveries}):
        available_runs = select_deliveries(
            runs, [delivery for delivery in deliveries if delivery.run_at <= cutoff]
        )
        assert load_new_runs(store, available_runs) == [cutoff]
    assert load_new_runs(store, runs) == []

    full_load_store = TableStore(spark)
    load_new_runs(full_load_store, runs)
    for table in [
        *loading.WAREHOUSE_KEYS,
        "rejected_products",
        "rejected_transactions",
    ]:
        assert_same_table(store[table], full_load_store[table])
    assert store.notes == full_load_store.notes
    assert (
        store.notes["max_transaction_id"]
        == store["transactions"].agg(F.max("transaction_id")).first()[0]
    )
    assert count_constraint_violations(store).filter("NOT passed").isEmpty()


def test_failed_load_publishes_nothing_and_can_be_resumed(
    spark, odd_dir, tmp_path, monkeypatch
):
    runs = read_runs(spark, odd_dir)
    root = str(tmp_path)
    load_new_runs(TableStore(spark, root), split_backfill_and_latest(runs)[0])
    rows_before = to_sorted_tuples(TableStore(spark, root)["cust1"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(loading, "append_transactions", _raise_connection_error)
        load_new_runs(TableStore(spark, root), runs)
    assert to_sorted_tuples(TableStore(spark, root)["cust1"]) == rows_before

    load_new_runs(TableStore(spark, root), runs)
    assert_same_table(
        TableStore(spark, root)["transactions"].drop("created_at"),
        run_sql(sql.WAREHOUSE_LOAD_INCREMENTAL, odd_dir),
    )


def test_loads_only_latest_folder_and_records_rejection_reasons(
    spark, delivered_folder
):
    store = load_newest_folder(spark, delivered_folder)
    assert to_sorted_tuples(store["cust1"], "unique_id") == [(1,), (2,)]
    assert to_sorted_tuples(store["products"], "product_id", "eoq", "created_at") == [
        (10, 7.5, dt.datetime(2024, 1, 2))
    ]
    assert to_sorted_tuples(store["transactions"], "transaction_id", "customer_id") == [
        (1, 1),
        (2, 1),
    ]
    assert to_sorted_tuples(store["rejected_products"], "product_id", "reason") == [
        (11, "missing_category")
    ]
    assert to_sorted_tuples(
        store["rejected_transactions"], "transaction_id", "raw_date", "reason"
    ) == [
        (3, "20240101", "unknown_product"),
        (4, "20240230", "invalid_date"),
        (5, "20240101", "unknown_customer"),
    ]


def test_missing_path_or_null_id_leaves_warehouse_unchanged(
    spark, delivered_folder, tmp_path
):
    root = load_newest_folder(spark, delivered_folder).root
    with pytest.raises(FileNotFoundError):
        load_newest_folder(spark, f"{tmp_path}/elsewhere", root)
    (tmp_path / "runs/run_time=20240102/id=2_cust2.csv").write_text(
        "unique_id,branch\n,North\n"
    )
    with pytest.raises(Exception, match="has no unique_id"):
        load_newest_folder(spark, delivered_folder, root)
    assert TableStore(spark, root).version == 1


def test_verification_fails_for_missing_table(spark):
    with pytest.raises(LookupError, match="cust1"):
        verify_tables(TableStore(spark))


def test_refresh_retries_twice_and_is_idempotent(
    spark, delivered_folder, tmp_path, monkeypatch
):
    side_effects = [
        _raise_connection_error,
        _raise_connection_error,
        refresh.build_star,
        refresh.build_star,
    ]
    monkeypatch.setattr(refresh, "build_star", lambda *args: side_effects.pop(0)(*args))
    versions = []
    for _ in range(2):
        report_df = refresh.refresh_warehouse(
            spark, delivered_folder, str(tmp_path), retry_delay_seconds=0
        )
        versions.append(TableStore(spark, f"{tmp_path}/marts"))
    assert to_sorted_tuples(
        report_df.filter("status = 'fail'"), "model", "row_count", "failing_rows"
    ) == [("dim_cust1_ext", 2, 1)]
    for model in MODEL_TESTS:
        assert_same_table(versions[0][model], versions[1][model])


def test_refresh_skips_build_when_load_exhausts_retries(
    spark, delivered_folder, tmp_path, monkeypatch
):
    attempts = []
    monkeypatch.setattr(
        refresh,
        "load_newest_folder",
        lambda *_: attempts.append(1) or _raise_connection_error(),
    )
    with pytest.raises(ConnectionError):
        refresh.refresh_warehouse(
            spark, delivered_folder, str(tmp_path), retry_delay_seconds=0
        )
    assert (len(attempts), TableStore(spark, f"{tmp_path}/marts").version) == (3, 0)


def test_concurrent_refresh_is_rejected(spark, delivered_folder, tmp_path):
    with exclusive_lease(Location(spark, str(tmp_path)), 60), pytest.raises(
        BlockingIOError
    ):
        refresh.refresh_warehouse(spark, delivered_folder, str(tmp_path))


def test_star_schema_rebuild_overwrites_tables(spark, odd_dir, tmp_path):
    for _ in range(2):
        star_schema_build(spark, odd_dir, str(tmp_path))
    marts = TableStore(spark, str(tmp_path))
    reference_queries = {
        "dim_cust1_ext": sql.DIM_CUST1_EXT,
        "dim_products": sql.DIM_PRODUCTS,
        "dim_date": sql.DIM_DATE,
        "fct_order": sql.STAR_SCHEMA_BUILD,
    }
    for model, query in reference_queries.items():
        assert_same_table(marts[model], run_sql(query, odd_dir))
    assert {row.model for row in marts["test_report"].collect()} == set(MODEL_TESTS)


def test_date_dimension_excludes_today(spark):
    assert to_sorted_tuples(
        build_date_dimension(spark, F.lit("2023-01-05")), "day"
    ) == [(1,), (2,), (3,), (4,)]
    assert build_date_dimension(spark, F.lit("2023-01-01")).isEmpty()


def test_incremental_append_is_idempotent_and_full_refresh_overwrites(spark, odd_dir):
    runs = read_runs(spark, odd_dir)
    store = TableStore(spark)
    for _ in range(2):
        append_to_order_fact(store, runs["transactions"], get_customer_segments(runs))
    assert_same_table(store["fct_order"], run_sql(sql.FCT_ORDER_INCREMENTAL, odd_dir))
    first_run_df = store["fct_order"].filter("run_id = '90'")
    append_to_order_fact(
        store,
        runs["transactions"].filter("run_id = '90'"),
        get_customer_segments(runs),
        full_refresh=True,
    )
    assert_same_table(store["fct_order"], first_run_df)


def test_validation_splits_distinct_rows_into_valid_and_rejected(
    spark, odd_dir, tmp_path
):
    validate_run_rows(spark, odd_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    for table, df in read_runs(spark, odd_dir).items():
        assert_same_table(
            store[table].union(store[f"rejected_{table}"].drop("errors")), df.distinct()
        )


def test_counts_violations_per_constraint(spark):
    warehouse = {
        "cust1": create_local_df(spark, [(1,), (1,)], "unique_id int"),
        "cust2": create_local_df(spark, [(5,)], "unique_id int"),
        "customers_lookup": create_local_df(
            spark,
            [(1, 1, 5), (2, None, None), (3, None, 6)],
            "customer_id int, cust1_id int, cust2_id int",
        ),
        "products": create_local_df(
            spark,
            [(1, None, 1.0)],
            "product_id int, category string, unit_price double",
        ),
        "transactions": create_local_df(
            spark,
            [(1, 1, None), (2, 9, 1), (3, 9, 1)],
            "transaction_id int, customer_id int, product_id int",
        ),
    }
    assert to_sorted_tuples(
        count_constraint_violations(warehouse).filter("NOT passed").drop("passed")
    ) == [
        ("cust1", "unique:unique_id", 2),
        ("customers_lookup", "exactly_one:cust1_id,cust2_id", 2),
        ("customers_lookup", "references:cust2_id", 1),
        ("products", "not_null:category", 1),
        ("transactions", "references:customer_id", 2),
    ]


def test_detects_orphan_and_duplicate_keys_in_unvalidated_runs(spark, tmp_path):
    first_run, second_run = (
        {"run_id": "a", "run_at": dt.datetime(2024, 1, day)} for day in (1, 2)
    )
    sale = {"cust_type": "Cust1", "unique_id": 1}
    product = {"product_id": 5, "category": "Toys", "unit_price": 1.0}
    tables = {
        "run_cust1": [{"unique_id": 1} | run for run in (first_run, second_run)],
        "run_products": [
            product | first_run | {"category": None},
            product | second_run,
            product | second_run,
        ],
        "run_transactions": [
            sale | first_run | {"transaction_id": 1},
            sale | second_run | {"transaction_id": 1},
            sale | second_run | {"transaction_id": 2, "cust_type": "Cust2"},
        ],
    }
    assert to_sorted_tuples(
        dq_warehouse_constraints(spark, write_tables(tmp_path, tables)).filter(
            "NOT passed"
        )
    ) == [
        ("products", "not_null:category", 1, False),
        ("products", "unique:product_id", 2, False),
        ("transactions", "references:customer_id", 1, False),
        ("transactions", "unique:transaction_id", 2, False),
    ]


def test_repeated_upsert_leaves_products_and_quarantine_unchanged(
    spark, odd_dir, tmp_path
):
    stores = []
    for _ in range(2):
        loading.upsert_products(spark, odd_dir, str(tmp_path))
        stores.append(TableStore(spark, str(tmp_path)))
    assert not stores[0]["rejected_products"].isEmpty()
    for table in ("products", "rejected_products"):
        assert_same_table(stores[1][table], stores[0][table])


def test_loads_late_arriving_rows_for_already_loaded_run(spark, odd_dir):
    runs = read_runs(spark, odd_dir)
    incremental_store = TableStore(spark)
    full_load_store = TableStore(spark)
    load_new_runs(
        incremental_store,
        runs | {"transactions": runs["transactions"].filter("transaction_id % 3 = 0")},
    )
    assert load_new_runs(incremental_store, runs) == load_new_runs(
        full_load_store, runs
    )
    for table in ("transactions", "rejected_transactions"):
        assert_same_table(incremental_store[table], full_load_store[table])


def test_type_mismatch_quarantines_row_without_failing_load(
    spark, delivered_folder, tmp_path
):
    (tmp_path / "runs/run_time=20240102/id=2_cust2.csv").write_text(
        "unique_id,segment_id\n1,three\n2,3\n"
    )
    store = load_newest_folder(spark, delivered_folder)
    assert to_sorted_tuples(store["cust2"], "unique_id") == [(2,)]
    assert to_sorted_tuples(store["mistyped_rows"]) == [
        ("cust2", {"segment_id": "three"}, '{"unique_id":1}')
    ]
