"""Streaming queries match the batch result regardless of micro-batch boundaries, restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_table, run_sql
from tillhouse.execution import create_local_df
from tillhouse.plans.inventory.ledger import build_reorder_rules
from tillhouse.plans.runs.views import get_customer_segments
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_runs
from tillhouse.streaming import daily_metrics, feed, order_fact, sql, stock
from tillhouse.streaming.inbox import read_inbox


def _write_stream_files(data_dir, inbox, sort_order="ascending", chunk_ids=range(4)):
    """Split the transactions into four chunks, ignoring run boundaries, and write the selected ones in mtime order."""
    inbox.mkdir(exist_ok=True)
    transactions = pq.read_table(f"{data_dir}/run_transactions.parquet").sort_by(
        [("run_at", sort_order)]
    )
    chunk_size = transactions.num_rows // 4 + 1
    for chunk_id in chunk_ids:
        path = inbox / f"{chunk_id}.parquet"
        pq.write_table(transactions.slice(chunk_id * chunk_size, chunk_size), path)
        os.utime(path, (1_700_000_000 + chunk_id, 1_700_000_000 + chunk_id))
    return str(inbox)


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Run a query with one file per micro-batch, failing after the second publish so Spark replays that batch."""
    original_publish = TableStore.publish

    def publish_then_fail(store, **metadata):
        original_publish(store, **metadata)
        if store.version == 2:
            raise ConnectionError("The cluster went away.")

    def run(start_query):
        monkeypatch.setattr(TableStore, "publish", publish_then_fail)
        stream_df = read_inbox(
            spark, _write_stream_files(odd_dir, tmp_path / "inbox"), files_per_batch=1
        )
        output_dir = f"{tmp_path}/out"
        with pytest.raises(StreamingQueryException, match="went away"):
            start_query(stream_df, output_dir).awaitTermination()
        start_query(stream_df, output_dir).awaitTermination()
        return TableStore(spark, output_dir)

    return run


def test_daily_metrics_do_not_double_count_on_replay(odd_dir, run_with_a_crash):
    store = run_with_a_crash(daily_metrics.start_daily_metrics)
    assert_same_table(
        store["daily_metrics"], run_sql(sql.STREAM_DAILY_METRICS, odd_dir)
    )


def test_order_fact_inserts_each_key_exactly_once(spark, odd_dir, run_with_a_crash):
    segments = get_customer_segments(read_runs(spark, odd_dir))
    store = run_with_a_crash(
        lambda stream_df, output_dir: order_fact.start_order_fact(
            stream_df, segments, output_dir
        )
    )
    assert_same_table(
        store["fct_order"].drop("run_id"), run_sql(sql.STREAM_INCREMENTAL_FACT, odd_dir)
    )


def test_stock_is_corrected_by_late_arriving_rows(spark, odd_dir, run_with_a_crash):
    rules = build_reorder_rules(read_runs(spark, odd_dir)["products"])
    store = run_with_a_crash(
        lambda stream_df, output_dir: stock.start_stock_tracking(
            stream_df, rules, output_dir
        )
    )
    assert_same_table(
        stock.get_current_stock(store), run_sql(sql.STREAM_STOCK_LEDGER, odd_dir)
    )


def test_feed_emits_out_of_order_purchases_exactly_once_across_restart(
    spark, odd_dir, tmp_path
):
    for chunk_ids in ([0, 1], [2, 3]):
        stream_df = read_inbox(
            spark,
            _write_stream_files(odd_dir, tmp_path / "inbox", "descending", chunk_ids),
            files_per_batch=1,
        )
        feed.start_feed(
            stream_df, f"{tmp_path}/out", feed.START_DATE, feed.CURSOR
        ).awaitTermination()
    assert_same_table(
        feed.read_feed(spark, f"{tmp_path}/out"),
        run_sql(sql.STREAM_SINCE_CURSOR, odd_dir),
    )


def test_stock_is_recomputed_only_from_earliest_day_in_batch(spark, tmp_path):
    def make_sales_df(days):
        rows = [(day, 1, 7, 1.0, f"202405{day:02d}", None) for day in days]
        base_schema = "transaction_id bigint, product_id bigint, quantity int, unit_price double, date_purchased string"
        return create_local_df(spark, rows, f"{base_schema}, run_at timestamp_ntz")

    rule_schema = "product_id bigint, start_stock int, reorder_below double, order_size bigint, lead_days int"
    rules = create_local_df(spark, [(1, 20, 10.0, 50, 4)], rule_schema)
    incremental_store = TableStore(spark)
    full_load_store = TableStore(spark)
    batches = [range(1, 11), range(11, 18), range(19, 24), [18], []]
    for days in batches:
        stock.update_stock(incremental_store, make_sales_df(days), rules)
        if days == batches[1]:
            older_files = set(incremental_store["sales_days"].inputFiles())
    stock.update_stock(full_load_store, make_sales_df(range(1, 24)), rules)
    assert_same_table(
        stock.get_current_stock(incremental_store),
        stock.get_current_stock(full_load_store),
    )

    late_df = spark.sql(
        "SELECT 1L AS product_id, bigint(unix_date(DATE '2024-05-21')) AS day_no, 1L AS demand"
    )
    affected_df = stock.get_affected_days(incremental_store, late_df)
    assert affected_df.filter("demand IS NOT NULL").count() == 3
    assert not older_files & set(affected_df.inputFiles())
