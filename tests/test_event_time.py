"""Tests that watermarked streams publish each result exactly once, lose no rows and keep their state bounded."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import run_schema
from tillhouse.streaming.daily_close import DailyClose, stream_daily_close
from tillhouse.streaming.feed import start_bounded_feed
from tillhouse.streaming.inbox import await_completion, read_inbox
from tillhouse.streaming.stock_events import StockEventPipeline, stream_stock_events


def may_date(day):
    return dt.date(2024, 5, day)


def run_at(run_number):
    return dt.datetime(2024, 6, run_number)


def make_transaction(transaction_id, day, run_number=1, product_id=1, quantity=1):
    purchase = {
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": 2.0,
        "cust_type": "Cust1",
    }
    return purchase | {
        "transaction_id": transaction_id,
        "date_purchased": str(day),
        "run_at": run_at(run_number),
    }


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes one inbox file per list of rows and returns a stream of one file per micro-batch."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def add_files(*files):
        for file_index, rows in enumerate(files, start=len(os.listdir(inbox))):
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(run_schema("transactions"))),
                inbox / str(file_index),
            )
            os.utime(inbox / str(file_index), (1_700_000_000 + file_index,) * 2)
        return read_inbox(spark, str(inbox), files_per_batch=1)

    return add_files


def fail_before_publish(monkeypatch, start_query):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(TableStore, "publish", lambda *_, **__: 1 / 0)
        await_completion(start_query())


def get_state_row_counts(query):
    return [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]


def test_day_closes_once_and_late_rows_are_stored_separately(
    spark, deliver, tmp_path, monkeypatch
):
    daily_close = DailyClose(spark, f"{tmp_path}/out", grace_days=1)
    old_date = dt.date(1901, 1, 1)
    # The first run spans two micro-batches. Its earlier days are not late, even though its latest day arrived first.
    stream_df = deliver(
        [make_transaction(1, may_date(10))],
        [
            make_transaction(2, may_date(1)),
            make_transaction(3, old_date),
            make_transaction(4, may_date(9)),
            make_transaction(5, may_date(9), 2),
        ],
    )
    await_completion(daily_close.start_sorting(stream_df))
    assert get_state_row_counts(await_completion(daily_close.start_closing()))[-1] == 2
    assert to_sorted_tuples(daily_close.closed_days(), "day", "n_purchases") == [
        (old_date, 1),
        (may_date(1), 1),
    ]

    # The redelivered first purchase is dropped as a duplicate, but still advances the watermark.
    second_run = [
        make_transaction(6, may_date(1), 2),
        make_transaction(6, may_date(1), 2),
        make_transaction(1, may_date(11), 2),
    ]
    stream_df = deliver(
        [*second_run, make_transaction(7, may_date(9), 3), make_transaction(8, "", 3)]
    )
    fail_before_publish(monkeypatch, lambda: daily_close.start_sorting(stream_df))
    with pytest.raises(RuntimeError, match="stopped halfway"):
        daily_close.finish_run()
    await_completion(daily_close.start_sorting(stream_df))
    daily_close.finish_run()
    await_completion(
        daily_close.start_sorting(
            deliver(
                [
                    make_transaction(9, may_date(10), 4),
                    make_transaction(10, may_date(3), 4),
                ]
            )
        )
    )
    daily_close.finish_run()
    daily_close.finish_run()
    await_completion(daily_close.start_closing())
    assert to_sorted_tuples(daily_close.closed_days(), "day", "n_purchases") == [
        (old_date, 1),
        (may_date(1), 1),
        (may_date(9), 2),
    ]
    assert to_sorted_tuples(
        TableStore(spark, daily_close.output_dir)["late_purchases"], "transaction_id"
    ) == [(6,), (7,), (10,)]
    assert to_sorted_tuples(
        daily_close.reconciliation(), "day", "closed_at", "daily_sales", "late_sales"
    ) == [
        (old_date, run_at(1), 2.0, 0.0),
        (may_date(1), run_at(1), 2.0, 2.0),
        (may_date(3), run_at(1), 0.0, 2.0),
        (may_date(9), run_at(2), 4.0, 2.0),
        (may_date(10), None, 4.0, 0.0),
    ]
    with pytest.raises(ValueError, match="days of grace"):
        DailyClose(spark, daily_close.output_dir, grace_days=5)
    with pytest.raises(StreamingQueryException, match="after a later one"):
        await_completion(
            daily_close.start_sorting(deliver([make_transaction(11, may_date(10), 1)]))
        )


def test_daily_close_queries_can_run_concurrently(spark, deliver, tmp_path):
    daily_close = DailyClose(spark, f"{tmp_path}/out")
    queries = [
        daily_close.start_sorting(deliver(), "100 milliseconds"),
        daily_close.start_closing("100 milliseconds"),
    ]
    try:
        assert not daily_close.closed_days().count()
        deliver(
            [
                make_transaction(1, may_date(1)),
                make_transaction(2, may_date(9)),
                make_transaction(3, may_date(9), 2),
            ]
        )
        for query in queries:
            query.processAllAvailable()
        assert to_sorted_tuples(daily_close.closed_days(), "day", "n_purchases") == [
            (may_date(1), 1)
        ]
    finally:
        for query in queries:
            query.stop()


def test_restock_order_is_received_without_new_sales_and_across_restarts(
    spark, deliver, tmp_path, monkeypatch
):
    schema = "product_id bigint, start_stock int, reorder_below double, order_size bigint, lead_days int"
    slow_mover_id = 2**60 + 1
    rules_df = create_local_df(
        spark, [(slow_mover_id, 10, 5.0, 50, 3), (2, 100, 50.0, 100, 9)], schema
    )
    pipeline = StockEventPipeline(spark, f"{tmp_path}/out")

    def run_pipeline(stream_df):
        await_completion(pipeline.start_summing(stream_df, rules_df))
        await_completion(pipeline.start_logging())
        return to_sorted_tuples(pipeline.events())

    assert (
        run_pipeline(
            deliver(
                [make_transaction(1, may_date(1), product_id=slow_mover_id, quantity=6)]
            )
        )
        == []
    )
    stream_df = deliver(
        [
            make_transaction(2, may_date(1), product_id=slow_mover_id, quantity=6),
            make_transaction(3, may_date(2), product_id=2),
        ]
    )
    fail_before_publish(
        monkeypatch, lambda: pipeline.start_summing(stream_df, rules_df)
    )
    first_day_events = [
        (slow_mover_id, may_date(1), "ordered", 50, 0, may_date(4)),
        (slow_mover_id, may_date(1), "sold_out", 10, 0, None),
    ]
    assert run_pipeline(stream_df) == first_day_events

    stream_df = deliver(
        [
            make_transaction(4, may_date(4), product_id=2, quantity=60),
            make_transaction(5, may_date(1), product_id=2),
            make_transaction(6, may_date(30)),
        ]
    )
    await_completion(pipeline.start_summing(stream_df, rules_df))
    pipeline.finish_day()
    fourth_day_events = [
        (2, may_date(4), "ordered", 100, 39, may_date(13)),
        (slow_mover_id, may_date(4), "received", 50, 50, may_date(4)),
    ]
    assert run_pipeline(stream_df) == sorted(first_day_events + fourth_day_events)
    assert to_sorted_tuples(TableStore(spark, pipeline.output_dir)["late_demand"]) == [
        (2, may_date(1), 1)
    ]


def test_products_share_state_rows_but_track_stock_independently(
    spark, deliver, tmp_path
):
    product_ids = range(5000)
    rules_df = spark.range(len(product_ids)).selectExpr(
        "id AS product_id",
        "10 AS start_stock",
        "5D AS reorder_below",
        "50 + id AS order_size",
        "2 AS lead_days",
    )
    pipeline = StockEventPipeline(spark, f"{tmp_path}/out")
    # Products with odd IDs first sell after a restart, while the orders for even IDs are still pending.
    for day, sold_ids in [(1, product_ids[::2]), (2, product_ids[1::2]), (4, [0])]:
        await_completion(
            pipeline.start_summing(
                deliver(
                    [
                        make_transaction(n, may_date(day), product_id=n, quantity=12)
                        for n in sold_ids
                    ]
                ),
                rules_df,
            )
        )
        assert (
            max(get_state_row_counts(await_completion(pipeline.start_logging())))
            < len(product_ids) / 4
        )
    expected = [(n, may_date(1 + n % 2), "sold_out", 10, 0, None) for n in product_ids]
    expected += [
        (n, may_date(1 + n % 2), "ordered", 50 + n, 0, may_date(3 + n % 2))
        for n in product_ids
    ]
    expected += [
        (n, may_date(3), "received", 50 + n, 50 + n, may_date(3))
        for n in product_ids[::2]
    ]
    assert to_sorted_tuples(pipeline.events()) == sorted(expected)


def test_bounded_feed_evicts_state_without_duplicating_or_losing_rows(
    spark, deliver, tmp_path, monkeypatch
):
    def start_query():
        return start_bounded_feed(
            stream_df, f"{tmp_path}/out", may_date(1), 0, memory="1 millisecond"
        )

    # Each file has 20 purchases dated one day before those of the previous file, plus two duplicates:
    # one of its own rows and the first row of the first file.
    files = [
        [
            make_transaction(
                20 * file_index + row_index % 20, may_date(20 - file_index)
            )
            for row_index in range(21)
        ]
        for file_index in range(7)
    ]
    stream_df = deliver(*([*rows, files[0][0]] for rows in files))
    fail_before_publish(monkeypatch, start_query)
    assert max(get_state_row_counts(await_completion(start_query()))) <= 3 * 21
    feed_rows = to_sorted_tuples(
        TableStore(spark, f"{tmp_path}/out")["feed"], "transaction_id", "step"
    )
    assert feed_rows == [(i, 19 - i // 20) for i in range(140)]


@pytest.mark.parametrize("job", [stream_daily_close, stream_stock_events])
def test_empty_input_produces_no_output(spark, empty_dir, job):
    assert not job(spark, empty_dir).count()
