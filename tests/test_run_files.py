"""Tests for run folders, metrics files and checkpoints."""

import datetime as dt
import gzip
import json
from urllib.parse import unquote

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.odd_tables import RUNS, write_tables
from tests.support import (
    assert_same_table,
    run_sql,
    count_shuffled_rows,
    to_sorted_tuples,
)
from tillhouse.execution import create_local_df
from tillhouse.operators.versions import earliest
from tillhouse.plans.runs import sql
from tillhouse.plans.runs.checkpoints import (
    checkpoint_history_export,
    checkpoint_save,
    export_checkpoint,
    explode_histories,
    build_record_lines,
    restore_checkpoint,
    save_checkpoint,
)
from tillhouse.plans.runs.export import (
    describe_folders,
    export_runs,
    get_run_folders,
    run_file_inventory,
)
from tillhouse.plans.runs.metrics import (
    daily_metrics,
    metrics_feed_read,
    read_metrics_feed,
    stockout_metrics_feed,
)
from tillhouse.plans.runs.views import (
    CUSTOMER_KEY,
    split_backfill_and_latest,
    get_orders,
)
from tillhouse.sources.checkpoints import Checkpoint, CheckpointFolders
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import RUN_KEYS, read_runs, run_schema


def test_incremental_export_is_idempotent_and_keeps_earliest_version_per_day(
    spark, odd_dir, tmp_path
):
    runs = read_runs(spark, odd_dir)
    folders = get_run_folders(spark, str(tmp_path), "test")
    for batch in [*split_backfill_and_latest(runs), runs]:
        export_runs(batch, folders)
    for table, key in RUN_KEYS.items():
        expected = earliest(
            runs[table].withColumn("run_day", F.to_date("run_at")), ["run_day", key]
        )
        assert_same_table(
            folders.read(table, run_schema(table), folders.days()), expected
        )
    assert [path.name for path in tmp_path.iterdir()] == ["test"]
    file_names = [
        unquote(path.name)
        for path in sorted(tmp_path.glob("test/run_time=*/*_products.csv"))
    ]
    assert file_names == [
        f"id={RUNS[last_run_of_day][0]}_products.csv" for last_run_of_day in (0, 2, 4)
    ]


def test_unknown_mode_raises(spark):
    with pytest.raises(ValueError, match="mode"):
        get_run_folders(spark, mode="staging")


def test_inventory_counts_every_stored_record(spark, data_dir):
    expected = run_sql(sql.FOLDER_ROW_COUNTS, data_dir)
    assert_same_table(
        run_file_inventory(spark, data_dir).select(*expected.column_names), expected
    )


def _write_run_file(root, day, name, text):
    folder = root / f"run_time={day}"
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text)


def test_inventory_reports_file_sizes(spark, tmp_path):
    _write_run_file(tmp_path, "20240101", "id=1_cust1.csv", "unique_id\n1\n2\n")
    _write_run_file(
        tmp_path,
        "20240102",
        "id=2_products.csv",
        'product_id,category\n1,"two\nlines"\n',
    )
    assert to_sorted_tuples(describe_folders(spark, str(tmp_path))) == [
        ("20240101", "cust1", 2, 2, 14, "14 B"),
        ("20240102", "products", 1, 1, 34, "34 B"),
    ]


def test_metrics_feed_defaults_missing_values_and_skips_processed_steps(
    spark, tmp_path
):
    _write_run_file(
        tmp_path,
        "20240101",
        "id=1_metrics.csv",
        "Current Date,Total_Daily_Purchase\n20230101,1\n",
    )
    _write_run_file(
        tmp_path,
        "20240102",
        "id=2_metrics.csv",
        "Current Date,Total_Daily_Purchase\n20230203.0,\n20230201,5\n20230202,-9.996\n",
    )
    last_date = dt.date(2023, 2, 3)
    assert to_sorted_tuples(read_metrics_feed(spark, str(tmp_path), since=1)) == [
        (2, dt.date(2023, 2, 2), 0.0, 0.0, -10, 3, last_date),
        (3, last_date, 0.0, 0.0, 0, 3, last_date),
    ]


def test_average_purchase_can_be_computed_per_customer_type(spark, odd_dir):
    runs = read_runs(spark, odd_dir)
    rescaled = "avg_purchases_cust1 * (total_cust1 + total_cust2 + total_products) / total_cust1 AS avg_purchases_cust1"
    assert_same_table(
        daily_metrics(runs, "type").select("day", "avg_purchases_cust1"),
        daily_metrics(runs).selectExpr("day", rescaled),
    )


@pytest.mark.parametrize("purchases_per_line", [1000, 4])
def test_checkpoint_round_trips_all_purchases_even_if_histories_span_lines(
    spark, odd_dir, tmp_path, purchases_per_line
):
    runs = read_runs(spark, odd_dir)
    folders = CheckpointFolders(spark, str(tmp_path))
    checkpoint = save_checkpoint(runs, folders, purchases_per_line)
    assert save_checkpoint(runs, folders) == folders.newest() == checkpoint

    restored = restore_checkpoint(spark, str(tmp_path))
    assert restored["invalid_lines"].isEmpty()
    assert to_sorted_tuples(restored["cust1"], "unique_id") == to_sorted_tuples(
        runs["cust1"].select("unique_id").distinct()
    )
    histories = restored["purchase_histories"].filter("cust_type = 'Cust1'")
    assert histories.filter("history_part > 0").isEmpty() == (
        purchases_per_line == 1000
    )
    by_category = histories.selectExpr(
        "unique_id", "explode(purchase_history) AS (category, entries)"
    )
    saved = by_category.selectExpr("unique_id", "category", "inline(entries)")
    orders = get_orders(runs).filter("category IS NOT NULL")
    assert_same_table(
        saved, orders.filter("cust_type = 'Cust1'").select(*saved.columns)
    )

    exported = export_checkpoint(checkpoint, folders.read(checkpoint)).groupBy(
        *CUSTOMER_KEY, "category"
    )
    entry_numbers = exported.agg(
        F.sort_array(F.collect_list("entry_no")).alias("numbers")
    )
    expected = orders.groupBy(*CUSTOMER_KEY, "category").agg(
        F.expr("sequence(1, int(count(*))) AS numbers")
    )
    assert_same_table(entry_numbers, expected)

    assert histories.filter(
        F.size(F.flatten(F.map_values("purchase_history"))) > purchases_per_line
    ).isEmpty()
    entries = explode_histories(restored["purchase_histories"])
    entry_no = F.row_number().over(
        Window.partitionBy(*CUSTOMER_KEY, "category").orderBy("transaction_id")
    )
    assert_same_table(
        entries, orders.withColumn("entry_no", entry_no).select(*entries.columns)
    )


def test_build_record_lines_shuffles_short_histories_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    customers = spark.range(200).selectExpr(
        "'Cust' || (id % 2 + 1) AS cust_type", "id AS unique_id"
    )
    purchases = spark.range(6_000).selectExpr(
        *(
            "id",
            "'Cust' || (id % 2 + 1) AS cust_type",
            "id % 200 AS unique_id",
            "string(id % 7) AS category",
        ),
        *(
            "id AS product_id",
            "1D AS unit_price",
            "1 AS quantity",
            "'20240101' AS date_purchased",
        ),
    )
    checkpoint = Checkpoint("20250101", "a", dt.date(2024, 2, 1))
    lines = build_record_lines(
        customers, purchases, "id", spark.range(0).toDF("unique_id"), checkpoint
    )
    assert count_shuffled_rows(lines) <= 6_000 + 200


def test_save_keeps_earliest_version_of_duplicate_and_incomplete_purchases(
    spark, tmp_path
):
    first_run, later_run = (
        {"run_id": str(day), "run_at": dt.datetime(2024, 1, day), "unique_id": 1}
        for day in (1, 2)
    )
    sale = {
        "transaction_id": 1,
        "cust_type": "Cust1",
        "category": "kites",
        "unit_price": 2.5,
        "quantity": 2,
    }
    sales = [first_run | sale, first_run | sale, later_run | sale | {"quantity": 9}]
    for txn_id, null_column in enumerate(
        ["unit_price", "category", "cust_type", "unique_id"], start=2
    ):
        sales += [
            first_run | sale | {"transaction_id": txn_id, null_column: None},
            later_run | sale | {"transaction_id": txn_id},
        ]
    data_dir = write_tables(
        tmp_path,
        {
            "run_cust1": [first_run, first_run],
            "run_cust2": [first_run],
            "run_transactions": sales,
        },
    )
    folders = CheckpointFolders(spark, f"{tmp_path}/saved")
    lines = folders.read(save_checkpoint(read_runs(spark, data_dir), folders))
    common_fields = '"unique_id":1,"history_part":0,"n_parts":1,"write_id":"20240102/2"'
    assert to_sorted_tuples(lines, "line_text") == [
        (
            '{"type":"Cust1",'
            + common_fields
            + ',"purchase_history":{"kites":[[null,2.5,2,null],[null,null,2,null]]}}',
        ),
        ('{"type":"Cust2",' + common_fields + "}",),
    ]


def _write_checkpoint(root, run_ts, metadata, lines):
    folder = root / f"run_ts={run_ts}"
    folder.mkdir()
    if metadata:
        (folder / "metadata.json").write_text(json.dumps(metadata) + "\n")
    if lines:
        (folder / "agent_5.jsonl.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )


def test_restore_keeps_last_valid_line_and_quarantines_invalid_lines(spark, tmp_path):
    # The truncated line is synthetic.
    lines = [
        '{"type":"Product","unique_id":1,"stock":3}',
        '{"type":"Product","unique_id":1,"stock":4,"pending_restock_orders":[["2024-03-07T00:00:00",50]]}',
        '{"type":"Product","unique_id":1,"stock":5',
        '{"type":"Courier","unique_id":2}',
        '{"type":"Cust2","unique_id":"2"}',
    ]
    _write_checkpoint(
        tmp_path, "20250101", {"run_id": 5, "finished_sim_date": "20240301"}, lines
    )
    store = restore_checkpoint(spark, str(tmp_path))
    assert store.notes == {"run_id": "5", "resume_date": "2024-03-01"}
    assert to_sorted_tuples(
        store["product"], "stock", "pending_restock_orders", "total_sales"
    ) == [(4, [(dt.datetime(2024, 3, 7), 50)], {})]
    assert to_sorted_tuples(store["invalid_lines"]) == [
        ("no_integer_id", lines[4]),
        ("not_json", lines[2]),
        ("unknown_type", lines[3]),
    ]


def _make_checkpoint_part(
    write_id: str | None, part: int, n_parts: int, segment_id: int, dates: list[str]
) -> str:
    history = {"kites": [[7, 2.5, 1, date] for date in dates]}
    part_metadata = (
        {"write_id": write_id, "history_part": part, "n_parts": n_parts}
        if write_id
        else {}
    )
    return json.dumps(
        {
            "type": "Cust1",
            "unique_id": 1,
            "segment_id": segment_id,
            "purchase_history": history,
        }
        | part_metadata
    )


@pytest.mark.parametrize("last_write", ["new", None])
def test_record_rewritten_in_fewer_parts_restores_only_latest_write(
    spark, tmp_path, last_write
):
    dates = ["20240105", "2024-01-05", "20240105.0"]
    lines = [
        _make_checkpoint_part("old", 0, 2, 9, dates),
        _make_checkpoint_part("old", 1, 2, 9, dates),
        _make_checkpoint_part(last_write, 0, 1, 2, dates),
    ]
    _write_checkpoint(
        tmp_path, "20250101", {"run_id": 5, "finished_sim_date": "20240301"}, lines
    )
    assert to_sorted_tuples(
        restore_checkpoint(spark, str(tmp_path))["cust1"], "segment_id"
    ) == [(2,)]
    folders = CheckpointFolders(spark, str(tmp_path))
    exported = export_checkpoint(folders.newest(), folders.read(folders.newest()))
    assert to_sorted_tuples(exported, "entry_no", "date_purchased") == [
        (1, dt.date(2024, 1, 5)),
        (2, None),
        (3, None),
    ]


def test_restore_raises_on_missing_part(spark, tmp_path):
    lines = [
        _make_checkpoint_part("old", 1, 3, 9, []),
        _make_checkpoint_part("new", 0, 3, 2, []),
        _make_checkpoint_part("new", 2, 3, 2, []),
    ]
    _write_checkpoint(
        tmp_path, "20250101", {"run_id": 5, "finished_sim_date": "20240301"}, lines
    )
    with pytest.raises(ValueError, match="only 2 of its 3 lines"):
        restore_checkpoint(spark, str(tmp_path))


def test_checkpoint_round_trips_very_long_category(spark, tmp_path):
    run = {"run_id": "a", "run_at": dt.datetime(2024, 1, 1), "unique_id": 1}
    sale = {
        "transaction_id": 1,
        "cust_type": "Cust1",
        "category": "é" * 60_000,
        "unit_price": 2.5,
        "quantity": 2,
    }
    data_dir = write_tables(
        tmp_path, {"run_cust1": [run], "run_transactions": [run | sale]}
    )
    assert to_sorted_tuples(checkpoint_save(spark, data_dir, f"{tmp_path}/saved")) == [
        ("Cust1", 1, None, None, 1, 1, 5.0)
    ]
    history = (
        restore_checkpoint(spark, f"{tmp_path}/saved")["purchase_histories"]
        .first()
        .purchase_history
    )
    assert history == {sale["category"]: [(None, 2.5, 2, None)]}


def test_checkpoint_write_raises_on_unparseable_line(spark, tmp_path):
    checkpoint = Checkpoint("20250101", "a", dt.date(2024, 2, 1))
    with pytest.raises(ValueError, match="would not read back"):
        CheckpointFolders(spark, str(tmp_path)).write(
            checkpoint, spark.sql("SELECT '{'"), checkpoint.resume_date
        )
    assert not list(tmp_path.glob("*/*"))


def test_metrics_feed_is_empty_when_latest_day_has_only_duplicates(spark, tmp_path):
    sale = {"transaction_id": 1, "date_purchased": "20240101", "run_id": "a"}
    sales = [sale | {"run_at": dt.datetime(2024, 2, day)} for day in (1, 2)]
    assert metrics_feed_read(
        spark, write_tables(tmp_path, {"run_transactions": sales})
    ).isEmpty()


def test_stockout_file_is_header_only_without_dated_transactions(
    spark, empty_dir, tmp_path
):
    assert stockout_metrics_feed(spark, empty_dir, str(tmp_path)).isEmpty()
    (csv_path,) = tmp_path.glob("prod/*/*/*.csv")
    (header,) = csv_path.read_text().splitlines()
    assert header.endswith(",stockout_count")


@pytest.mark.parametrize(
    ("metadata", "lines"),
    [(None, ["{}"]), ({"run_id": 5, "finished_sim_date": "20240301"}, None)],
)
def test_restore_raises_when_latest_checkpoint_is_incomplete(
    spark, tmp_path, metadata, lines
):
    _write_checkpoint(
        tmp_path, "20250101", {"run_id": 5, "finished_sim_date": "20240301"}, ["{}"]
    )
    _write_checkpoint(tmp_path, "20250102", metadata, lines)
    with pytest.raises(FileNotFoundError):
        restore_checkpoint(spark, str(tmp_path))


def test_history_export_raises_on_empty_archive(spark, empty_dir):
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        checkpoint_history_export(spark, empty_dir)


def test_history_export_writes_run_files_and_next_transaction_id(
    spark, sample_dir, tmp_path
):
    exported = checkpoint_history_export(spark, sample_dir, str(tmp_path))
    run_id, max_id = exported.selectExpr("max(run_id)", "max(transaction_id)").first()
    assert {path.name for path in tmp_path.glob("prod/run_time=*/*")} == {
        f"id={run_id}_{table}.csv" for table in RUN_KEYS
    }
    folders = get_run_folders(spark, str(tmp_path))
    stored = folders.read("transactions", run_schema("transactions"), folders.days())
    common_columns = [
        "transaction_id",
        *CUSTOMER_KEY,
        "category",
        "product_id",
        "unit_price",
        "quantity",
    ]
    assert_same_table(stored.select(*common_columns), exported.select(*common_columns))
    assert (
        TableStore(spark, f"{tmp_path}/counters").notes["next_transaction_id"]
        == max_id + 1
    )


def test_export_assigns_new_ids_per_checkpoint_and_reuses_them_on_rerun(
    spark, tmp_path
):
    line = '{"type":"Cust1","unique_id":1,"purchase_history":{"kites":[[7,2.5,1,"20240105"],[7,2.5,1,"20240105"]]}}'
    lines = create_local_df(spark, [(1, line)], "line_id bigint, line_text string")
    for run_id, first_id in [("a", 100_000), ("b", 100_002), ("a", 100_000)]:
        exported = export_checkpoint(
            Checkpoint("20250101", run_id, dt.date(2024, 2, 1)), lines, str(tmp_path)
        )
        assert to_sorted_tuples(exported, "transaction_id") == [
            (first_id,),
            (first_id + 1,),
        ]
    assert (
        get_run_folders(spark, str(tmp_path))
        .read("transactions", run_schema("transactions"), ["20250101"])
        .count()
        == 4
    )
