"""Tests for CSV I/O, table publishing and the shared directory."""

import datetime as dt
import gzip
import os
from types import SimpleNamespace

import pytest

from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import to_sorted_tuples
from tillhouse.execution import (
    run_concurrently,
    create_local_df,
    new_output_path,
    get_shared_dir,
)
from tillhouse.sources import csv_files
from tillhouse.sources import store as store_module
from tillhouse.sources.csv_files import discover_columns, read_csv, write_csv
from tillhouse.sources.files import Location, exclusive_lease
from tillhouse.sources.store import TableStore, publish_tables
from tillhouse.sources.tables import BIGINT, DOUBLE, TEXT, TIMESTAMP, columns


@pytest.mark.parametrize("delimiter", [",", ";"])
def test_csv_round_trip_is_lossless(spark, tmp_path, delimiter):
    schema = columns(first=TEXT, id=BIGINT, amount=DOUBLE, at=TIMESTAMP, last=TEXT)
    texts = [*EDGE_CASE_TEXTS, '"', "\r", "a\r", "#x", "\\", "\t", "\0"]
    timestamp = dt.datetime(2024, 3, 10, 2, 30, 0, 123_456)
    df = create_local_df(
        spark,
        [
            (text, n, n / 7 if n else None, timestamp, text)
            for n, text in enumerate(texts)
        ],
        schema,
    )
    write_csv(df, f"{tmp_path}/rows.csv", delimiter)
    assert to_sorted_tuples(
        read_csv(spark, f"{tmp_path}/rows.csv", schema, delimiter)
    ) == to_sorted_tuples(df)


def test_csv_columns_are_matched_by_name_across_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b",EOQ,Product_ID,colour\r\n0,1.5,7,red\r\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"product_id,category\n8,toys\n"))
    (tmp_path / "c.csv").write_text(
        "Category,product_id\nkites,9\n", encoding="utf-8-sig"
    )
    schema = columns(product_id=BIGINT, category=TEXT, eoq=DOUBLE)
    df = read_csv(spark, [str(path) for path in tmp_path.iterdir()], schema)
    assert df.columns == schema.names
    assert to_sorted_tuples(df) == [
        (7, None, 1.5),
        (8, "toys", None),
        (9, "kites", None),
    ]


def test_csv_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\nseven\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "a.csv"), columns(id=BIGINT)).collect()


def test_csv_type_mismatches_can_be_captured_in_a_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,price\nseven,1.5\n8,\n")
    df = read_csv(
        spark, str(tmp_path / "a.csv"), columns(id=BIGINT, price=DOUBLE), mistyped="odd"
    )
    assert to_sorted_tuples(df) == [(None, 1.5, {"id": "seven"}), (8, None, {})]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("last_text", ["plain", "two\nlines"])
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, monkeypatch, configure, line_end, last_text
):
    monkeypatch.setattr(csv_files, "SPLITTABLE_BYTES", 1000)
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [
        "id,text",
        *(f'{i},"a,""b"""' for i in range(500)),
        "500,",
        '501,""',
        f'502,"{last_text}"',
    ]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, str(tmp_path / "a.csv"), columns(id=BIGINT, text=TEXT))
    assert (df.rdd.getNumPartitions() > 1) == (last_text == "plain")
    assert to_sorted_tuples(df) == list(
        enumerate(['a,"b"'] * 500 + [None, "", last_text])
    )


def test_csv_write_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "kept").write_text("precious")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "kept").read_text() == "precious"


def test_columns_are_discovered_by_substring_match():
    hints = {"price": ["price", "unit"], "amount": ["quantity"]}
    assert discover_columns(["SalesId", "UnitCost", "Price", "Quantity"], hints) == {
        "price": "UnitCost",
        "amount": "Quantity",
    }
    assert discover_columns(["SalesId", "Price"], hints) is None


def test_writes_are_invisible_until_published_atomically(spark, tmp_path):
    root = str(tmp_path)
    store = publish_tables(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    old_reader = TableStore(spark, root)
    store.replace("a", spark.range(5, 6))
    store.append("b", spark.range(7, 8))
    assert (
        to_sorted_tuples(TableStore(spark, root)["a"])
        == to_sorted_tuples(TableStore(spark, root)["b"])
        == [(0,)]
    )

    store.publish(loaded="yes")
    reader = TableStore(spark, root)
    assert (
        to_sorted_tuples(reader["a"]),
        to_sorted_tuples(reader["b"]),
        reader.notes,
    ) == ([(5,)], [(0,), (7,)], {"loaded": "yes"})
    assert to_sorted_tuples(old_reader["a"]) == [(0,)]
    assert len(reader.unused_folders()) == 1


@pytest.mark.parametrize(("broadcast_ids", "matches"), [(100, [5, 7]), (0, [5, 6, 7])])
def test_lookup_of_redelivered_ids_prunes_unrelated_parts(
    spark, monkeypatch, broadcast_ids, matches
):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_IDS", broadcast_ids)
    store = TableStore(spark)
    for start in range(0, 6000, 1000):
        store.append("history", spark.range(start, start + 1000, 1, 1), by="id")
        store.publish()
        batch_df = spark.range(start + 1000, start + 2000).union(spark.range(5, 8, 2))
        matched_df = TableStore(spark, store.root).matching("history", "id", batch_df)
        assert (len(matched_df.inputFiles()), to_sorted_tuples(matched_df)) == (
            1,
            list(zip(matches)),
        )
    assert store.matching("history", "id", batch_df.limit(0)).isEmpty()


def test_appended_parts_are_compacted_without_data_loss(spark, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 2)
    store = TableStore(spark)
    for i in range(5):
        store.append("history", spark.range(i << 58, (i << 58) + 1, 1, 1), by="id")
    assert len(store["history"].inputFiles()) == 2
    assert to_sorted_tuples(store.matching("history", "id", store["history"])) == [
        (i << 58,) for i in range(5)
    ]


def test_publish_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.publish(by="first")
    with pytest.raises(FileExistsError):
        second_writer.publish(by="second")
    assert TableStore(spark, str(tmp_path)).notes == {"by": "first"}


def test_lease_is_exclusive_until_released_or_expired(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    with exclusive_lease(location, 60), pytest.raises(BlockingIOError), exclusive_lease(
        location, 60
    ):
        pass
    expired_lease = tmp_path / "_leases" / "lease-of-a-killed-job"
    expired_lease.touch()
    os.utime(expired_lease, (1, 1))
    with exclusive_lease(location, 60):
        assert expired_lease.exists()


def test_scratch_paths_are_under_configured_shared_dir(spark):
    assert new_output_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_dir(spark)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
