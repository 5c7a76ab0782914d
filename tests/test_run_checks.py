"""Duplicate key checks scale their task count with row count, so per-task memory stays bounded as tables grow."""

from tests.support import assert_same_table, run_sql, count_shuffled_rows
from tillhouse import execution
from tillhouse.plans.quality.run_checks import dq_duplicate_keys
from tillhouse.plans.quality.sql import DQ_DUPLICATE_KEYS
from tillhouse.sources.tables import read_runs


def test_duplicate_key_check_shuffles_once_into_bounded_partitions(
    spark, sample_dir, monkeypatch
):
    n_rows = sum(df.count() for df in read_runs(spark, sample_dir).values())
    monkeypatch.setattr(execution, "ROWS_PER_TASK", n_rows // 40)
    duplicates = dq_duplicate_keys(spark, sample_dir)
    assert count_shuffled_rows(duplicates) <= n_rows
    assert duplicates.rdd.getNumPartitions() >= 40
    assert_same_table(duplicates, run_sql(DQ_DUPLICATE_KEYS, sample_dir))
