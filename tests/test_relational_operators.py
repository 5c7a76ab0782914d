"""Tests for upserts, joins, row numbering, calendars, trees and quality checks, including skew and large-input fallbacks."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.operators import matching
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.encoding import IndicatorEncoder
from tillhouse.operators.histograms import histogram
from tillhouse.operators.joins import Catalogue, lookup_join, salted_join
from tillhouse.operators.matching import similar_pairs
from tillhouse.operators.quality import check_table
from tillhouse.operators.ranking import add_row_numbers, top_n_per_group
from tillhouse.operators.reshaping import repeat_rows
from tillhouse.operators.trees import build_root_paths
from tillhouse.operators.versions import (
    earliest,
    highest_key,
    get_latest_records,
    get_new_records,
    upsert,
)

VERSIONS_SCHEMA = "id int, value string, run_at int"


def test_upsert_overwrites_whole_rows_regardless_of_batch_order(spark):
    batches = [[(1, "old", 1), (2, "stays", 1)], [(1, None, 2), (1, None, 2)]]
    for batch_order in ([0, 1], [1, 0, 1]):
        stored_df = None
        for batch_index in batch_order:
            stored_df = upsert(
                stored_df,
                create_local_df(spark, batches[batch_index], VERSIONS_SCHEMA),
                ["id"],
            )
        assert to_sorted_tuples(stored_df) == [(1, None, 1, 2), (2, "stays", 1, 1)]


def test_get_new_records_keeps_earliest_row_per_new_key_and_is_null_safe(spark):
    stored_df = create_local_df(
        spark, [(0, "a", 5), (1, None, 5), (2, "a", 5), (3, "a", 5)], VERSIONS_SCHEMA
    )
    batch_df = create_local_df(
        spark, [(1, None, 1), (1, "b", 3), (1, "b", 2), (3, "a", 9)], VERSIONS_SCHEMA
    )
    assert to_sorted_tuples(get_new_records(stored_df, batch_df, ["id", "value"])) == [
        (1, "b", 2)
    ]
    assert get_new_records(stored_df, batch_df.limit(0), ["id", "value"]).isEmpty()
    assert (highest_key(batch_df, "id"), highest_key(batch_df.limit(0), "id")) == (3, 0)


def test_earliest_and_top_n_apply_window_group_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr("id % 3 AS key", "id AS run_at")
    for result_df in (
        earliest(df, ["key"]),
        top_n_per_group(df, ["key"], ["run_at"], 7),
    ):
        assert "Partial" in next(
            line
            for line in reversed(get_executed_plan(result_df).splitlines())
            if "WindowGroupLimit" in line
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_skewed_partition_when_lookup_is_too_large_to_broadcast(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = get_latest_records(
        spark.range(10_000).selectExpr("id % 5000 AS key", "id AS run_at"), ["key"]
    )
    joined_df = (
        lookup_join(fact_df, lookup_df, ["key"], how)
        .groupBy("key")
        .agg(F.max("payload"), F.max("run_at"))
    )
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_matches_lookup_join_and_spreads_hot_key_across_partitions(
    spark, configure, how, hot_key
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    fact_df = spark.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 5000) AS key", "'mine' AS Salt"
    )
    lookup_df = spark.range(4000).selectExpr(
        "cast(id AS int) AS key", "-id AS salt_key"
    )
    joined_df = salted_join(fact_df, lookup_df, ["key"], ["id"], how)
    assert joined_df.toArrow().sort_by("id") == lookup_join(
        fact_df, lookup_df, ["key"], how
    ).toArrow().sort_by("id")
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 7000
    )


def test_salted_join_still_broadcasts_small_lookup(spark):
    fact_df = spark.range(10**6).selectExpr(
        "id", "id % 2 AS key", "repeat(id, 9) AS payload"
    )
    plan = get_executed_plan(
        salted_join(fact_df, spark.range(50_000).toDF("key"), ["key"], ["id"]).filter(
            "id < 0"
        )
    )
    assert "salt" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("n_rows", [0, 5])
def test_salted_join_skips_salting_without_hot_keys(spark, n_rows):
    joined_df = salted_join(spark.range(n_rows), spark.range(3), ["id"], [])
    assert to_sorted_tuples(joined_df) == [(key,) for key in range(min(n_rows, 3))]
    assert "salt" not in get_executed_plan(joined_df)


def test_lookup_join_never_matches_null_keys(spark):
    df = create_local_df(spark, [(None,), (1,)], "key int")
    lookup_df = create_local_df(
        spark, [(None, "nobody"), (1, "one")], "key int, name string"
    )
    assert to_sorted_tuples(lookup_join(df, lookup_df, ["key"], "left")) == [
        (None, None),
        (1, "one"),
    ]


@pytest.mark.parametrize("page_size", [1000, 7])
def test_catalogue_finds_same_best_matches_inlined_or_paged(spark, page_size):
    squares = [n * n for n in range(50)]
    catalogue = Catalogue(
        create_local_df(spark, [(square,) for square in squares], "mark bigint"),
        page_size,
    )
    matches_df = catalogue.best(
        spark.range(300),
        lambda entry: F.struct(
            F.abs(entry.mark - F.col("id")), entry.mark.alias("mark")
        ),
    )
    assert to_sorted_tuples(matches_df, "id", "best.mark") == [
        (n, min(squares, key=lambda square: abs(square - n))) for n in range(300)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_row_numbers(
        spark.range(5000).repartition(5), [F.desc("id")], "number", start=100
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert to_sorted_tuples(numbered_df) == [(key, 5099 - key) for key in range(5000)]


def test_rows_are_repeated_across_block_boundaries(spark):
    assert to_sorted_tuples(repeat_rows(spark.range(1), 20_001, "copy"), "copy") == [
        (n,) for n in range(1, 20_002)
    ]
    assert repeat_rows(spark.range(1), 0, "copy").isEmpty()


def test_missing_days_are_filled_with_zeros(spark):
    days = [dt.date(2024, 2, 28) + dt.timedelta(offset) for offset in range(3)]
    filled_df = fill_missing_days(
        create_local_df(
            spark, [(days[0], 1.5), (days[2], 2.5)], "day date, sales double"
        )
    )
    assert to_sorted_tuples(filled_df) == list(zip(days, [1.5, 0.0, 2.5], strict=True))


def test_histogram_of_constant_uses_unit_range_centred_on_value(spark):
    histogram_df = histogram(
        create_local_df(spark, [("a", 3.0)] * 4, "name string, value double"),
        ["name"],
        bins=2,
    )
    assert to_sorted_tuples(histogram_df) == [
        ("a", 0, 2.5, 3.0, 0),
        ("a", 1, 3.0, 3.5, 4),
    ]


def test_build_root_paths_flattens_deep_tree_and_excludes_cycles(spark):
    chain = [(node, node - 1 if node else None, 0, f"n{node}") for node in range(300)]
    unreachable = [
        (900, 901, 0, "a"),
        (901, 900, 0, "b"),
        (902, 902, 0, "c"),
        (903, 999, 0, "d"),
    ]
    nodes_df = create_local_df(
        spark, chain + unreachable, "id int, parent int, rank int, name string"
    )
    paths_df = build_root_paths(nodes_df, "id", "parent", "rank", "name")
    assert to_sorted_tuples(paths_df, "id", "labels") == [
        (node, [f"n{ancestor}" for ancestor in range(node + 1)]) for node in range(300)
    ]


@pytest.mark.parametrize("inline_limit", [100, 2])
def test_indicator_encoder_assigns_same_indices_inlined_or_joined(spark, inline_limit):
    df = create_local_df(
        spark,
        [(1, 10, "b"), (2, 9, "B"), (3, None, "b"), (4, 9, None)],
        "id int, size int, name string",
    )
    encoder = IndicatorEncoder(df, ["size", "name"], inline_limit)
    assert encoder.names() == ["size_9", "size_10", "name_B", "name_b"]
    assert to_sorted_tuples(encoder.encode(df, "set"), "id", "set") == [
        (1, [1, 3]),
        (2, [0, 2]),
        (3, [-1, 3]),
        (4, [0, -1]),
    ]


def test_check_table_counts_each_failing_row_once(spark):
    df = create_local_df(
        spark, [(1, 1), (2, None), (3, 1), (3, None), (None, 1)], "id int, segment int"
    )
    assert to_sorted_tuples(check_table(df, "id", ["segment"])) == [(5, 1, 2, 2, 0, 4)]
    assert to_sorted_tuples(
        check_table(df, "id", types={"segment": ["date"]}),
        "mistyped_rows",
        "failing_rows",
    ) == [(5, 5)]


def _edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def _reference_partial_similarity(left: str, right: str) -> int:
    short, long = sorted((left, right), key=len)
    min_distance = min(
        _edit_distance(short, long[start : start + len(short)])
        for start in range(len(long) - len(short) + 1)
    )
    return int(100 * (len(short) - min_distance) / len(short) + 0.5)


@pytest.mark.parametrize("at_least", [60, 81, 100])
def test_similar_pairs_matches_brute_force(spark, at_least):
    rng = random.Random(3)
    labels, targets = (
        {"".join(rng.choices("aé𝒷", k=rng.randint(1, 18))) for _ in range(50)}
        for _ in range(2)
    )
    pairs_df = similar_pairs(
        create_local_df(spark, [(label,) for label in labels], "label string"),
        create_local_df(spark, [(target,) for target in targets], "target string"),
        at_least,
    )
    scored_pairs = [
        (*pair, _reference_partial_similarity(*pair))
        for pair in itertools.product(labels, targets)
    ]
    assert to_sorted_tuples(pairs_df) == sorted(
        pair for pair in scored_pairs if pair[2] >= at_least
    )


def test_similar_pairs_finds_all_matches_with_long_path_and_shared_prefix(
    spark, monkeypatch
):
    monkeypatch.setattr(matching, "TEXTS_PER_KEY", 100)
    rng = random.Random(1)
    paths = [
        "Household > " + "".join(rng.choices("bcfgjkmnpq", k=12)) for _ in range(2000)
    ]
    long_path = "".join(rng.choices("0123456789 ", k=100_000)) + " kites"
    labels_df = create_local_df(
        spark, zip(["houseXold", "kites", "lamps", paths[7][12:]]), "label string"
    )
    pairs_df = similar_pairs(
        labels_df,
        create_local_df(spark, zip([*paths, long_path]), "target string"),
        at_least=81,
    )
    expected = [("houseXold", path, 89) for path in paths] + [
        ("kites", long_path, 100),
        (paths[7][12:], paths[7], 100),
    ]
    assert to_sorted_tuples(pairs_df) == sorted(expected)
