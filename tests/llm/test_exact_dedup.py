"""Test exact deduplication against a brute-force reference, and check the heavy-hitter guarantees."""

import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_table, count_shuffled_rows, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
    misra_gries,
)
from tillhouse.llm.queries import exact_copies
from tillhouse.llm.sql import EXACT_DUPLICATES


def _generate_skewed_texts(count):
    """Generate skewed texts: one third share a hot key, one third are long-tailed, and one third are unique."""
    rng = random.Random(1)
    return [
        ["hot", f"tail {int(200 ** rng.random())}", f"unique {n}"][n % 3]
        for n in range(count)
    ]


def _brute_force_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    results = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        results.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return results


def _assert_misra_gries_bounds(summary, values, counters):
    assert len(summary) <= counters
    for value, count in Counter(values).items():
        assert count - len(values) / (counters + 1) <= summary.get(value, 0) <= count


def test_sample_corpus_matches_reference_sql(spark, larger_sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{larger_sample_dir}/documents.parquet'"
        )
        assert_same_table(
            exact_copies(spark, larger_sample_dir),
            pa.table(connection.sql(EXACT_DUPLICATES)),
        )


@pytest.mark.parametrize("counters", [1, 3, 50, 10_000])
def test_result_is_independent_of_counter_count(spark, counters):
    texts = _generate_skewed_texts(3000)
    result_df = find_exact_duplicates(
        documents(spark, texts).repartition(7), counters=counters
    )
    assert Counter(to_sorted_tuples(result_df)) == _brute_force_duplicates(
        enumerate(texts)
    )


@pytest.mark.parametrize("counters", [1, 100])
def test_edge_cases_deduplicate_to_one_row_per_text(odd, counters):
    expected = _brute_force_duplicates(row[:2] for row in EDGE_CASE_ROWS * 2)
    assert (
        Counter(
            to_sorted_tuples(find_exact_duplicates(odd.union(odd), counters=counters))
        )
        == expected
    )
    deduped_df = drop_exact_duplicates(odd.union(odd), counters=counters)
    assert deduped_df.dtypes == odd.dtypes
    assert set(to_sorted_tuples(deduped_df)) <= set(to_sorted_tuples(odd))
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        row[0] for row in expected if row[3]
    )


def test_deduplicates_on_normalized_text(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, ["Same ", "same", "other", " SAME"]), F.lower(F.trim("text"))
    )
    assert to_sorted_tuples(deduped_df) == [(2, "other"), (3, " SAME")]


@pytest.mark.parametrize("batch_size", [1, 17, 5000])
@pytest.mark.parametrize("order", [list, sorted])
def test_misra_gries_counts_are_within_error_bound(batch_size, order):
    values = order(text.encode() for text in _generate_skewed_texts(900))
    batches = (
        pa.array(values[start : start + batch_size])
        for start in range(0, len(values), batch_size)
    )
    _assert_misra_gries_bounds(
        dict(zip(*misra_gries(batches, 20).to_pydict().values(), strict=True)),
        values,
        20,
    )


def test_merged_summaries_preserve_error_bound(spark):
    values = [text.encode() for text in _generate_skewed_texts(6000)]
    digests = create_local_df(spark, zip(values), "digest binary").repartition(13)
    _assert_misra_gries_bounds(
        {
            bytes(digest): count
            for digest, count in find_frequent_digests(digests, 40).collect()
        },
        values,
        40,
    )


def test_heavy_hitter_duplicates_are_not_shuffled(spark):
    docs = spark.range(9000, numPartitions=6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    assert count_shuffled_rows(find_exact_duplicates(docs, counters=5)) == 6000
    broadcast_df, shuffled_df = (
        drop_exact_duplicates(docs, counters=5, broadcast_digests=limit)
        for limit in (1, 0)
    )
    assert (count_shuffled_rows(broadcast_df), count_shuffled_rows(shuffled_df)) == (
        1,
        6001,
    )
    assert_same_table(broadcast_df, shuffled_df)
