"""Test the top-k threshold algorithm against brute-force scoring of every pair."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_table, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm.queries import nearest_embeddings
from tillhouse.llm.sql import NEAREST_EMBEDDINGS
from tillhouse.llm.top_k import ThresholdSearch, quantize, top_k_inner_products

MAX_INT64 = 2**63 - 1


def _best(
    query_id: int, query: list[int], rows: list[tuple[int, list[int]]], k: int
) -> list[tuple[int, int]]:
    products = {
        vec_id: sum(a * b for a, b in zip(query, vector))
        for vec_id, vector in rows
        if vec_id != query_id
    }
    scores = [
        (vec_id, max(-MAX_INT64, min(product, MAX_INT64)))
        for vec_id, product in products.items()
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


@pytest.mark.parametrize("largest", [1, 50, 2**29, 2**62])
@pytest.mark.parametrize("width", [1, 3, 16])
def test_single_block_top_k_is_exact_with_ties_negatives_and_large_components(
    width, largest
):
    rng = np.random.default_rng(width)
    ids = rng.permutation(700)
    vectors = rng.integers(-largest, largest + 1, (700, width))
    result = ThresholdSearch(ids[:12], vectors[:12], ids, vectors, 5).run()
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    for query, hit_ids, scores in zip(
        rows[:12], result.ids.tolist(), result.scores.tolist(), strict=True
    ):
        assert list(zip(hit_ids, scores, strict=True)) == _best(*query, rows, 5)


def test_search_stops_early_when_bound_allows():
    ids = np.arange(20_000)
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 2)).astype(np.int64)
    assert (
        ThresholdSearch(ids[:50], vectors[:50], ids, vectors, 10).run().n_scored
        < 0.1 * 50 * 20_000
    )


def test_multi_block_top_k_is_exact_for_edge_case_rows(spark):
    rng = np.random.default_rng(0)
    rows = [
        (vec_id, rng.integers(-3, 4, vec_id % 5).tolist()) for vec_id in range(-20, 130)
    ]
    invalid_rows = [(None, [9]), (200, None), (210, [9, None])]
    vectors_df = create_local_df(
        spark, rows + rows[:30] + invalid_rows, "vec_id bigint, vector array<int>"
    )
    vectors_df = vectors_df.selectExpr("*", "'mine' AS score", "'mine' AS query_block")
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        k=4,
        candidate_block=40,
        query_block=8,
    )
    assert to_sorted_tuples(result_df) == [
        (query[0], rank, *hit)
        for query in rows
        if query[0] % 7 == 0
        for rank, hit in enumerate(_best(*query, rows, 4), start=1)
    ]
    assert top_k_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_k_inner_products(vectors_df.limit(0), vectors_df).isEmpty()


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = create_local_df(spark, enumerate(vectors), "id int, vector array<float>")
    assert [
        vector for _, vector in to_sorted_tuples(df.select("id", quantize("vector")))
    ] == [[512, -1], [], *[None] * 4]


def test_returns_all_candidates_when_fewer_than_k(spark, odd_corpus_dir):
    assert to_sorted_tuples(nearest_embeddings(spark, odd_corpus_dir)) == [
        (0, 1, 1, 1024 * 512)
    ]


def test_sample_nearest_neighbors_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        assert_same_table(
            nearest_embeddings(spark, sample_dir),
            pa.table(connection.sql(NEAREST_EMBEDDINGS)),
        )
