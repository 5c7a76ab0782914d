"""Tests for approximate nearest neighbours against exact search, and for sparse PCA against a dense SVD."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import pairwise_distances, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.operators.principal_axes import fit_principal_axes
from tillhouse.operators.projection_search import (
    gray_code_rank,
    find_nearest_neighbours,
)


def make_points_df(spark, vectors):
    return create_local_df(spark, enumerate(vectors), "id bigint, vector array<double>")


def validate_and_compute_recall(neighbours_df, matrix, k=4):
    """Assert that each point has k sorted neighbours with correct distances, and return recall against exact search."""
    ids, ranks, neighbour_ids, distances = (
        np.array(column).reshape(-1, k)
        for column in zip(*to_sorted_tuples(neighbours_df), strict=True)
    )
    exact_distances = pairwise_distances(matrix)
    assert (ids == np.arange(len(matrix))[:, None]).all() and (
        ranks == np.arange(1, k + 1)
    ).all()
    assert (
        np.allclose(distances, exact_distances[ids, neighbour_ids], atol=1e-9)
        and (ids != neighbour_ids).all()
    )
    assert (
        (np.diff(distances) > 0)
        | (np.diff(distances) == 0) & (np.diff(neighbour_ids) > 0)
    ).all()
    return (distances <= np.sort(exact_distances, axis=1)[:, [k]] + 1e-9).mean()


def test_clustered_vectors_reach_high_recall_with_few_comparisons(spark):
    rng = np.random.default_rng(1)
    matrix = (
        1e6
        + rng.normal(size=(150, 24)).repeat(20, axis=0)
        + 0.15 * rng.normal(size=(3000, 24))
    )
    result = find_nearest_neighbours(
        make_points_df(spark, matrix.tolist()), 4, block_size=64
    )
    assert validate_and_compute_recall(result.rows, matrix) == pytest.approx(
        result.recall, abs=0.02
    )
    assert result.recall >= 0.95 and result.n_tables * 64 < len(matrix) / 5


def test_unclustered_vectors_use_more_hash_tables_and_results_ignore_partitioning(
    spark,
):
    matrix = np.random.default_rng(2).normal(size=(1500, 48))
    matrix[1000:] = matrix[0]
    points_df = make_points_df(spark, matrix.tolist())
    result = find_nearest_neighbours(points_df, 4, block_size=256)
    assert (
        result.n_tables > 4 and validate_and_compute_recall(result.rows, matrix) >= 0.93
    )
    assert to_sorted_tuples(
        find_nearest_neighbours(points_df.repartition(7), 4, block_size=256).rows
    ) == to_sorted_tuples(result.rows)


def test_large_unclustered_input_increases_block_size_to_limit_hash_tables(spark):
    matrix = np.random.default_rng(5).normal(size=(3000, 48))
    result = find_nearest_neighbours(
        make_points_df(spark, matrix.tolist()), 4, block_size=32
    )
    assert result.n_tables <= 20 and 32 < result.block_size < len(matrix) / 4
    assert (
        result.recall >= 0.95
        and validate_and_compute_recall(result.rows, matrix) >= 0.94
    )


def test_large_block_processed_in_chunks_returns_exact_neighbours(spark):
    matrix = np.random.default_rng(6).normal(size=(2501, 8))
    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(
                make_points_df(spark, matrix.tolist()), 4, block_size=4096
            ).rows,
            matrix,
        )
        == 1
    )


def test_consecutive_gray_code_buckets_differ_by_one_bit():
    sign_bits = np.arange(64)[:, None] >> np.arange(6) & 1 == 1
    ranks = gray_code_rank(sign_bits)
    assert (
        sorted(ranks) == list(range(64))
        and (gray_code_rank(sign_bits[:, :4]) == ranks >> 2).all()
    )
    assert (np.diff(sign_bits[np.argsort(ranks)], axis=0).sum(axis=1) == 1).all()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [1.0, None], [float("nan"), 0.0], [0.0, float("-inf")]]
    vectors = [
        [0.0, 0.0],
        [3.0, 4.0],
        [-0.0, 0.0],
        [1.0],
        [1e30],
        [7.0, 7.0, 7.0],
        *invalid_vectors,
    ]
    assert to_sorted_tuples(
        find_nearest_neighbours(make_points_df(spark, vectors), 4).rows
    ) == [
        *[
            (0, 1, 2, 0.0),
            (0, 2, 1, 5.0),
            (1, 1, 0, 5.0),
            (1, 2, 2, 5.0),
            (2, 1, 0, 0.0),
            (2, 2, 1, 5.0),
        ],
        *[(3, 1, 4, 1e30), (4, 1, 3, 1e30)],
    ]


def assert_principal_components(coordinates, dense_matrix):
    _, singular_values, _ = np.linalg.svd(
        dense_matrix - dense_matrix.mean(axis=0), full_matrices=False
    )
    assert np.allclose(coordinates.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(
        np.cov(coordinates.T, ddof=0),
        np.diag(singular_values[:2] ** 2 / len(dense_matrix)),
        rtol=1e-4,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "indexes",
    [
        np.random.default_rng(3).integers(200, size=(3000, 2)) + [0, 200],
        np.array([[0, -1], [-1, -1], [0, -1]]),
        np.array([[0, 1], [0, 1]]),
        np.array([[-1, -1]]),
        np.array([[0, 1], [0, -1], [-1, 1], [-1, -1]]),
    ],
    ids=["nearly tied", "one axis", "no variance", "no indicator", "tied"],
)
def test_principal_axis_variances_match_dense_svd(spark, indexes):
    df = create_local_df(
        spark, enumerate(indexes.tolist()), "id int, indexes array<int>"
    )
    axes = fit_principal_axes(df)
    dense_matrix = np.eye(indexes.max() + 4)[indexes].sum(axis=1)[:, :-1]
    coordinates = np.array(
        to_sorted_tuples(axes.project(df, ["x", "y"], ["id"]), "id", "x", "y")
    )[:, 1:]
    assert_principal_components(
        np.tile(coordinates, (2, 1)), np.tile(dense_matrix, (2, 1))
    )
    assert axes.total_variance == pytest.approx(dense_matrix.var(axis=0).sum())
