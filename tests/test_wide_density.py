"""Tests for knee detection and high-dimensional DBSCAN, checked against brute-force pairwise distances."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import pairwise_distances, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.operators.neighbours import find_knee
from tillhouse.operators.wide_dbscan import wide_dbscan


def make_points_df(spark, vectors):
    points_df = create_local_df(
        spark, enumerate(vectors), "id bigint, vector array<double>"
    )
    return points_df.selectExpr("*", "'mine' AS role", "'mine' AS cluster_id")


def reference_dbscan(matrix, radius, min_points):
    adjacency = pairwise_distances(matrix) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels, previous_labels = np.where(is_core, np.arange(len(matrix)), np.inf), None
    while not np.array_equal(labels, previous_labels):
        previous_labels, labels = labels, np.where(
            adjacency & is_core, labels, np.inf
        ).min(axis=1)
    return [
        (
            (point_id, None, "noise")
            if label == np.inf
            else (point_id, int(label), "core" if is_core[point_id] else "border")
        )
        for point_id, label in enumerate(labels)
    ]


def reference_knee(distances):
    curve = np.sort(distances)
    radius = curve[(np.linspace(curve[0], curve[-1], len(curve)) - curve).argmax()]
    return pytest.approx(radius), (curve <= radius).sum(), len(curve)


@pytest.mark.parametrize(
    ("distances", "expected"),
    [
        ([9.0, 1.0, 2.0, None, 2.0, 1.0, 30.0], (2.0, 4, 6)),
        ([3.0] * 3, (3.0, 3, 3)),
        ([0.0, 8.0, 9.0], (9.0, 3, 3)),
    ],
    ids=["outliers", "flat", "no sag"],
)
def test_find_knee_matches_hand_computed_values(spark, distances, expected):
    assert (
        find_knee(create_local_df(spark, zip(distances), "position double"), "position")
        == expected
    )


def test_merges_adjacent_blobs_not_connected_by_knn_graph(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 32))
    blob_pairs = np.vstack([centres, centres + 0.07]).repeat(
        8, axis=0
    ) + 0.005 * rng.normal(size=(480, 32))
    border_points = centres + 0.09 * rng.choice([-1, 1], size=centres.shape)
    matrix = 1e6 + np.vstack(
        [blob_pairs, border_points, rng.normal(size=(40, 32)), np.full((300, 32), 3.0)]
    )
    expected = reference_dbscan(matrix, 0.505, 5)
    assert (
        len({row[1] for row in expected}) == 32
        and len({row[2] for row in expected}) == 3
    )
    result = wide_dbscan(
        make_points_df(spark, matrix.tolist()).repartition(5), 5, 0.505, block_size=64
    )
    assert to_sorted_tuples(result.rows) == expected


def test_merges_blobs_across_chunks_of_large_block(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(150, 16))
    matrix = np.vstack([centres, centres + 0.1]).repeat(8, axis=0) + 0.005 * rng.normal(
        size=(2400, 16)
    )
    expected = reference_dbscan(matrix, 0.5, 5)
    assert len({row[1] for row in expected}) == 150
    assert (
        to_sorted_tuples(
            wide_dbscan(
                make_points_df(spark, matrix.tolist()), 5, 0.5, block_size=4096
            ).rows
        )
        == expected
    )


def test_handles_edge_case_vectors_and_inclusive_radius(spark):
    invalid_vectors = [None, [], [1.0, None], [float("nan"), 0.0]]
    vectors = [
        [0.0, 0.0],
        [3.0, 4.0],
        [6.0, 8.0],
        [-0.0, 0.0],
        [0.0],
        [1e30, 0.0],
        *invalid_vectors,
    ]
    assert to_sorted_tuples(
        wide_dbscan(make_points_df(spark, vectors), 3, 5.0).rows
    ) == [
        *[(0, 0, "core"), (1, 0, "core"), (2, 0, "border"), (3, 0, "core")],
        *[(4, None, "noise"), (5, None, "noise")],
    ]
