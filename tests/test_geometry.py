"""Tests for nearest neighbours, density clustering, silhouettes and projections against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_table,
    pairwise_distances,
    run_sql,
    to_sorted_tuples,
)
from tillhouse.execution import create_local_df
from tillhouse.operators.components import connected_components
from tillhouse.operators.neighbours import kth_neighbour_distance
from tillhouse.plans.segments.customers import segment_silhouette
from tillhouse.plans.segments.sql import EXACT_SILHOUETTES


def _make_points_df(spark, points: np.ndarray):
    return create_local_df(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points.tolist())],
        "id bigint, x double, y double",
    )


def _brute_force_dbscan(
    ids: np.ndarray, points: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    is_neighbour = pairwise_distances(points) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.where(is_core, ids, np.inf)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        labels = np.where(is_neighbour & is_core, labels, np.inf).min(axis=1)
    roles = np.where(is_core, "core", np.where(np.isfinite(labels), "border", "noise"))
    return sorted(
        zip(
            ids.tolist(),
            np.nan_to_num(labels, posinf=-1).astype(int).tolist(),
            roles.tolist(),
            strict=True,
        )
    )


def _generate_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    diagonal = np.linspace(0, 1, 150)[:, None] * [1, 1]
    unit_normal = np.array([1, -1]) / np.sqrt(2)
    return {
        "patchy": rng.uniform(-3, 3, (700, 2)),
        "clumps": np.repeat(rng.uniform(-2, 2, (120, 2)), 8, axis=0)
        + rng.normal(0, 0.03, (960, 2)),
        "lines that nearly touch": np.vstack(
            [diagonal, diagonal + unit_normal * 0.3001, diagonal - unit_normal * 0.2999]
        ),
        "a third on one spot": np.vstack(
            [np.zeros((300, 2)), rng.normal(0, 1.5, (600, 2))]
        ),
    }


def _spy_on_results(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that collects its return values."""
    original, results = getattr(module, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def _exact_silhouettes(points: np.ndarray, labels: np.ndarray) -> pd.Series:
    membership = labels[:, None] == np.unique(labels)
    mean_distances = (
        pairwise_distances(points)
        @ membership
        / np.maximum(membership.sum(axis=0) - membership, 1)
    )
    a = mean_distances[membership]
    b = np.where(membership, np.inf, mean_distances).min(axis=1)
    is_defined = (
        (membership @ membership.sum(axis=0) > 1)
        & np.isfinite(b)
        & (np.maximum(a, b) > 0)
    )
    return (
        pd.Series(
            np.divide(b - a, np.maximum(a, b), out=np.zeros(len(a)), where=is_defined)
        )
        .groupby(labels)
        .mean()
    )


@pytest.mark.parametrize("local_edges", [1000, 20])
def test_connected_components_labels_long_chains(spark, local_edges):
    edges = [(node, node + 1) for node in range(200) if node % 70 != 69] + [(500, 500)]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), local_edges
    )
    assert to_sorted_tuples(components_df) == [
        (node, node // 70 * 70) for node in range(201)
    ] + [(500, 500)]


@pytest.mark.parametrize("cloud", ["clumps", "a third on one spot"])
def test_neighbour_distances_are_exact_across_region_boundaries(spark, cloud):
    points = np.vstack(
        [
            _generate_point_clouds()[cloud],
            np.round(_generate_point_clouds()["patchy"]),
            [[1e6, -1e6]],
        ]
    )
    result_df = kth_neighbour_distance(
        _make_points_df(spark, points), ["x", "y"], 5, "distance", points_per_region=60
    )
    assert [
        distance for _, distance in to_sorted_tuples(result_df, "id", "distance")
    ] == pytest.approx(np.sort(pairwise_distances(points))[:, 4])


def test_kth_neighbour_distance_is_empty_with_fewer_than_k_points(spark):
    assert kth_neighbour_distance(
        _make_points_df(spark, np.eye(4, 2)), ["x", "y"], 5, "distance"
    ).isEmpty()


def test_segment_silhouettes_match_exact_values_within_tolerance(spark, data_dir):
    assert_same_table(
        segment_silhouette(spark, data_dir),
        run_sql(EXACT_SILHOUETTES, data_dir),
        tolerance=0.01,
    )
