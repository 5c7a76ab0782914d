"""DBSCAN for high-dimensional vectors, where a grid index would degenerate to one cell per point.

A point's nearest neighbours determine whether it is a core point, and for a non-core point they include every point
within its radius. They do not fully determine connectivity between core points: two dense groups can be close together
without appearing in each other's neighbour lists. The core points are therefore hashed again on their own, and
components left disconnected by the neighbour lists are linked within each hash block.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.chance import DEFAULT_SEED
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.operators.neighbours import Knee, find_knee
from tillhouse.operators.projection_search import (
    BLOCK_SIZE,
    TARGET_RECALL,
    NeighbourSearchResult,
    build_radius_edges,
    find_nearest_neighbours,
)


@dataclass(frozen=True)
class DbscanResult:
    """The labelled ``rows``, the ``radius`` used, and the measured ``recall`` of the underlying neighbour search."""

    rows: DataFrame
    radius: float
    recall: float


def wide_dbscan(
    points: DataFrame,
    min_points: int,
    radius: float | None = None,
    recall: float = TARGET_RECALL,
    block_size: int = BLOCK_SIZE,
    seed: int = DEFAULT_SEED,
) -> DbscanResult:
    """Assign a ``cluster_id`` and ``role`` (``core``, ``border`` or ``noise``) to each distinct ``id`` with a ``vector``.

    A core point has at least ``min_points`` points within ``radius``, including itself. A cluster's ID is its lowest
    core point ID, and a border point joins the lowest cluster ID among its core neighbours. ``radius`` defaults to the
    knee of the k-distance curve, or 0 if there are too few points. Vectors that ``find_nearest_neighbours`` cannot use
    are dropped, and vectors of different dimensions are never compared.

    Distances are exact, so a missed neighbour can only demote a point or split a cluster; it can never create a core
    point or merge two clusters. Duplicate vectors are clustered only once.
    """
    if radius is not None and radius < 0:
        raise ValueError("The radius must not be negative.")
    knn_result = find_nearest_neighbours(
        points, min_points - 1, recall, block_size, seed
    )
    if radius is None:
        knee = find_neighbour_knee(knn_result.rows, min_points)
        radius = knee.radius if knee else 0.0
    neighbour_pairs = knn_result.pairs.filter(F.col("distance") <= radius).drop(
        "distance"
    )
    core_vectors = materialize(
        _find_core_vectors(knn_result, neighbour_pairs, min_points)
    )

    edges_to_core = lookup_join(
        neighbour_pairs, core_vectors.selectExpr("vector_id AS other_id"), ["other_id"]
    )
    core_edges = edges_to_core.join(core_vectors, "vector_id", "semi").selectExpr(
        "vector_id AS a", "other_id AS b"
    )
    partial_clusters = core_vectors.join(
        connected_components(core_edges).toDF("vector_id", "component"),
        "vector_id",
        "left",
    )
    partial_clusters = materialize(
        partial_clusters.selectExpr(
            "vector_id", "vector", "coalesce(component, vector_id) AS part"
        )
    )
    components = connected_components(
        build_radius_edges(
            partial_clusters,
            radius,
            knn_result.n_tables,
            knn_result.block_size,
            seed + 1,
        )
    )
    core_labels = lookup_join(
        partial_clusters, components.toDF("part", "component"), ["part"], "left"
    )
    core_labels = materialize(
        core_labels.selectExpr("vector_id", "coalesce(component, part) AS own")
    )

    border_edges = lookup_join(
        neighbour_pairs.join(core_labels, "vector_id", "anti"),
        core_labels.toDF("other_id", "reached"),
        ["other_id"],
    )
    border_labels = border_edges.groupBy("vector_id").agg(
        F.min("reached").alias("reached")
    )
    labels = knn_result.vectors.join(core_labels, "vector_id", "left").join(
        border_labels, "vector_id", "left"
    )
    role_sql = "CASE WHEN own IS NOT NULL THEN 'core' WHEN reached IS NOT NULL THEN 'border' ELSE 'noise' END AS role"
    labels = materialize(
        labels.selectExpr("vector", "coalesce(own, reached) AS cluster_id", role_sql)
    )
    return DbscanResult(
        salted_join(knn_result.points, labels, ["vector"], ["id"]).drop("vector"),
        radius,
        knn_result.recall,
    )


def find_neighbour_knee(neighbours: DataFrame, min_points: int) -> Knee | None:
    """Find the knee of the k-distance curve, with k = ``min_points - 1`` because each point counts itself."""
    return find_knee(
        neighbours.filter(F.col("neighbour_rank") == min_points - 1), "distance"
    )


def _find_core_vectors(
    knn_result: NeighbourSearchResult, neighbour_pairs: DataFrame, min_points: int
) -> DataFrame:
    pairs_with_self = neighbour_pairs.union(
        knn_result.vectors.selectExpr("vector_id", "vector_id")
    )
    duplicate_counts = knn_result.vectors.selectExpr(
        "vector_id AS other_id", "size(ids) AS copies"
    )
    neighbour_counts = (
        lookup_join(pairs_with_self, duplicate_counts, ["other_id"])
        .groupBy("vector_id")
        .agg(F.sum("copies").alias("count"))
    )
    return knn_result.vectors.drop("ids").join(
        neighbour_counts.filter(F.col("count") >= min_points), "vector_id", "semi"
    )
