"""Exact distance from every point to its k-th nearest neighbour.

A k-d tree partitions the space into regions with similar point counts, like a multidimensional range partitioner.
Each point first finds its nearest neighbours within its own region. That gives an upper bound on its search radius,
and the point is sent to another region only if that radius crosses the region's boundary.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, get_parallelism
from tillhouse.functions.chance import uniform
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import add_row_numbers

POINTS_PER_REGION = 200_000

_MAX_REGIONS = 32_768
_SAMPLE_PER_REGION = 48
_POINTS_PER_BUCKET = 96
_QUERY_BATCH_SIZE = 8192


class _Split(NamedTuple):
    """An internal node of a k-d tree. Leaves are represented by integer IDs."""

    axis: int
    cut: float
    below: "_Split | int"
    above: "_Split | int"


class Knee(NamedTuple):
    """A radius for density-based clustering, at which ``n_core`` of the ``n_points`` are core points."""

    radius: float
    n_core: int
    n_points: int


def find_knee(distances_df: DataFrame, distance_col: str) -> Knee | None:
    """Find the knee of the sorted k-distance curve in ``distance_col``.

    The knee is the point farthest below the chord between the curve's endpoints, with ties going to the last (Satopaa
    et al., 2011). A curve that never falls below the chord has no outliers, so its knee is its last point. Nulls are
    ignored. Returns None if there are no distances.
    """
    curve = add_row_numbers(
        distances_df.select(F.col(distance_col).alias("distance")).dropna(),
        ["distance"],
        "position",
    )
    n_points, min_dist, max_dist = curve.agg(
        F.count("*"), F.min("distance"), F.max("distance")
    ).first()
    if not n_points:
        return None
    chord_gap = (F.col("position") - 1) * (max_dist - min_dist) - (
        F.col("distance") - min_dist
    ) * (n_points - 1)
    _, n_core, radius = curve.agg(
        F.max(F.struct(chord_gap, "position", "distance"))
    ).first()[0]
    return Knee(radius, n_core, n_points)


def kth_neighbour_distance(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    output_col: str,
    points_per_region: int = POINTS_PER_REGION,
) -> DataFrame:
    """Add each row's Euclidean distance to its k-th nearest neighbour, counting the row itself as the first.

    Rows with a null feature are dropped, and the result is empty if fewer than ``k`` rows remain. Duplicate points
    are aggregated before the search, so they do not skew it. ``df`` is scanned twice.
    """
    coord_cols = [f"_axis{position}" for position in range(len(features))]
    coords_df = df.withColumns(
        {
            col: F.col(f).cast("double")
            for col, f in zip(coord_cols, features, strict=True)
        }
    )
    capped_count = F.least(F.count("*"), F.lit(k)).alias("copies")
    points = materialize(
        coords_df.dropna(subset=coord_cols).groupBy(*coord_cols).agg(capped_count)
    )
    region_tree, n_tasks = _plan_regions(points, coord_cols, points_per_region)

    @F.arrow_udf("int")
    def assign_region(*columns: pa.Array) -> pa.Array:
        region_ids = np.empty(len(columns[0]), np.int32)
        for region, indices in _route_to_leaves(region_tree, np.column_stack(columns)):
            region_ids[indices] = region
        return pa.array(region_ids)

    def search_local_region(key: tuple, region_points: pa.Table) -> pa.Table:
        coords = _to_coordinate_matrix(region_points, coord_cols)
        knn_distances = _knn_distances(
            coords, np.repeat(coords, region_points["copies"], axis=0), k
        )
        remote_regions = [[] for _ in coords]
        for region, indices in _route_to_leaves(
            region_tree, coords, knn_distances[:, -1]
        ):
            if region != key[0].as_py():
                for row in indices:
                    remote_regions[row].append(region)
        result = _with_distances(region_points.select(coord_cols), knn_distances)
        return result.append_column(
            "visits", pa.array(remote_regions, pa.list_(pa.int32()))
        )

    def search_remote_region(queries: pa.Table, region_points: pa.Table) -> pa.Table:
        if not (len(queries) and len(region_points)):
            return pa.table({})
        candidates = np.repeat(
            _to_coordinate_matrix(region_points, coord_cols),
            region_points["copies"],
            axis=0,
        )
        knn_distances = _knn_distances(
            _to_coordinate_matrix(queries, coord_cols),
            candidates,
            k,
            queries["reach"].to_numpy(),
        )
        return _with_distances(queries.select(coord_cols), knn_distances)

    knn_schema = (
        ", ".join(f"{col} double" for col in coord_cols) + ", nearest array<double>"
    )
    assigned_df = materialize(points.withColumn("region", assign_region(*coord_cols)))
    points_by_region = assigned_df.repartition(n_tasks, "region").groupBy("region")
    local_knn = materialize(
        points_by_region.applyInArrow(
            search_local_region, f"{knn_schema}, visits array<int>"
        )
    )
    remote_queries = local_knn.selectExpr(
        *coord_cols, "array_max(nearest) AS reach", "explode(visits) AS region"
    )
    queries_by_region = remote_queries.repartition(n_tasks, "region").groupBy("region")
    remote_knn = queries_by_region.cogroup(points_by_region).applyInArrow(
        search_remote_region, knn_schema
    )
    # The collected list is bounded: each remote region contributes at most k distances per point.
    remote_distances = remote_knn.groupBy(*coord_cols).agg(
        F.flatten(F.collect_list("nearest")).alias("brought")
    )
    kth_distance = F.expr("sort_array(concat(nearest, coalesce(brought, array())))")[
        k - 1
    ]
    distances_df = local_knn.join(remote_distances, coord_cols, "left").select(
        *coord_cols, kth_distance.alias(output_col)
    )
    return lookup_join(
        coords_df, distances_df.filter(F.col(output_col) < math.inf), coord_cols
    ).drop(*coord_cols)


def _plan_regions(
    points: DataFrame, coord_cols: list[str], points_per_region: int
) -> tuple[_Split | int, int]:
    """Return a k-d tree of region boundaries, built from a bounded sample, and the number of tasks to use."""
    n_points = points.count()
    n_regions = min(
        max(
            math.ceil(n_points / points_per_region),
            get_parallelism(points.sparkSession),
        ),
        _MAX_REGIONS,
    )
    fraction = n_regions * _SAMPLE_PER_REGION / max(n_points, 1)
    sample = points.filter(uniform("regions", *coord_cols) < fraction).toArrow()
    return (
        _build_kd_tree(
            _to_coordinate_matrix(sample, coord_cols), _SAMPLE_PER_REGION // 2, count()
        ),
        n_regions,
    )


def _to_coordinate_matrix(table: pa.Table, coord_cols: list[str]) -> np.ndarray:
    return np.column_stack([table[col].to_numpy() for col in coord_cols])


def _with_distances(table: pa.Table, distances: np.ndarray) -> pa.Table:
    offsets = np.arange(len(distances) + 1, dtype=np.int32) * distances.shape[1]
    return table.append_column(
        "nearest", pa.ListArray.from_arrays(offsets, distances.ravel())
    )


def _build_kd_tree(
    points: np.ndarray, leaf_size: int, leaf_ids: Iterator[int]
) -> _Split | int:
    """Build a k-d tree by median splits, preferring axes with a wide range and a balanced split despite ties."""
    if len(points) <= leaf_size:
        return next(leaf_ids)
    medians = np.partition(points, len(points) // 2, axis=0)[len(points) // 2]
    thresholds = np.array([medians, np.nextafter(medians, np.inf)])
    n_below = (points[:, None] < thresholds).sum(axis=0)
    scores = np.minimum(n_below, len(points) - n_below) * np.ptp(points, axis=0)
    if not scores.any():
        return next(leaf_ids)
    threshold_idx, axis = np.unravel_index(scores.argmax(), scores.shape)
    is_below = points[:, axis] < thresholds[threshold_idx, axis]
    subtrees = (
        _build_kd_tree(points[mask], leaf_size, leaf_ids)
        for mask in (is_below, ~is_below)
    )
    return _Split(int(axis), float(thresholds[threshold_idx, axis]), *subtrees)


def _route_to_leaves(
    tree: _Split | int, points: np.ndarray, radii: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf ID with the indices of the points inside the leaf or within their ``radii`` of it."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, int):
            yield node, indices
            continue
        offset = points[indices, node.axis] - node.cut
        margin = 0.0 if radii is None else radii[indices]
        stack += [
            (node.below, indices[offset < margin]),
            (node.above, indices[offset >= -margin]),
        ]


def _knn_distances(
    queries: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray | None = None
) -> np.ndarray:
    """Return each query's k smallest distances, ascending. Distances beyond ``radii`` may be reported as infinite."""
    tree = _build_kd_tree(points, _POINTS_PER_BUCKET, count())
    buckets = {
        leaf: points[indices] for leaf, indices in _route_to_leaves(tree, points)
    }

    def search(search_radii: np.ndarray | None) -> np.ndarray:
        best = np.full((len(queries), k), np.inf)
        for leaf, indices in _route_to_leaves(tree, queries, search_radii):
            bucket = buckets[leaf]
            for start in range(0, len(indices), _QUERY_BATCH_SIZE):
                batch = indices[start : start + _QUERY_BATCH_SIZE]
                sq_dists = sum(
                    (queries[batch, axis, None] - bucket[:, axis]) ** 2
                    for axis in range(bucket.shape[1])
                )
                best[batch] = np.partition(
                    np.hstack([best[batch], sq_dists]), k - 1, axis=1
                )[:, :k]
        return np.sqrt(np.sort(best, axis=1))

    upper_bound = search(None)[:, -1] if radii is None else radii
    # Pad the bound so that rounding error cannot exclude a point lying exactly on it.
    return search(upper_bound * (1 + 1e-9))
