"""Connected components of a graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import lookup_join

MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label every ``node`` of the edge list ``(a, b)`` with its ``component``, identified by its smallest node ID.

    Each iteration contracts the graph by merging every node into the lowest-hash node of its closed neighbourhood.
    This removes a constant fraction of the nodes, even on long chains. Once at most ``max_local_edges`` edges
    remain, a single task resolves them.
    """
    edges = materialize(edges.select("a", "b").distinct())
    merge_history = []
    while edges.count() > max_local_edges:
        merge_map = materialize(_choose_merge_targets(edges, salt=len(merge_history)))
        merge_history.append(merge_map)
        for end in ("a", "b"):
            edges = (
                lookup_join(edges, merge_map.toDF(end, "into"), [end])
                .drop(end)
                .withColumnRenamed("into", end)
            )
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_local_components, "node bigint, component bigint"
        )
    )
    if not merge_history:
        return labels
    for merge_map in reversed(merge_history):
        propagated = lookup_join(
            merge_map, labels.toDF("into", "component"), ["into"], "left"
        )
        labels = materialize(
            propagated.select(
                "node", F.coalesce("component", "into").alias("component")
            )
        )
    component_ids = labels.groupBy("component").agg(F.min("node").alias("name"))
    return lookup_join(labels, component_ids, ["component"]).selectExpr(
        "node", "name AS component"
    )


def _choose_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return neighbours.groupBy("node").agg(
        F.min_by("neighbour", F.xxhash64(F.lit(salt), "neighbour")).alias("into")
    )


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays).astype(np.int64).ravel(), return_inverse=True
        )
        roots = union_find(
            np.arange(len(nodes)), node_indices[0::2], node_indices[1::2]
        )
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union every ``a[i]`` with ``b[i]`` and return the updated ``roots``, the smallest index in each node's set."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
