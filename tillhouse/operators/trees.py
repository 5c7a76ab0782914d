"""Flatten a parent-child hierarchy into root-to-node paths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize

# Each pass concatenates this many path segments, so the number of passes is logarithmic in the tree depth.
_PATH_JOINS_PER_PASS = 6


def build_root_paths(
    nodes: DataFrame,
    key_col: str,
    parent_col: str,
    sibling_order_col: str,
    label_col: str,
) -> DataFrame:
    """Return the root-to-node path for every node reachable from a root.

    ``positions`` lists the 1-based sibling positions along the path (ordered by ``sibling_order_col``, then by key)
    and ``labels`` lists the labels. Sorting by ``positions`` gives depth-first order. Nodes in a cycle or with a
    missing ancestor are dropped.
    """
    position = F.row_number().over(
        Window.partitionBy(parent_col).orderBy(sibling_order_col, key_col)
    )
    paths = materialize(
        nodes.select(
            F.col(key_col).alias("node"),
            F.col(parent_col).alias("above"),
            F.array(position).alias("positions"),
            F.array(label_col).alias("labels"),
        )
    )
    prev_resolved_count = 0
    while True:
        paths = materialize(_extend_paths(paths))
        resolved_count, unresolved_count = paths.selectExpr(
            "count_if(above IS NULL)", "count(above)"
        ).first()
        if not unresolved_count or resolved_count == prev_resolved_count:
            return paths.filter("above IS NULL").select(
                F.col("node").alias(key_col), "positions", "labels"
            )
        prev_resolved_count = resolved_count


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Prepend the ancestors' known path segments to each node's path."""
    ancestor_paths = paths.toDF(
        "upper_node", "upper_above", "upper_positions", "upper_labels"
    )
    for _ in range(_PATH_JOINS_PER_PASS - 1):
        paths = paths.join(
            ancestor_paths, F.expr("above = upper_node"), "left"
        ).selectExpr(
            "node",
            "if(upper_node IS NULL, above, upper_above) AS above",
            "coalesce(concat(upper_positions, positions), positions) AS positions",
            "coalesce(concat(upper_labels, labels), labels) AS labels",
        )
    return paths
