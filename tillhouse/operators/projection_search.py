"""Approximate nearest neighbour search using random-projection locality-sensitive hashing (LSH) with measured recall.

Exact spatial pruning is ineffective in high dimensions. Instead, each hash table assigns every vector a code recording
which side of several random hyperplanes it lies on. Vectors are sorted by code and split into equal-sized blocks, so
no bucket is skewed or dropped. Only vectors in the same block are compared.

The number of tables needed depends on the data. Ground-truth neighbours are therefore computed by exact search for a
sample of probe vectors, and tables are added until recall on the probes reaches the target.

Every table shuffles all vectors, and data with little structure would need ever more tables as it grows. In that case
the block size is increased instead, which keeps the shuffle proportional to the input size.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import repartition_by_key, materialize, union_all
from tillhouse.functions.chance import DEFAULT_SEED, uniform
from tillhouse.operators.components import union_find
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.operators.ranking import add_row_numbers, top_n_per_group

TARGET_RECALL = 0.95
BLOCK_SIZE = 1024
# Sample size for measuring recall, accurate to about one percent. The probes also set the hyperplane offsets.
NUM_PROBES = 1000

_HASH_BITS = 62
_INITIAL_TABLES = 4
# A pass shuffles the vectors once per table, so this bounds disk usage.
_TABLES_PER_PASS = 16
# Rather than exceed this many tables, the search grows its blocks, up to _MAX_BLOCK_ELEMENTS values each (128 MB).
_PLANNED_TABLES = 16
_MAX_BLOCK_ELEMENTS = 2**24
# Large blocks are compared in row chunks, holding about this many distances in memory at a time.
_MAX_CHUNK_CELLS = 2**22
_LANE_LENGTH = 32
_PAIR_SCHEMA = "vector_id bigint, other_id bigint, distance double"

_log = logging.getLogger(__name__)

# Maps each dimension to the IDs and the matrix of the vectors with that dimension.
VectorsByDimension = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result ``rows`` of a search, the number of hash tables used, and the ``recall`` measured on the probes.

    The other fields are intermediate results: the valid ``points``; their deduplicated ``vectors``, each with its
    smallest k + 1 ``ids`` and the minimum as ``vector_id``; the ``pairs`` of each vector with its k nearest neighbours;
    and the final ``block_size``.
    """

    rows: DataFrame
    n_tables: int
    recall: float
    points: DataFrame
    vectors: DataFrame
    pairs: DataFrame
    block_size: int


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    block_size: int = BLOCK_SIZE,
    seed: int = DEFAULT_SEED,
) -> NeighbourSearchResult:
    """Find ``neighbour_rank``, ``neighbour_id`` and Euclidean ``distance`` for each distinct ``id`` with a ``vector``.

    Each point gets ``k`` neighbours of the same dimension, or all of them if there are fewer, ordered by distance and
    then by ID. Reported distances are exact. Vectors that are null, empty or contain null or non-finite values are
    excluded. Duplicate vectors are searched once and are each other's nearest neighbours. The result does not depend
    on row order or partitioning.
    """
    if not 0 < target_recall < 1 or not 0 < k < block_size // 2:
        raise ValueError(
            "The recall must lie between 0 and 1, and half a block must hold more than k vectors."
        )
    is_valid = F.expr(
        "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    points = points.filter(is_valid).select(F.col("id").cast("bigint"), "vector")
    smallest_ids = top_n_per_group(points, ["vector"], ["id"], k + 1)
    id_aggs = F.min("id").alias("vector_id"), F.collect_list("id").alias("ids")
    vectors = materialize(smallest_ids.groupBy("vector").agg(*id_aggs))
    pairs, n_tables, block_size, recall = _run_lsh_search(
        vectors.drop("ids"), k, target_recall, block_size, seed
    )

    pairs_with_self = pairs.union(vectors.selectExpr("vector_id", "vector_id", "0D"))
    id_lookup = vectors.selectExpr("vector_id AS other_id", "ids")
    candidates = lookup_join(pairs_with_self, id_lookup, ["other_id"]).withColumn(
        "neighbour_id", F.explode("ids")
    )
    nearest = F.expr(
        f"slice(array_sort(collect_list(struct(distance, neighbour_id))), 1, {k + 1}) AS nearest"
    )
    knn_lists = materialize(
        candidates.groupBy("vector_id")
        .agg(nearest)
        .join(vectors, "vector_id")
        .select("vector", "nearest")
    )
    neighbours_sql = f"posexplode(slice(filter(nearest, one -> one.neighbour_id != id), 1, {k})) AS (place, other)"
    neighbours = salted_join(points, knn_lists, ["vector"], ["id"]).selectExpr(
        "id", neighbours_sql
    )
    ranked = neighbours.selectExpr(
        "id", "place + 1 AS neighbour_rank", "other.neighbour_id", "other.distance"
    )
    return NeighbourSearchResult(
        ranked, n_tables, recall, points, vectors, pairs, block_size
    )


def build_radius_edges(
    vectors: DataFrame,
    radius: float,
    n_tables: int,
    block_size: int = BLOCK_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build edges ``(a, b)`` connecting the components of vectors that are within ``radius`` and share a block in any table.

    ``vectors`` is a materialized table of ``vector_id``, ``vector`` and ``part``, a component ID shared by vectors
    already known to be connected. Each block emits a spanning forest of its components rather than all pairs.
    """

    def build_spanning_forest(block: pa.Table) -> pa.Table:
        ((_, matrix),) = _group_by_dimension(block).values()
        component_ids, labels = np.unique(block["part"].to_numpy(), return_inverse=True)
        roots = _merge_components(matrix, labels, radius)
        is_merged = roots != np.arange(len(component_ids))
        return pa.table(
            {"a": component_ids[roots[is_merged]], "b": component_ids[is_merged]}
        )

    dim_counts = _count_by_dimension(vectors)
    probes = _broadcast_probes(vectors, seed)
    edge_dfs = []
    for start in range(0, n_tables, _TABLES_PER_PASS):
        blocks = _blocks(
            vectors,
            dim_counts,
            probes,
            range(start, n_tables)[:_TABLES_PER_PASS],
            block_size,
            seed,
        )
        edge_dfs.append(
            materialize(
                _apply_per_block(
                    vectors, blocks, build_spanning_forest, "a bigint, b bigint"
                ).distinct()
            )
        )
    return union_all(edge_dfs)


def _run_lsh_search(
    vectors: DataFrame, k: int, target_recall: float, block_size: int, seed: int
) -> tuple[DataFrame, int, int, float]:
    """Return the ``k`` nearest neighbours found per distinct vector, the table count, final block size and recall."""
    dim_counts = _count_by_dimension(vectors)
    probes = _broadcast_probes(vectors, seed)
    ground_truth = materialize(_compute_exact_radii(vectors, probes, k))
    n_true = ground_truth.agg(F.sum("n_true")).first()[0]
    n_vectors = dim_counts.agg(F.max("n")).first()[0]

    best_pairs, tables = None, range(_INITIAL_TABLES)
    # Table count and recall at the last change of block size.
    baseline_tables, baseline_recall = 0, 0.0
    while True:
        pairs = _find_pairs_in_blocks(
            vectors, _blocks(vectors, dim_counts, probes, tables, block_size, seed), k
        )
        pairs = (
            pairs if best_pairs is None else pairs.union(best_pairs)
        ).dropDuplicates(["vector_id", "other_id"])
        best_pairs = materialize(
            top_n_per_group(pairs, ["vector_id"], ["distance", "other_id"], k).drop(
                "list_rank"
            )
        )
        hits = (
            best_pairs.join(F.broadcast(ground_truth), "vector_id")
            .filter("distance <= radius * (1 + 1e-12)")
            .count()
        )
        n_tables = tables.stop
        recall = hits / n_true if n_true else 1.0
        _log.info(
            "%d hash tables, in blocks of %d, find %.3f of the true neighbours.",
            n_tables,
            block_size,
            recall,
        )
        if recall >= target_recall:
            return best_pairs, n_tables, block_size, recall

        rate = _recall_progress(baseline_recall, recall) / (n_tables - baseline_tables)
        table_budget = max(_PLANNED_TABLES - n_tables, _INITIAL_TABLES)
        n_new_tables, new_size = _plan_next_pass(
            rate,
            _recall_progress(recall, target_recall),
            table_budget,
            block_size,
            n_vectors,
        )
        if new_size > block_size:
            baseline_tables = n_tables
            baseline_recall = recall
            block_size = new_size
        tables = range(n_tables, n_tables + n_new_tables)


def _broadcast_probes(vectors: DataFrame, seed: int) -> Broadcast:
    sample = (
        vectors.orderBy(uniform(seed, "vector_id"), "vector_id")
        .limit(NUM_PROBES)
        .toArrow()
    )
    return vectors.sparkSession.sparkContext.broadcast(_group_by_dimension(sample))


def _count_by_dimension(vectors: DataFrame) -> DataFrame:
    """Return, per dimension (``width``), the vector count ``n`` and the count of lower-dimensional vectors ``before``."""
    counts = vectors.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n")
    )
    return materialize(
        counts.withColumn(
            "before", F.sum("n").over(Window.orderBy("width")) - F.col("n")
        )
    )


def _recall_progress(old_recall: float, new_recall: float) -> float:
    """Return the drop in log miss rate, which is additive if each table finds the same fraction of missed neighbours."""
    return math.log1p(-old_recall) - math.log1p(-new_recall)


def _plan_next_pass(
    rate: float, remaining: float, table_budget: int, block_size: int, n_vectors: int
) -> tuple[int, int]:
    """Choose the number of new tables, up to ``table_budget``, and the block size to make the ``remaining`` progress.

    ``rate`` is the progress per table at the current block size. Each hyperplane separates about the same fraction of
    neighbours, so a table's recall is a power of its number of blocks.
    """
    n_blocks = math.ceil(n_vectors / block_size)
    tables_needed = math.ceil(remaining / rate) + 1 if rate > 0 else math.inf
    if tables_needed <= table_budget or n_blocks == 1:
        return min(tables_needed, table_budget), block_size
    table_recall = max(-math.expm1(-rate), 1 / n_blocks)
    required_recall = -math.expm1(-remaining / (table_budget - 1))
    target_blocks = math.floor(
        n_blocks ** (math.log(required_recall) / math.log(table_recall))
    )
    return table_budget, max(block_size, math.ceil(n_vectors / target_blocks))


def _compute_exact_radii(vectors: DataFrame, probes: Broadcast, k: int) -> DataFrame:
    """Compute each probe's neighbour count, up to ``k``, and the ``radius`` enclosing those neighbours, by brute force."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_SIZE):
                for dim, candidates in _group_by_dimension(
                    pa.table(batch.slice(start, BLOCK_SIZE))
                ).items():
                    if dim in probes.value:
                        yield _find_k_nearest(*probes.value[dim], *candidates, k)

    nearest = top_n_per_group(
        vectors.mapInArrow(search_partition, _PAIR_SCHEMA),
        ["vector_id"],
        ["distance", "other_id"],
        k,
    )
    return nearest.groupBy("vector_id").agg(
        F.max("distance").alias("radius"), F.count("*").alias("n_true")
    )


def _blocks(
    vectors: DataFrame,
    dim_counts: DataFrame,
    probes: Broadcast,
    tables: range,
    block_size: int,
    seed: int,
) -> DataFrame:
    """Assign each vector a ``block`` per ``table``. Only IDs and hash codes are sorted; blocks never mix dimensions."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, (ids, matrix) in _group_by_dimension(pa.table(batch)).items():
                sample = (
                    probes.value[dim][1] if dim in probes.value else np.zeros((1, dim))
                )
                for table in tables:
                    hyperplanes = np.random.default_rng([seed, table]).standard_normal(
                        (dim, _HASH_BITS + 1)
                    )
                    projections = matrix @ hyperplanes - np.median(
                        sample @ hyperplanes, axis=0
                    )
                    code = gray_code_rank(projections[:, 1:] > 0)
                    key_arrays = {
                        "table": np.full(len(ids), table),
                        "width": np.full(len(ids), dim),
                    }
                    yield pa.record_batch(
                        key_arrays
                        | {"code": code, "height": projections[:, 0], "vector_id": ids}
                    )

    # An extra projection breaks ties between vectors too close for any hyperplane to separate.
    codes = vectors.mapInArrow(
        hash_vectors,
        "table bigint, width bigint, code bigint, height double, vector_id bigint",
    )
    numbered = add_row_numbers(materialize(codes), codes.columns, "place", start=0)
    index_in_dim = F.col("place") % max(vectors.count(), 1) - F.col("before")
    capped_size = F.expr(
        f"least({block_size}, greatest({BLOCK_SIZE}, {_MAX_BLOCK_ELEMENTS} DIV width))"
    )
    block = F.floor(index_in_dim / F.col("n") * F.ceil(F.col("n") / capped_size)).alias(
        "block"
    )
    return lookup_join(numbered, dim_counts, ["width"]).select(
        "vector_id", "table", "width", block
    )


def gray_code_rank(bits: np.ndarray) -> np.ndarray:
    """Return each row's rank in Gray code order, where consecutive codes, and consecutive prefixes, differ by one bit.

    A block that spans several buckets then holds adjacent buckets, and so more true neighbours.
    """
    return np.logical_xor.accumulate(bits, axis=1) @ (
        1 << np.arange(bits.shape[1])[::-1]
    )


def _find_pairs_in_blocks(vectors: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        (ids_and_matrix,) = _group_by_dimension(block.sort_by("vector_id")).values()
        return pa.table(_find_k_nearest(*ids_and_matrix, *ids_and_matrix, k))

    return _apply_per_block(vectors, blocks, search_block, _PAIR_SCHEMA)


def _apply_per_block(
    vectors: DataFrame,
    blocks: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    block_key = ["table", "width", "block"]
    assignments = blocks.groupBy("vector_id").agg(
        F.collect_list(F.struct(*block_key)).alias("places")
    )
    replicated = vectors.join(assignments, "vector_id").select(
        *vectors.columns, F.inline("places")
    )
    return (
        repartition_by_key(replicated, block_key, blocks.count())
        .groupBy(*block_key)
        .applyInArrow(func, schema)
    )


def _find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Find each query's ``k`` nearest candidates, excluding itself. Select by inner product, then compute exact distances."""
    centre = np.median(candidates, axis=0)
    centred = candidates - centre
    weights = np.vstack([-2 * centred.T, (centred**2).sum(axis=1)])
    augmented_queries = np.column_stack([queries - centre, np.ones(len(queries))])

    def select_nearest(chunk: np.ndarray) -> np.ndarray:
        scores = augmented_queries[chunk] @ weights
        in_id_range = np.flatnonzero(
            ~(
                (candidate_ids < query_ids[chunk].min())
                | (candidate_ids > query_ids[chunk].max())
            )
        )
        rows, positions = np.nonzero(
            query_ids[chunk, None] == candidate_ids[in_id_range]
        )
        scores[rows, in_id_range[positions]] = np.inf
        return _smallest_k_indices(scores, k)

    nearest = np.vstack(
        [
            select_nearest(chunk)
            for chunk in _chunk_rows(np.arange(len(queries)), len(candidates))
        ]
    )
    rows, positions = np.nonzero(query_ids[:, None] != candidate_ids[nearest])
    columns = nearest[rows, positions]
    distances = np.empty(len(rows))
    for chunk in _chunk_rows(np.arange(len(rows)), queries.shape[1]):
        distances[chunk] = np.linalg.norm(
            queries[rows[chunk]] - candidates[columns[chunk]], axis=1
        )
    return pa.record_batch(
        {
            "vector_id": query_ids[rows],
            "other_id": candidate_ids[columns],
            "distance": distances,
        }
    )


def _chunk_rows(row_indices: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    chunk_size = max(_MAX_CHUNK_CELLS // n_columns, 1)
    return (
        row_indices[start : start + chunk_size]
        for start in range(0, len(row_indices), chunk_size)
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values.

    Long rows are first split into short strided lanes. Only the ``k`` lanes with the smallest minima, plus any leftover
    columns, need to be searched.
    """
    n_rows, n_columns = values.shape
    n_lanes = n_columns // _LANE_LENGTH
    if n_columns <= BLOCK_SIZE or n_lanes <= k:
        return np.argpartition(values, min(k, n_columns) - 1, axis=1)[:, :k].copy()
    n_lane_columns = n_lanes * _LANE_LENGTH
    best_lanes = _smallest_k_indices(
        values[:, :n_lane_columns].reshape(n_rows, _LANE_LENGTH, n_lanes).min(axis=1), k
    )
    lane_columns = (best_lanes[:, :, None] + n_lanes * np.arange(_LANE_LENGTH)).reshape(
        n_rows, -1
    )
    columns = np.hstack(
        [lane_columns, np.tile(np.arange(n_lane_columns, n_columns), (n_rows, 1))]
    )
    best = np.argpartition(np.take_along_axis(values, columns, axis=1), k - 1, axis=1)[
        :, :k
    ]
    return np.take_along_axis(columns, best, axis=1)


def _merge_components(
    matrix: np.ndarray, labels: np.ndarray, radius: float
) -> np.ndarray:
    """Map each 0-based component label to the smallest label transitively connected to it by rows within ``radius``.

    Every edge between two components has an endpoint outside the largest one, so only those rows are compared with all
    others. Distances are recomputed directly where rounding error makes the inner-product test inconclusive.
    """
    centred = matrix - np.median(matrix, axis=0)
    component_sizes = np.bincount(labels)
    sq_norms = (centred**2).sum(axis=1)
    roots = np.arange(len(component_sizes))
    for chunk in _chunk_rows(
        np.flatnonzero(labels != component_sizes.argmax()), len(matrix)
    ):
        sq_norm_sums = sq_norms[chunk, None] + sq_norms
        excess = sq_norm_sums - 2 * centred[chunk] @ centred.T - radius * radius
        in_radius = excess <= 0
        is_borderline = np.abs(excess) <= 1e-10 * sq_norm_sums
        for row in np.flatnonzero(is_borderline.any(axis=1)):
            in_radius[row, is_borderline[row]] = (
                np.linalg.norm(matrix[is_borderline[row]] - matrix[chunk[row]], axis=1)
                <= radius
            )
        rows, columns = np.nonzero(
            in_radius & (roots[labels[chunk], None] != roots[labels])
        )
        roots = union_find(roots, labels[chunk[rows]], labels[columns])
    return roots


def _group_by_dimension(table: pa.Table) -> VectorsByDimension:
    ids = table["vector_id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    groups = {}
    for dim in np.unique(dims).tolist():
        values = vectors.filter(dims == dim).flatten().to_numpy()
        groups[dim] = ids[dims == dim], values.astype(float).reshape(-1, dim)
    return groups
