"""Exact top-k inner product search over integer vectors, using Fagin's threshold algorithm."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions import ColumnOrName, as_column
from tillhouse.operators.ranking import top_n_per_group

TOP_K = 10
SCALE = 1024
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4096

_ROWS_PER_STEP = 512
_MAX_SCORE = np.iinfo(np.int64).max
_EMPTY_SCORE = np.iinfo(np.int64).min


def quantize(vector: ColumnOrName, scale: int = SCALE) -> Column:
    """Quantize each component x to floor(scale * x).

    Returns null if the vector is null or contains a null or non-finite component.
    """
    components = as_column(vector).cast("array<double>")
    all_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = TOP_K,
    candidate_block: int = CANDIDATE_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array column ``vector``; other columns are ignored. Ties are broken by
    the smaller ID, and a query never matches its own ID. Rows with a null ID, vector or component are dropped, and
    duplicate rows count once. Shorter vectors are zero-padded. Scores that would overflow int64 are clamped.

    Every query block is paired with every candidate block, and each pair emits only its local top ``k`` per query.
    """
    queries, n_query_blocks = _assign_blocks(queries, "query_block", query_block)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidate_block
    )
    queries = queries.withColumn(
        "candidate_block",
        F.explode(F.sequence(F.lit(0), F.lit(n_candidate_blocks - 1))),
    )
    candidates = candidates.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_ids = query_table["vec_id"].to_numpy()
        result = ThresholdSearch(
            query_ids,
            _to_matrix(query_table),
            candidate_table["vec_id"].to_numpy(),
            _to_matrix(candidate_table),
            k,
        ).run()
        is_filled = result.scores != _EMPTY_SCORE
        columns = [
            np.repeat(query_ids, is_filled.sum(axis=1)),
            result.ids[is_filled],
            result.scores[is_filled],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    block_keys = ["query_block", "candidate_block"]
    block_pairs = queries.groupBy(*block_keys).cogroup(candidates.groupBy(*block_keys))
    local_top_k_df = block_pairs.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked_df = top_n_per_group(
        local_top_k_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class ThresholdSearch:
    """Fagin's threshold algorithm over one candidate block, vectorized across queries.

    Candidates are sorted once per dimension. Each sorted list is scanned inward from both ends, since a negative
    query component favors low values, and each newly seen candidate is fully scored. The values at the current depth
    give an upper bound on the score of any unseen candidate. A query terminates once that bound is strictly below
    its k-th score, because a candidate with an equal score could still win the tie-break on ID.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ):
        n_dims = min(queries.shape[1], vectors.shape[1])
        dtype = _select_exact_dtype(queries, vectors, n_dims)
        self._query_ids = query_ids
        self._queries = queries[:, :n_dims].astype(dtype)
        self._candidate_ids = ids
        self._vectors = vectors[:, :n_dims].astype(dtype)
        self._lists = np.argsort(vectors[:, :n_dims], axis=0)
        self.ids = np.full((len(queries), k), _MAX_SCORE)
        self.scores = np.full((len(queries), k), _EMPTY_SCORE)
        self.n_scored = 0

    def run(self) -> "ThresholdSearch":
        """Populate ``ids`` and ``scores`` in rank order, counting the inner products computed in ``n_scored``."""
        n_candidates, n_dims = self._vectors.shape
        depths = np.minimum(np.arange(n_candidates), np.arange(n_candidates)[::-1])
        first_seen_depth = np.full(n_candidates, n_candidates)
        np.minimum.at(first_seen_depth, self._lists.ravel(), np.repeat(depths, n_dims))
        access_order = np.argsort(first_seen_depth)

        active_queries = np.arange(len(self._queries))
        n_seen = 0
        while len(active_queries) and n_seen < n_candidates:
            batch_size = min(max(n_seen, self.ids.shape[1]), _ROWS_PER_STEP)
            self._score(active_queries, access_order[n_seen : n_seen + batch_size])
            n_seen += batch_size
            if n_seen < n_candidates:
                active_queries = active_queries[
                    self._bound(active_queries, first_seen_depth[access_order[n_seen]])
                    >= self.scores[active_queries, -1]
                ]
        return self

    def _bound(self, active_queries: np.ndarray, depth: int) -> np.ndarray:
        low, high = np.take_along_axis(
            self._vectors, self._lists[[depth, -1 - depth]], axis=0
        )
        queries = self._queries[active_queries]
        return _to_int64_scores(np.maximum(queries * low, queries * high).sum(axis=1))

    def _score(self, active_queries: np.ndarray, candidate_indices: np.ndarray) -> None:
        scores = _to_int64_scores(
            self._queries[active_queries] @ self._vectors[candidate_indices].T
        )
        ids = self._candidate_ids[candidate_indices]
        self.n_scored += scores.size
        kth_score = self.scores[active_queries, -1:]
        kth_id = self.ids[active_queries, -1:]
        outranks_kth = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        rows, columns = np.nonzero(
            outranks_kth & (ids != self._query_ids[active_queries, None])
        )

        updated_queries = np.unique(active_queries[rows])
        k = self.ids.shape[1]
        query_indices = np.append(np.repeat(updated_queries, k), active_queries[rows])
        scores = np.append(self.scores[updated_queries], scores[rows, columns])
        ids = np.append(self.ids[updated_queries], ids[columns])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k_indices],
            ids[top_k_indices],
        )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = (
        materialize(typed_df.distinct())
        .dropna()
        .filter(F.forall("vector", lambda x: x.isNotNull()))
    )
    n_blocks = max(1, math.ceil(valid_df.count() / block_size))
    return (
        valid_df.withColumn(
            block_col,
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int"),
        ),
        n_blocks,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray, n_dims: int) -> type:
    """Return the fastest dtype that can compute every inner product without rounding or overflow."""
    max_abs_score = n_dims * math.prod(
        max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        for matrix in (queries, vectors)
    )
    return (
        np.float64
        if max_abs_score < 2**53
        else np.int64 if max_abs_score <= _MAX_SCORE else object
    )


def _to_int64_scores(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(-_MAX_SCORE, _MAX_SCORE) if products.dtype == object else products
    ).astype(np.int64)
