"""PCA whitening of integer embeddings, with the covariance matrix computed exactly up to the eigendecomposition.

Each task shifts every dimension of a block of vectors to a minimum of 0 and packs each bit plane across rows into
64-bit words. The dot product of two dimensions is then a sum of popcounts of ANDed planes, each weighted by a power of
two. Aggregation in Spark and mean-centering both use integer arithmetic, so no precision is lost to row order or to a
mean that is much larger than the standard deviation.

The operators read an integer array column ``vector`` with no null elements. Shorter vectors are treated as
zero-padded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.batches import lengths_to_offsets

_ROWS_PER_BLOCK = 8192
_WORDS_PER_STEP = 1 << 17
# Partial sums are split into digits of this many bits, so Spark can aggregate arbitrarily large values without overflow.
_DIGIT_BITS = 32
_DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class WhiteningModel:
    """Principal components fitted to ``n`` vectors with per-dimension totals ``sums``.

    ``axes`` has one unit-length column per component, in descending order of ``variances``. Each column's sign is
    chosen so that its largest-magnitude entry is positive. Variances within rounding error of zero are set to 0.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component, or zeros if the total variance is 0."""
        return (self.variances / (self.total_variance or 1)).tolist()

    def project(self, vectors: pa.Array) -> np.ndarray:
        """Center the vectors and project them onto the components, scaled to unit variance (0 if the variance is 0)."""
        means = [Fraction(total, self.n) for total in self.sums]
        rounded_means = np.array(means, float)
        rounding_errors = np.array(
            [mean - Fraction(float(mean)) for mean in means], float
        )
        scales = np.divide(
            1,
            np.sqrt(self.variances),
            out=np.zeros_like(self.variances),
            where=self.variances > 0,
        )
        return (
            _to_padded_matrix(vectors, len(self.sums)) - rounded_means - rounding_errors
        ) @ (self.axes * scales)

    def deviation(self) -> Column:
        """Return each vector's squared distance from the mean, multiplied by n squared, as an exact scale-0 decimal.

        The value grows quadratically with n and would overflow int64 at a few million vectors. It is null if it
        exceeds 38 digits.
        """
        n = self.n
        mean_floors, remainders = (
            np.array([divmod(total, n) for total in self.sums], object).reshape(-1, 2).T
        )

        def compute_deviations(vectors: pa.Array) -> pa.Array:
            matrix = _to_padded_matrix(vectors, len(mean_floors))
            max_abs_delta = max(
                int(matrix.max(initial=0)), -int(matrix.min(initial=0))
            ) + np.abs(mean_floors).max(initial=0)
            dtype = (
                np.int64
                if len(mean_floors) * max_abs_delta * max(max_abs_delta, n) < 2**63
                else object
            )
            deltas = matrix.astype(dtype) - mean_floors.astype(dtype)
            # Expand the square so that n multiplies only two sums per vector, after they are cast to Python integers.
            squares, cross_terms = (
                (deltas * factor).sum(axis=1).astype(object)
                for factor in (deltas, remainders.astype(dtype))
            )
            deviations = (
                n * n * squares - 2 * n * cross_terms + (remainders * remainders).sum()
            )
            null_mask = (
                deviations >= 10**_DECIMAL_DIGITS
            ) | vectors.is_null().to_numpy(zero_copy_only=False)
            return pa.array(
                np.where(null_mask, None, deviations).tolist(),
                pa.decimal128(_DECIMAL_DIGITS),
            )

        return F.arrow_udf(compute_deviations, f"decimal({_DECIMAL_DIGITS}, 0)")(
            "vector"
        )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize the distinct non-null ``vector`` values, so that duplicates don't bias the components."""
    return materialize(
        vectors.select("vector").filter(F.col("vector").isNotNull()).distinct()
    )


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components to the non-null vectors, using the population covariance.

    There is at most one component per dimension, and all are kept by default. Only the scatter matrix is collected to
    the driver. Components with equal variance get an arbitrary orthogonal basis. Empty input yields no components.
    """
    scatter = compute_scatter_matrix(vectors)
    n, sums = scatter[0, 0], scatter[0, 1:]
    if not len(sums):
        return WhiteningModel(n, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    scaled_covariance = n * scatter[1:, 1:] - np.outer(sums, sums)
    variances, axes = np.linalg.eigh((scaled_covariance / n**2).astype(float))
    variances[variances <= variances[-1] * len(sums) * np.finfo(float).eps] = 0
    variances = variances[::-1][:n_components]
    axes = axes[:, ::-1][:, :n_components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    return WhiteningModel(
        n, sums.tolist(), axes, variances, scaled_covariance.trace() / n**2
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` array column with one coordinate per component, or null if the vector is null.

    Dimensions beyond those the model was fitted on are ignored.
    """

    def project_batch(batch: pa.Array) -> pa.Array:
        projected = model.project(batch)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.full(len(batch), projected.shape[1])),
            projected.ravel(),
        )

    whitened = F.arrow_udf(project_batch, "array<double>")("vector")
    return vectors.withColumn("whitened", F.when(F.col("vector").isNotNull(), whitened))


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    Null vectors are ignored. Zero-variance components can't be scaled to 1, so they are compared against 0.
    """
    size = len(model.variances) + 1

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            whitened = np.insert(
                model.project(batch["vector"].drop_null()), 0, 1, axis=1
            )
            products += whitened.T @ whitened
        yield pa.record_batch(
            {"cell": np.arange(size * size), "product": products.ravel()}
        )

    partial_sums_df = vectors.select("vector").mapInArrow(
        compute_partition_moments, "cell bigint, product double"
    )
    flat_indices, totals = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("cell").sum("product").toArrow().columns
    )
    sums = np.bincount(flat_indices, totals, size * size).reshape(size, size)
    means = sums / max(sums[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.diag(model.variances > 0)).max(initial=0))


def compute_scatter_matrix(vectors: DataFrame) -> np.ndarray:
    """Compute the uncentered scatter matrix (sum of outer products) of the non-null vectors, as Python integers.

    Each vector is augmented with a leading 1, so row 0 holds the vector count followed by the per-dimension sums.
    """

    def compute_partition_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            non_null_vectors = batch["vector"].drop_null()
            for start in range(0, len(non_null_vectors), _ROWS_PER_BLOCK):
                block_scatter = bit_sliced_scatter(
                    _to_padded_matrix(non_null_vectors[start : start + _ROWS_PER_BLOCK])
                )
                smaller, total = sorted([block_scatter, total], key=len)
                total[: len(smaller), : len(smaller)] += smaller
        yield from _to_digit_batches(total)

    partial_sums_df = vectors.select("vector").mapInArrow(
        compute_partition_scatter, "i bigint, j bigint, shift bigint, digit bigint"
    )
    digit_sums = partial_sums_df.groupBy("i", "j", "shift").sum("digit").toArrow()
    rows, columns, shifts, digits = (column.to_numpy() for column in digit_sums.columns)
    upper_triangle = np.zeros((columns.max(initial=0) + 1,) * 2, object)
    np.add.at(
        upper_triangle, (rows, columns), digits.astype(object) << shifts.astype(object)
    )
    return upper_triangle + np.triu(upper_triangle, 1).T


def bit_sliced_scatter(block: np.ndarray) -> np.ndarray:
    """Compute the same matrix as ``compute_scatter_matrix`` for a local int64 array of one to a few million rows.

    Each dimension stores only the bit planes it uses, so a large outlier adds work only for its own dimension.
    """
    minimums = block.min(axis=0)
    planes = _to_bit_planes(np.insert((block - minimums).view(np.uint64), 0, 1, axis=1))
    width = block.shape[1] + 1
    shifted_scatter = np.zeros((width, width), object)
    bit_pairs = sorted(combinations_with_replacement(planes, 2), key=sum)
    for digit_index, pairs in groupby(bit_pairs, lambda bits: sum(bits) // _DIGIT_BITS):
        same_bit_sums, cross_bit_sums = np.zeros((2, width, width), np.int64)
        for low_bit, high_bit in pairs:
            (rows, left), (columns, right) = planes[low_bit], planes[high_bit]
            weighted_counts = (
                _and_popcounts(left, right).astype(np.int64)
                << (low_bit + high_bit) % _DIGIT_BITS
            )
            (same_bit_sums if low_bit == high_bit else cross_bit_sums)[
                np.ix_(rows, columns)
            ] += weighted_counts
        shifted_scatter += (same_bit_sums + cross_bit_sums + cross_bit_sums.T).astype(
            object
        ) << digit_index * _DIGIT_BITS

    shifts = np.insert(minimums, 0, 0).astype(object)
    cross_terms = np.outer(shifts, shifted_scatter[0])
    return (
        shifted_scatter
        + cross_terms
        + cross_terms.T
        + len(block) * np.outer(shifts, shifts)
    )


def _to_bit_planes(values: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each bit position in use to the dimensions that use it and their bit planes, packed 64 vectors per word."""
    by_dimension = np.zeros(
        (values.shape[1], -(-len(values) // 64) * 64), np.min_scalar_type(values.max())
    )
    by_dimension[:, : len(values)] = values.T
    used_bits = np.bitwise_or.reduce(by_dimension, axis=1)
    planes = {}
    for bit in range(int(used_bits.max()).bit_length()):
        if len(dimensions := np.flatnonzero((used_bits >> bit) & 1)):
            planes[bit] = dimensions, np.packbits(
                (by_dimension[dimensions] >> bit) & 1 == 1, axis=1
            ).view(np.uint64)
    return planes


def _and_popcounts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the popcount of each ``left`` row ANDed with each ``right`` row, in chunks that fit the CPU cache."""
    chunk_size = max(_WORDS_PER_STEP // right.size, 1)
    popcounts = (
        np.bitwise_count(left[start : start + chunk_size, None] & right)
        for start in range(0, len(left), chunk_size)
    )
    return np.vstack([counts.sum(axis=2, dtype=np.int32) for counts in popcounts])


def _to_digit_batches(scatter: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle as one record batch per digit position. Each digit carries the sign of its entry."""
    rows, columns = np.triu_indices(len(scatter))
    signs = np.sign(scatter[rows, columns])
    remaining = np.abs(scatter[rows, columns])
    shift = 0
    while remaining.any():
        digits = (signs * (remaining % (1 << _DIGIT_BITS))).astype(np.int64)
        yield pa.record_batch(
            {
                "i": rows,
                "j": columns,
                "shift": np.full(len(rows), shift),
                "digit": digits,
            }
        )
        remaining = remaining >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded or truncated to ``width`` columns (default: the longest vector)."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
