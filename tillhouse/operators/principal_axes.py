"""Principal component analysis (PCA) of one-hot encoded rows, by subspace iteration on the sparse indicators.

The covariance matrix is never formed. A few trial vectors are stored as a table with one row per indicator, and each
iteration multiplies them by the covariance: a join and a sum project each distinct row, and a second sum aggregates the
projections by indicator. Only the Gram matrix is collected to the driver, regardless of the number of indicators.

The next iteration searches the span of the current Ritz vectors, their residuals and their previous steps (LOBPCG;
Knyazev, 2001), which converges quickly even when eigenvalues are nearly equal.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import literal_array, materialize
from tillhouse.functions.chance import DEFAULT_SEED, uniform
from tillhouse.operators.joins import lookup_join, salted_join

# An axis has converged once its residual norm is below this fraction of its variance.
TOLERANCE = 5e-4

_OVERSAMPLING_DIRECTIONS = 5
# Residuals and variances below these thresholds are treated as rounding error.
_RESIDUAL_NOISE, _VARIANCE_NOISE = 1e-7, 1e-14


@dataclass(frozen=True)
class PrincipalAxes:
    """Orthonormal axes in descending order of ``variances``. A missing or zero-variance axis is all zeros.

    ``loadings`` holds each indicator's ``index``, its ``share`` of the rows, and its loading per axis in ``directions``.
    ``points`` holds the distinct ``indexes`` that were fitted.
    """

    points: DataFrame
    loadings: DataFrame
    variances: list[float]
    total_variance: float

    def explained(self) -> list[float]:
        """Return each axis's explained variance ratio, or 0 if the total variance is 0."""
        return [variance / (self.total_variance or 1) for variance in self.variances]

    def describe(self) -> DataFrame:
        """Return the ``loading`` and ``correlation`` for each 1-based ``axis`` and indicator ``index``.

        The correlation is 0 if the indicator or the axis has zero variance.
        """
        exploded = self.loadings.select(
            "index", "share", F.posexplode("directions").alias("place", "loading")
        )
        variance = F.get(literal_array(self.variances, "double"), "place")
        share = F.col("share")
        correlation = F.coalesce(
            F.col("loading") * F.sqrt(F.try_divide(variance, share * (1 - share))),
            F.lit(0.0),
        )
        return exploded.select(
            (F.col("place") + 1).alias("axis"),
            "index",
            "loading",
            correlation.alias("correlation"),
        )

    def place(self, output_cols: Sequence[str]) -> DataFrame:
        """Return the distinct fitted ``indexes`` with their mean-centred coordinates."""
        mean_exprs = [
            F.sum(F.col("directions")[axis] * F.col("share"))
            for axis in range(len(output_cols))
        ]
        means = self.loadings.agg(*mean_exprs).fillna(0).first()
        coordinates = [
            (F.col("sums")[axis] - means[axis]).alias(name)
            for axis, name in enumerate(output_cols)
        ]
        return materialize(
            _project_points(self.points, self.loadings, len(output_cols)).select(
                "indexes", *coordinates
            )
        )

    def project(
        self, df: DataFrame, output_cols: Sequence[str], salt_cols: Sequence[str]
    ) -> DataFrame:
        """Add mean-centred coordinates to the fitted rows, salting the join on ``salt_cols`` to avoid skew."""
        return salted_join(df, self.place(output_cols), ["indexes"], salt_cols)


def fit_principal_axes(
    df: DataFrame,
    n_axes: int = 2,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> PrincipalAxes:
    """Fit the top principal axes on all rows. The ``indexes`` column must be in the ``Indicators.encode`` format."""
    counts = materialize(df.groupBy("indexes").count())
    points = counts.select(
        "indexes",
        (F.col("count") / (counts.agg(F.sum("count")).first()[0] or 1)).alias("weight"),
    )
    n_ritz = n_axes + _OVERSAMPLING_DIRECTIONS
    subspace_dim = 3 * n_ritz
    # Sum integer counts so that an indicator set in every row gets a share of exactly 1.
    shares = (
        _cells(counts)
        .filter("index >= 0")
        .groupBy("index")
        .agg(F.sum("count").alias("n"))
    )
    shares = shares.select(
        "index", (F.col("n") / counts.agg(F.sum("count")).scalar()).alias("share")
    )
    variance = F.col("share") * (1 - F.col("share"))
    random_init = F.transform(
        F.sequence(F.lit(1), F.lit(subspace_dim)),
        lambda i: (uniform(seed, "index", i) - 0.5) * variance,
    )
    trial_df = materialize(shares.withColumn("directions", random_init))
    total_variance = trial_df.agg(F.sum(variance)).first()[0] or 0.0
    while True:
        products_df = materialize(
            _multiply_by_second_moments(points, trial_df, subspace_dim)
        )
        variances, ritz_vectors, residuals, residual_norms = _rayleigh_ritz(
            _compute_gram_matrix(products_df, 2 * subspace_dim + 1), n_ritz
        )
        if (residual_norms <= tolerance * variances + _RESIDUAL_NOISE)[:n_axes].all():
            loadings = _normalize_signs(
                materialize(_combine_directions(products_df, ritz_vectors[:, :n_axes])),
                n_axes,
            )
            return PrincipalAxes(
                points, loadings, variances[:n_axes].tolist(), total_variance
            )
        steps = np.where(
            np.arange(len(ritz_vectors))[:, None] < n_ritz, 0, ritz_vectors
        )
        trial_df = materialize(
            _combine_directions(
                products_df, np.hstack([ritz_vectors, residuals, steps])
            )
        )


def _normalize_signs(loadings: DataFrame, n_axes: int) -> DataFrame:
    """Align each axis's sign with a fixed random vector, so that rounding error cannot flip it."""
    axes = [F.col("directions")[axis] for axis in range(n_axes)]
    needs_flip = loadings.agg(
        *(F.sum(axis * uniform("side", "index")) < 0 for axis in axes)
    ).first()
    aligned_axes = [
        -axis if flip else axis for axis, flip in zip(axes, needs_flip, strict=True)
    ]
    return loadings.withColumn("directions", F.array(*aligned_axes))


def _cells(points: DataFrame) -> DataFrame:
    return points.withColumn(
        "index", F.explode_outer(F.filter("indexes", lambda index: index >= 0))
    )


def _sum_arrays(array_col: str, length: int, weight: Column) -> Column:
    return F.array(
        *(
            F.coalesce(F.sum(F.col(array_col)[i] * weight), F.lit(0.0))
            for i in range(length)
        )
    )


def _project_points(
    points: DataFrame, directions_df: DataFrame, n_directions: int
) -> DataFrame:
    """Project each point onto the directions, returning its uncentred coordinates as ``sums``."""
    joined = lookup_join(
        _cells(points), directions_df.select("index", "directions"), ["index"], "left"
    )
    return joined.groupBy("indexes", "weight").agg(
        _sum_arrays("directions", n_directions, F.lit(1)).alias("sums")
    )


def _multiply_by_second_moments(
    points: DataFrame, trial_df: DataFrame, subspace_dim: int
) -> DataFrame:
    """Return ``columns`` per indicator: the trial vectors, their products with the second-moment matrix, and its share."""
    exploded = _cells(_project_points(points, trial_df, subspace_dim))
    products = exploded.groupBy("index").agg(
        _sum_arrays("sums", subspace_dim, F.col("weight")).alias("products")
    )
    columns = F.concat("directions", "products", F.array("share")).alias("columns")
    return trial_df.join(products, "index").select("index", "share", columns)


def _compute_gram_matrix(products_df: DataFrame, size: int) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            matrix = batch["columns"].flatten().to_numpy().reshape(-1, size)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    partial_grams = products_df.select("columns").mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    flat_indices, sums = (
        column.to_numpy()
        for column in partial_grams.groupBy("cell").sum("product").toArrow().columns
    )
    return np.bincount(flat_indices, sums, size * size).reshape(size, size)


def _rayleigh_ritz(gram: np.ndarray, n_ritz: int) -> tuple[np.ndarray, ...]:
    """Return the largest Ritz values (variances) in the trial subspace, their vectors, residuals and residual norms.

    Vectors and residuals are expressed as coefficients of the ``columns`` from which ``gram`` was computed.
    """
    subspace_dim = len(gram) // 2
    identity = np.eye(len(gram))
    directions = identity[:, :subspace_dim]
    # The covariance is the second-moment matrix minus the outer product of the means (the shares).
    cov_products = identity[:, subspace_dim:-1] - np.outer(
        identity[:, -1], gram[-1, :subspace_dim]
    )
    norms = np.sqrt(gram.diagonal()[:subspace_dim])
    scales = np.divide(1, norms, out=np.zeros(subspace_dim), where=norms > 0)
    gram_eigvals, eigvecs = np.linalg.eigh(
        gram[:subspace_dim, :subspace_dim] * np.outer(scales, scales)
    )
    is_independent = gram_eigvals > 1e-8
    basis = (
        scales[:, None]
        * eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
    )
    ritz_values, eigvecs = np.linalg.eigh(
        basis.T @ directions.T @ gram @ cov_products @ basis
    )

    leading = np.flatnonzero(ritz_values > _VARIANCE_NOISE)[::-1][:n_ritz]
    variances = np.zeros(n_ritz)
    weights = np.zeros((subspace_dim, n_ritz))
    variances[: len(leading)], weights[:, : len(leading)] = (
        ritz_values[leading],
        basis @ eigvecs[:, leading],
    )
    residuals = cov_products @ weights - directions @ weights * variances
    return (
        variances,
        directions @ weights,
        residuals,
        np.sqrt(np.abs((residuals.T @ gram @ residuals).diagonal())),
    )


def _combine_directions(products_df: DataFrame, weights: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def combine(columns: pa.Array) -> pa.Array:
        matrix = columns.flatten().to_numpy().reshape(-1, len(weights)) @ weights
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), weights.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return products_df.select("index", "share", combine("columns").alias("directions"))
