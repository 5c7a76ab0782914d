"""Toxicity grading using cumulative-link ordinal regression on sparse word features.

A single weight vector maps each text to a latent score, and ordered thresholds divide that scale into grades:
P(grade > k) = sigmoid(latent - threshold[k]).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.fitting import minimize, sample_labels, sigmoid
from tillhouse.llm.word_features import (
    SparseRows,
    sparse_features_column,
    build_feature_matrix,
    select_top_features,
    find_discriminative_features,
)

MAX_EXAMPLES = 40_000
MAX_FEATURES = 4096
REGULARIZATION_STRENGTH = 0.02
FLAGGED_GRADES = 3

_REWEIGHTING_ITERATIONS = 4
_ABUSIVE_WEIGHT = 1.0


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ``weights`` for hashed ``features`` and ``thresholds`` between the ascending ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        latent = build_feature_matrix(texts, self.features).times(self.weights)
        exceedance_probs = sigmoid(latent[:, None] - self.thresholds)
        is_toxic_threshold = (self.grades[:-1] <= 0) & (self.grades[1:] > 0)
        fields = {
            "severity": self.grades[0]
            + (exceedance_probs * np.diff(self.grades)).sum(axis=1),
            "grade": self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(np.int32),
            "toxic_probability": (exceedance_probs * is_toxic_threshold).sum(axis=1)
            + (self.grades[0] > 0),
        }
        return pa.record_batch(fields).to_struct_array()


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    reg_strength: float = REGULARIZATION_STRENGTH,
    flagged_grades: int = FLAGGED_GRADES,
) -> SeverityModel:
    """Train a model on up to ``max_examples`` rows of ``labels`` (``doc_id`` and an integer ``grade``, 0 = non-toxic).

    Any number of grades is supported. Feature selection runs in Spark and keeps the ``max_features`` words and stems
    most associated with texts above the lowest grade; only those are collected to the driver. Identical texts are
    deduplicated, keeping the highest grade. With a single grade the model always predicts that grade, and with no
    labels it predicts 0.

    Binary labels (only 0 and 1) carry no severity information. In that case an initial fit identifies the abusive
    words, and flagged texts are quantile-binned into grades 1 to ``flagged_grades`` by their distinct count of them.
    """
    sample_df = sample_labels(labels, documents, max_examples)
    grade_counts = dict(sample_df.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return SeverityModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0),
            np.array(list(grade_counts) or [0]),
        )
    labeled_df = documents.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    binary_labeled_df = labeled_df.withColumn(
        "marked", F.col("grade") > min(grade_counts)
    )
    feature_scores_df = find_discriminative_features(
        binary_labeled_df,
        marked_share=1 - grade_counts[min(grade_counts)] / sum(grade_counts.values()),
    )
    features = select_top_features(
        feature_scores_df.filter("surprise > 0"), max_features
    )
    examples = (
        labeled_df.select(
            F.xxhash64("text").alias("text_hash"),
            "grade",
            sparse_features_column(features).alias("entries"),
        )
        .groupBy("text_hash")
        .agg(F.max("grade").alias("grade"), F.first("entries").alias("entries"))
        .orderBy("text_hash")
        .limit(max_examples)
        .toArrow()
    )
    matrix = SparseRows.collected(examples["entries"], len(features))
    targets = examples["grade"].to_numpy()
    if set(targets) == {0, 1}:
        targets = _flags_to_grades(matrix, targets, flagged_grades, reg_strength)
    grades, ranks = np.unique(targets, return_inverse=True)
    return SeverityModel(
        features, *fit_cumulative_link(matrix, ranks, reg_strength), grades
    )


def score_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxic_probability`` (P(grade > 0)) columns.

    Predictions depend only on the text. Text containing none of the model's features, including null or empty text,
    has a latent score of 0.
    """
    prediction_col = unique_column_name(documents, "prediction")
    prediction = apply_text_udf(
        model.predict, "severity double, grade int, toxic_probability double"
    )
    fields = {
        name: F.col(prediction_col)[name]
        for name in ("severity", "grade", "toxic_probability")
    }
    return (
        documents.withColumn(prediction_col, prediction)
        .withColumns(fields)
        .drop(prediction_col)
    )


def fit_cumulative_link(
    matrix: SparseRows, ranks: np.ndarray, reg_strength: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the shared weights and ascending thresholds to ``ranks``, the zero-based grade indices.

    Uses iteratively reweighted ridge regularization, dividing each weight's penalty by its previous magnitude. This
    approximates the lasso and suppresses benign words that appear in toxic texts only by chance.
    """
    n_features = matrix.shape[1]
    n_thresholds = ranks.max()
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)
    weights, gaps, scale = (
        np.zeros(n_features),
        np.zeros(n_thresholds),
        np.ones(n_features),
    )
    for _ in range(_REWEIGHTING_ITERATIONS):

        def objective(
            params: np.ndarray, scale: np.ndarray = scale
        ) -> tuple[float, np.ndarray]:
            scaled_weights = params[:n_features]
            gaps = params[n_features:]
            loss, grad_latent, grad_gaps = ordinal_loss(
                matrix.times(scaled_weights * scale), gaps, ranks
            )
            gradient = np.append(
                matrix.transposed_times(grad_latent) * scale
                + reg_strength * scaled_weights,
                grad_gaps,
            )
            return loss + reg_strength * scaled_weights @ scaled_weights / 2, gradient

        params = minimize(objective, np.append(weights / scale, gaps))
        weights, gaps = params[:n_features] * scale, params[n_features:]
        scale = np.sqrt(np.abs(weights)) + 1e-6
    return weights, _gaps_to_thresholds(gaps)


def ordinal_loss(
    latent: np.ndarray, gaps: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``ranks`` and its gradients with respect to ``latent`` and ``gaps``.

    ``gaps`` holds the first threshold followed by the logs of the increments between consecutive thresholds. This
    parameterization keeps the thresholds ordered.
    """
    edges = np.concatenate([[-np.inf], _gaps_to_thresholds(gaps), [np.inf]])
    lower = edges[ranks] - latent
    upper = edges[ranks + 1] - latent
    widths = np.diff(edges)[ranks]
    loss = (
        np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(-np.expm1(-widths))
    ).sum()
    width_term = np.exp(-widths) / -np.expm1(-widths)
    grad_lower = sigmoid(lower) + width_term
    grad_upper = -sigmoid(-upper) - width_term
    grad_edges = np.bincount(ranks, grad_lower, len(edges)) + np.bincount(
        ranks + 1, grad_upper, len(edges)
    )
    grad_increments = np.cumsum(grad_edges[-2:0:-1])[::-1]
    return (
        loss,
        -grad_lower - grad_upper,
        grad_increments * np.append(1, np.diff(edges[1:-1])),
    )


def _flags_to_grades(
    matrix: SparseRows, flags: np.ndarray, n_grades: int, reg_strength: float
) -> np.ndarray:
    weights, _ = fit_cumulative_link(matrix, flags, reg_strength)
    abusive_counts = np.bincount(
        matrix.rows, weights[matrix.columns] > _ABUSIVE_WEIGHT, len(flags)
    )
    return flags * (
        1
        + np.searchsorted(
            np.quantile(abusive_counts[flags > 0], np.arange(1, n_grades) / n_grades),
            abusive_counts,
        )
    )


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(gaps[0], np.exp(gaps[1:].clip(-20, 20))))
