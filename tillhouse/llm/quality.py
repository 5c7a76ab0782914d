"""Rank documents by quality with a Bradley-Terry model and reject those below a score quantile.

A text's strength is a linear function of its surface statistics and discriminative word features. Given two texts,
the first is preferred with probability sigmoid(first strength - second strength).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions import ColumnOrName
from tillhouse.functions.chance import DEFAULT_SEED
from tillhouse.llm.batches import flatten_bytes, apply_text_udf, iter_chunks
from tillhouse.llm.columns import unique_column_name
from tillhouse.llm.fitting import WordBatch, minimize, mix, sample_labels, sigmoid
from tillhouse.llm.word_features import (
    SparseRows,
    sparse_features_column,
    build_feature_matrix,
    select_top_features,
    find_discriminative_features,
)

MAX_EXAMPLES = 30_000
MAX_PAIRS = 200_000
MAX_WORDS = 512
PAIRS_PER_EXAMPLE = 6
L2_PENALTY = 1.0
PASS_SCORE = 0.3

# Strengths are quantized and the features bound their range, so their exact histogram is small.
_QUANTIZATION_SCALE = 1000
# Minimum absolute z-score for a word to become a feature. All word features share one scale.
_MIN_SURPRISE = 4
_WORD_FEATURE_SCALE = 0.25

_BYTE_GROUPS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"<>[]{}=/\\_",
    b"#$%&*+@^`~",
    b"|",
)
_N_FEATURES = 2 * (len(_BYTE_GROUPS) + 8) + 2
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with ``weights`` for ``text_features`` and hashed ``words``, and intercept ``offset``.

    A text with strength 0 has even odds of being preferred. ``reject_share`` is the fraction of training texts that
    lost most of their comparisons, and serves as the cutoff quantile for a similar corpus.
    """

    words: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    reject_share: float = 0.0

    def strength(self, text: ColumnOrName = "text") -> Column:
        """Return the strength of a text, rounded to three decimals. The result depends only on the text."""

        def predict_strengths(texts: pa.Array) -> pa.Array:
            raw_strengths = (
                _compute_strengths(
                    text_features(texts),
                    build_feature_matrix(texts, self.words),
                    self.weights,
                )
                + self.offset
            )
            return pa.array(
                np.rint(raw_strengths * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
            )

        return apply_text_udf(predict_strengths, "double", text)


def preferences_from_grades(
    labels: DataFrame,
    documents: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from at most ``max_examples`` labels (``doc_id``, ``grade``).

    Each example is paired with ``PAIRS_PER_EXAMPLE`` random examples of a different grade, and the higher grade wins.
    """
    sample = sample_labels(labels, documents, max_examples).toArrow().sort_by("doc_id")
    doc_ids = sample["doc_id"].to_numpy().astype(np.int64)
    grades = sample["grade"].to_numpy()
    rng = np.random.default_rng(seed)
    pairs = [np.zeros((2, 0), np.int64)]
    for grade in np.unique(grades):
        anchors = np.repeat(np.flatnonzero(grades == grade), PAIRS_PER_EXAMPLE)
        candidates = np.flatnonzero(grades != grade)
        if len(candidates):
            opponents = rng.choice(candidates, len(anchors))
            pairs.append(
                doc_ids[
                    np.where(
                        grade > grades[opponents],
                        [anchors, opponents],
                        [opponents, anchors],
                    )
                ]
            )
    return labels.sparkSession.createDataFrame(
        pa.table(list(np.hstack(pairs)), ["winner_id", "loser_id"])
    )


def train_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    max_words: int = MAX_WORDS,
    l2_penalty: float = L2_PENALTY,
) -> Ranker:
    """Train a ranker on at most ``max_pairs`` of the ``preferences`` (``winner_id``, ``loser_id``), sampled by hash.

    Feature selection runs first in Spark, picking up to ``max_words`` words and stems that distinguish texts that win
    most comparisons from the rest. Pairs with a null or unknown id are ignored, and documents are deduplicated by id.
    If no usable pair remains, the ranker gives every text strength 0.
    """
    id_columns = ["winner_id", "loser_id"]
    pairs = (
        preferences.select(*id_columns)
        .dropna()
        .orderBy(F.xxhash64(*id_columns), *id_columns)
        .limit(max_pairs)
        .toArrow()
    )
    pairs = np.array([pairs[column].to_numpy() for column in id_columns], np.int64)
    untrained = Ranker(np.zeros(0, np.int64), np.zeros(_N_FEATURES))
    unique_ids, pair_indices = np.unique(pairs, return_inverse=True)
    is_net_winner = (
        np.subtract(
            *(
                np.bincount(indices, minlength=len(unique_ids))
                for indices in pair_indices
            )
        )
        > 0
    )
    if not is_net_winner.any():
        return untrained
    labels_df = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": unique_ids, "marked": is_net_winner})
    )
    train_df = documents.select("doc_id", "text").join(F.broadcast(labels_df), "doc_id")
    candidate_features = find_discriminative_features(
        train_df, float(is_net_winner.mean())
    )
    words = select_top_features(
        candidate_features.filter(F.abs("surprise") >= _MIN_SURPRISE), max_words
    )

    def compute_dense_features(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            text_features(texts).ravel(), _N_FEATURES
        ).cast(pa.list_(pa.float64()))

    features = F.struct(
        apply_text_udf(compute_dense_features, "array<double>").alias("form"),
        sparse_features_column(words).alias("words"),
    )
    features_df = (
        train_df.select("doc_id", features.alias("row"))
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
    )
    examples = features_df.select("doc_id", "row.*").toArrow().sort_by("doc_id")
    doc_ids = examples["doc_id"].to_numpy()
    winners, losers = np.searchsorted(
        doc_ids, pairs[:, np.isin(pairs, doc_ids).all(axis=0)]
    )
    if not len(winners):
        return untrained
    dense = pc.list_flatten(examples["form"]).to_numpy().reshape(-1, _N_FEATURES)
    sparse = SparseRows.collected(examples["words"], len(words))
    weights = fit_bradley_terry(dense, sparse, winners, losers, l2_penalty)
    offset = _fit_offset(_compute_strengths(dense, sparse, weights), winners, losers)
    is_net_loser = np.bincount(losers, minlength=len(doc_ids)) > np.bincount(
        winners, minlength=len(doc_ids)
    )
    return Ranker(words, weights, offset, float(is_net_loser.mean()))


def score_quality(
    documents: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Score the documents, replacing ``text`` with ``strength``, ``score`` and ``accepted`` columns.

    The score is a sigmoid of the strength, shifted so that ``quantile_threshold`` maps to ``PASS_SCORE``. Documents
    above that threshold are accepted. The quantile defaults to the ranker's; pass ``reject_share`` if the labelled
    documents are not representative of this corpus. Null and empty texts are scored like any other.
    """
    scored_df = materialize(
        documents.withColumn("strength", ranker.strength()).drop("text")
    )
    margin = F.col("strength") - quantile_threshold(
        scored_df, _resolve_reject_share(ranker, reject_share)
    )
    score = PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * F.exp(-margin))
    return scored_df.withColumns({"score": score, "accepted": margin > 0})


def drop_low_quality(
    documents: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, unchanged. Texts are scored twice to avoid shuffling them."""
    threshold = quantile_threshold(
        documents.select(ranker.strength().alias("strength")),
        _resolve_reject_share(ranker, reject_share),
    )
    strength_col = unique_column_name(documents, "strength")
    return (
        documents.withColumn(strength_col, ranker.strength())
        .filter(F.col(strength_col) > threshold)
        .drop(strength_col)
    )


def _resolve_reject_share(ranker: Ranker, reject_share: float | None) -> float:
    return ranker.reject_share if reject_share is None else reject_share


def quantile_threshold(scored_df: DataFrame, reject_share: float) -> float:
    """Return the exact ``reject_share`` quantile of ``strength``, as the midpoint between two observed values.

    Rows that tie at the quantile all fall above the threshold.
    """
    histogram = scored_df.groupBy("strength").count().toArrow().sort_by("strength")
    strengths = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    if not len(strengths):
        return 0.0
    cutoff_index = np.searchsorted(
        np.cumsum(counts), round(reject_share * counts.sum()), "right"
    )
    padded = np.concatenate(
        [[-abs(strengths[0]) - 1], strengths, [abs(strengths[-1]) + 1]]
    )
    return float(padded[cutoff_index : cutoff_index + 2].mean())


def fit_bradley_terry(
    dense: np.ndarray,
    sparse: SparseRows,
    winners: np.ndarray,
    losers: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights that minimize the L2-regularized logistic loss on winner-minus-loser feature differences."""
    scale = np.append(
        dense.std(axis=0) + 0.01, np.full(sparse.shape[1], _WORD_FEATURE_SCALE)
    )

    def loss_and_gradient(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = _compute_strengths(dense, sparse, scaled_weights / scale)
        margins = strengths[winners] - strengths[losers]
        error_probs = sigmoid(-margins)
        strength_gradient = np.bincount(losers, error_probs, len(dense)) - np.bincount(
            winners, error_probs, len(dense)
        )
        gradient = (
            np.append(
                strength_gradient @ dense, sparse.transposed_times(strength_gradient)
            )
            / scale
        )
        return (
            np.logaddexp(0, -margins).sum()
            + l2_penalty * scaled_weights @ scaled_weights / 2,
            gradient + l2_penalty * scaled_weights,
        )

    return minimize(loss_and_gradient, np.zeros(len(scale))) / scale


def text_features(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Compute one feature row per text: length, and ratios of character classes, short or long words and repetition.

    The features are vocabulary-independent, so their learned weights transfer to other languages and domains.
    """
    return np.vstack(
        [_compute_chunk_features(chunk) for chunk in iter_chunks(texts, _CHUNK_BYTES)]
    )


def _compute_strengths(
    dense: np.ndarray, sparse: SparseRows, weights: np.ndarray
) -> np.ndarray:
    return (dense * weights[: dense.shape[1]]).sum(axis=1) + sparse.times(
        weights[dense.shape[1] :]
    )


def _compute_chunk_features(texts: pa.LargeBinaryArray) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    n_texts = len(texts)
    n_groups = len(_BYTE_GROUPS) + 1
    byte_to_group = np.full(256, len(_BYTE_GROUPS), np.uint8)
    for group_index, group_bytes in enumerate(_BYTE_GROUPS):
        byte_to_group[list(group_bytes)] = group_index
    flat_indices = np.repeat(
        np.arange(n_texts) * n_groups, np.diff(offsets)
    ) + byte_to_group.take(data)
    byte_counts = np.bincount(flat_indices, minlength=n_texts * n_groups).reshape(
        n_texts, n_groups
    )

    words = WordBatch(texts)
    n_words = np.diff(words.bounds)
    text_indices = words.owners
    word_keys = mix(words.hashes() + text_indices.astype(np.uint64))
    is_same_text = text_indices[2:] == text_indices[:-2]
    trigram_keys = mix(mix(word_keys[:-2]) + word_keys[1:-1]) + word_keys[2:]
    text_indices_by_feature = [
        text_indices[words.lengths <= 3],
        text_indices[words.lengths > 15],
        text_indices[1:][word_keys[1:] == word_keys[:-1]],
        text_indices[2:][word_keys[2:] == word_keys[:-2]],
        _find_repeat_text_indices(text_indices, word_keys),
        _find_repeat_text_indices(
            text_indices[words.lengths > 5], word_keys[words.lengths > 5]
        ),
        _find_repeat_text_indices(
            text_indices[2:][is_same_text], trigram_keys[is_same_text]
        ),
    ]
    word_counts = np.column_stack(
        [np.bincount(indices, minlength=n_texts) for indices in text_indices_by_feature]
    )
    # The smoothing constants keep a single character or word from producing an extreme ratio.
    ratios = np.hstack(
        [
            byte_counts / (np.diff(offsets)[:, None] + 20),
            word_counts / (n_words[:, None] + 4),
        ]
    )
    mean_word_length = (np.bincount(text_indices, words.lengths, n_texts) + 20) / (
        n_words + 4
    )
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.log1p(n_words), np.log(mean_word_length)]
    )


def _find_repeat_text_indices(
    text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the text index of every hash that duplicates an earlier hash in the same text."""
    keys = np.sort((text_indices << 40) | (hashes >> np.uint64(24)).astype(np.int64))
    return keys[1:][keys[1:] == keys[:-1]] >> 40


def _fit_offset(
    strengths: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> float:
    """Fit the intercept that makes a strength the log odds of winning, since pairs only determine differences."""
    wins, losses = (
        np.bincount(indices, minlength=len(strengths)) for indices in (winners, losers)
    )
    has_comparisons = wins + losses > 0
    strengths, win_rates = (
        strengths[has_comparisons],
        wins[has_comparisons] / (wins + losses)[has_comparisons],
    )

    def loss_and_gradient(offset: np.ndarray) -> tuple[float, np.ndarray]:
        logits = strengths + offset
        return (np.logaddexp(0, logits) - win_rates * logits).sum(), (
            sigmoid(logits) - win_rates
        ).sum(keepdims=True)

    return float(minimize(loss_and_gradient, -strengths.mean(keepdims=True))[0])
