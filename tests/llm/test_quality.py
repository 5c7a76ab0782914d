"""Test Bradley-Terry ranking against known strengths and held-out labels. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, fold_of, prose
from tests.llm.plain_features import feature_values
from tests.support import to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm import quality
from tillhouse.llm.queries import quality_scores, read_corpus
from tillhouse.llm.word_features import SparseRows

PAIRS_SCHEMA = "winner_id bigint, loser_id bigint"


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features, (first, second) = rng.normal(size=(500, 3)), rng.integers(
        500, size=(2, 30_000)
    )
    first_wins = (features[first] - features[second]) @ [2, -1, 0] > rng.logistic(
        size=len(first)
    )
    winners, losers = np.where(first_wins, [first, second], [second, first])
    sparse = SparseRows(np.arange(500), np.zeros(500, int), features[:, 0], (500, 1))
    weights = quality.fit_bradley_terry(features[:, 1:], sparse, winners, losers, 1.0)
    assert weights == pytest.approx([-1, 0, 2], abs=0.1)


def test_features_are_independent_of_other_rows_in_batch():
    texts = pa.array(
        [(text or "").encode() for _, text, _ in EDGE_CASE_ROWS], pa.large_binary()
    )
    per_row_features = [
        quality.text_features(texts[position : position + 1])[0]
        for position in range(len(texts))
    ]
    assert np.isfinite(per_row_features).all()
    assert np.array_equal(quality.text_features(texts), per_row_features)


@pytest.mark.parametrize(
    ("share", "threshold"),
    [(0, -4.5), (0.2, -3), (0.5, -3), (0.6, -0.5), (0.8, 4), (1, 7.5)],
)
def test_quantile_threshold_is_exact_and_does_not_split_ties(spark, share, threshold):
    strengths_df = create_local_df(
        spark, [(-4.0,), (-2.0,), (-2.0,), (1.0,), (7.0,)], "strength double"
    )
    assert quality.quantile_threshold(strengths_df, share) == threshold


def test_ranker_drops_lowest_quantile_of_unseen_texts(spark, odd):
    corpus = documents(
        spark,
        (prose(doc_id, 100) + " $$$" * (doc_id % 4 * 15) for doc_id in range(200)),
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(160) if doc_id % 4 < 3] + [
        (None, 1),
        (2, 999),
    ]
    ranker = quality.train_ranker(corpus, create_local_df(spark, pairs, PAIRS_SCHEMA))
    accepted_df = quality.drop_low_quality(
        corpus.where("doc_id >= 160"), ranker, reject_share=0.5
    )
    assert to_sorted_tuples(accepted_df, "doc_id") == [
        (doc_id,) for doc_id in range(160, 200) if doc_id % 4 < 2
    ]

    scored_pdf = quality.score_quality(odd, ranker).toPandas()
    assert len(scored_pdf) == len(EDGE_CASE_ROWS)
    assert scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.accepted == (scored_pdf.score >= quality.PASS_SCORE)).all()
    assert scored_pdf.score[scored_pdf.doc_id.isin([8, 9])].nunique() == 1
    filtered_df = quality.drop_low_quality(odd, ranker)
    assert (filtered_df.columns, filtered_df.count()) == (
        odd.columns,
        scored_pdf.accepted.sum(),
    )


def test_learns_quality_from_word_features_alone(spark):
    corpus = documents(
        spark,
        (prose(n, 80) + (" study" if n % 5 else " promo") * 2 for n in range(500)),
    )
    grades = create_local_df(
        spark, [(n, min(n % 5, 1)) for n in range(400)], "doc_id bigint, grade int"
    )
    ranker = quality.train_ranker(
        corpus, quality.preferences_from_grades(grades, corpus)
    )
    accepted_df = quality.drop_low_quality(corpus.where("doc_id >= 400"), ranker)
    assert to_sorted_tuples(accepted_df, "doc_id") == [
        (n,) for n in range(400, 500) if n % 5
    ]


def test_labels_determine_reject_share_and_threshold_matches_reference(spark):
    texts = [
        prose(n, 60) + " $$$" * (30 * (n < 200 and n % 4 == 0)) for n in range(280)
    ]
    corpus = documents(spark, texts)
    grades = create_local_df(
        spark, [(n, min(n % 4, 1)) for n in range(200)], "doc_id bigint, grade int"
    )
    ranker = quality.train_ranker(
        corpus, quality.preferences_from_grades(grades, corpus)
    )

    def reference_strength(text):
        dense_features = quality.text_features(
            pa.array([text.encode()], pa.large_binary())
        )[0]
        values = [*dense_features, *feature_values(text, ranker.words)]
        return (
            sum(
                value * weight
                for value, weight in zip(values, ranker.weights, strict=True)
            )
            + ranker.offset
        )

    expected = [reference_strength(text) for text in texts[200:]]
    scored_pdf = (
        quality.score_quality(corpus.where("doc_id >= 200"), ranker)
        .orderBy("doc_id")
        .toPandas()
    )
    assert ranker.reject_share == 0.25 and min(expected) > 0
    assert list(scored_pdf.strength) == pytest.approx(expected, abs=1e-3)
    assert list(scored_pdf.accepted) == [
        round(strength, 3) >= round(sorted(expected)[20], 3) for strength in expected
    ]


def test_keeps_all_rows_without_preferences(spark, odd):
    single_grade_df = create_local_df(
        spark, [(3, 1), (4, 1)], "doc_id bigint, grade int"
    )
    ranker = quality.train_ranker(
        odd, quality.preferences_from_grades(single_grade_df, odd)
    )
    assert to_sorted_tuples(quality.drop_low_quality(odd, ranker)) == to_sorted_tuples(
        odd
    )


def test_classifies_held_out_sample_documents_accurately(spark, larger_sample_dir):
    labels = read_corpus(spark, larger_sample_dir, "labels")
    predictions_pdf = (
        quality_scores(spark, larger_sample_dir).join(labels, "doc_id").toPandas()
    )
    assert (
        predictions_pdf.held_out == (predictions_pdf.doc_id.map(fold_of) == 0)
    ).all()
    assert (predictions_pdf.predicted == predictions_pdf.quality)[
        predictions_pdf.held_out
    ].mean() >= 0.97
