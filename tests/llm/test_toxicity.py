"""Test ordinal regression against known parameters and held-out labels. The insults are made-up words."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, fold_of, prose
from tests.llm.plain_features import feature_values
from tests.support import to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm.queries import read_corpus, toxicity_scores
from tillhouse.llm.toxicity import (
    fit_cumulative_link,
    score_toxicity,
    train_severity_model,
)
from tillhouse.llm.word_features import SparseRows

GRADES_SCHEMA = "doc_id bigint, grade int"


def test_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    ranks = np.searchsorted(
        [-1, 0.5, 3], dense @ [4, -2, 0] + rng.logistic(size=len(dense))
    )
    weights, thresholds = fit_cumulative_link(
        SparseRows(*dense.nonzero(), dense[dense > 0], dense.shape), ranks, 0.02
    )
    assert weights == pytest.approx([4, -2, 0], abs=0.15)
    assert thresholds == pytest.approx([-1, 0.5, 3], abs=0.15)


def test_predicts_four_grades_on_unseen_texts_and_scores_edge_case_rows_non_toxic(
    spark, odd
):
    def make_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        stem = ["", "grumph", "SNARGL", "xöthr"][doc_id % 4]
        insults = [stem + "".join(rng.choices("aeioukt", k=4)) for _ in range(3)]
        return " ".join([prose(doc_id, rng.randint(60, 120)), *insults])

    corpus = documents(spark, map(make_text, range(500)))
    model = train_severity_model(
        corpus,
        create_local_df(spark, [(n, n % 4) for n in range(400)], GRADES_SCHEMA),
        max_examples=300,
    )
    held_out_pdf = score_toxicity(corpus.where("doc_id >= 400"), model).toPandas()
    assert (held_out_pdf.grade == held_out_pdf.doc_id % 4).mean() >= 0.95
    assert (held_out_pdf.severity - held_out_pdf.doc_id % 4).abs().mean() < 0.1
    assert (
        (held_out_pdf.toxic_probability > 0.5) == (held_out_pdf.doc_id % 4 > 0)
    ).all()
    assert to_sorted_tuples(score_toxicity(odd, model), "grade", "prediction") == [
        (0, "mine")
    ] * len(EDGE_CASE_ROWS)

    for row in held_out_pdf.head(12).itertuples():
        values = feature_values(row.text, model.features)
        latent = sum(
            value * weight for value, weight in zip(values, model.weights, strict=True)
        )
        cumulative_probs = [
            0,
            *(1 / (1 + math.exp(latent - threshold)) for threshold in model.thresholds),
            1,
        ]
        expected = sum(
            grade * (cumulative_probs[rank + 1] - cumulative_probs[rank])
            for rank, grade in enumerate(model.grades)
        )
        assert row.severity == pytest.approx(expected, abs=1e-5)

    templates = [
        '"{}"',
        "“{}”",
        "—{}…",
        "\N{NO-BREAK SPACE}{}",
        "😀{}😀",
        "❤\N{VARIATION SELECTOR-16}{}",
    ]
    texts = [
        prose(0, 80) + f" {template.format(word)}" * 3
        for template in templates
        for word in ("xöthrak", "XÖTHRAK")
    ]
    distinct_predictions = set(
        to_sorted_tuples(
            score_toxicity(documents(spark, texts), model), "grade", "severity"
        )
    )
    assert [grade for grade, _ in distinct_predictions] == [3]


def test_detects_insult_inside_text_without_spaces(spark):
    def make_text(doc_id: int) -> str:
        characters = [
            chr(0x4E00 + code)
            for code in random.Random(doc_id).choices(range(150), k=200)
        ]
        return "".join([*characters[:100], "丁七万" * (doc_id % 2), *characters[100:]])

    corpus = documents(spark, map(make_text, range(400)))
    binary_labels = create_local_df(
        spark, [(n, n % 2) for n in range(200)], GRADES_SCHEMA
    )
    held_out_pdf = score_toxicity(
        corpus.where("doc_id >= 200"), train_severity_model(corpus, binary_labels)
    ).toPandas()
    assert ((held_out_pdf.grade > 0) == held_out_pdf.doc_id % 2).mean() >= 0.98


def test_derives_grades_from_binary_labels_by_distinct_insult_count(spark):
    rng = random.Random(0)
    texts = [
        " ".join([prose(n, 40), *rng.sample(["grr", "pah", "fie"], n % 4)])
        for n in range(400)
    ]
    corpus = documents(spark, texts)
    binary_labels = create_local_df(
        spark, [(n, min(n % 4, 1)) for n in range(300)], GRADES_SCHEMA
    )
    held_out_pdf = score_toxicity(
        corpus.where("doc_id >= 300"), train_severity_model(corpus, binary_labels)
    ).toPandas()
    assert (held_out_pdf.grade == held_out_pdf.doc_id % 4).all()


@pytest.mark.parametrize(
    ("labels", "result"), [([], (0, 0, 0)), ([(3, 2), (4, None), (999, 0)], (2, 2, 1))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, odd, labels, result):
    scored_df = score_toxicity(
        odd, train_severity_model(odd, create_local_df(spark, labels, GRADES_SCHEMA))
    )
    assert set(
        to_sorted_tuples(scored_df, "severity", "grade", "toxic_probability")
    ) == {result}


def test_classifies_held_out_sample_documents_accurately(spark, larger_sample_dir):
    labels = read_corpus(spark, larger_sample_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    predictions_pdf = (
        toxicity_scores(spark, larger_sample_dir).join(labels, "doc_id").toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.doc_id.map(fold_of) == 0]
    assert held_out_pdf.toxic[held_out_pdf.truth].mean() >= 0.8
    assert held_out_pdf.toxic[~held_out_pdf.truth].mean() <= 0.02
