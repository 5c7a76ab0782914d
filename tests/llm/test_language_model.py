"""Test the attention model against a per-token reference, and the unigram baseline against direct word counts."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, fold_of, prose, split_words
from tests.support import to_sorted_tuples
from tillhouse.llm.attention import Network, NetworkShape
from tillhouse.llm.language_model import (
    LanguageModel,
    plan_phases,
    tokenize,
    train_language_model,
)
from tillhouse.llm.queries import language_model_scores
from tillhouse.llm.subwords import SubwordEncoder
from tillhouse.llm.unigrams import compute_unigram_scores

TOKENIZER = SubwordEncoder().tokenizer
TINY_SHAPE = NetworkShape(n_inputs=12, n_classes=5, width=4, hidden=6, stride=3)


def _random_network() -> Network:
    return Network(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.5, len(Network(TINY_SHAPE).parameters)),
    )


def _reference_class_probabilities(
    network: Network, embedding_ids: np.ndarray
) -> np.ndarray:
    """Compute next-token class probabilities for a context window using the standard attention formulas."""
    weights = {name: layer.astype(float) for name, layer in network.weights.items()}
    embeddings = weights["embedding"][embedding_ids]
    scores = (
        embeddings @ (embeddings[-1] @ weights["query_key"])
        + weights["distance_bias"][: len(embedding_ids)][::-1]
    )
    context = np.exp2(scores) / np.exp2(scores).sum() @ embeddings
    hidden = np.maximum(
        embeddings[-1] @ weights["from_token"] + context @ weights["from_context"], 0
    )
    exp_logits = np.exp2(hidden @ weights["output"] + weights["output_bias"])
    return exp_logits / exp_logits.sum()


def _reference_score(model: LanguageModel, text: str | None) -> float:
    vocabulary = model.vocabulary
    stride = model.shape.stride
    network = Network(model.shape, model.parameters)
    boundary_id = len(vocabulary.rows) - 1
    token_ids = [
        *TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        boundary_id,
    ]
    embedding_ids = vocabulary.rows[[boundary_id] * (stride + 1) + token_ids]
    log_prob = 0.0
    for position, token_id in enumerate(token_ids):
        window = embedding_ids[position - position % stride : position + stride + 1]
        log_prob += math.log2(
            _reference_class_probabilities(network, window)[
                vocabulary.classes[token_id]
            ]
        )
        log_prob += (
            vocabulary.log_shares[token_id]
            + model.lifts[window[-1], vocabulary.rows[token_id]]
        )
    return log_prob * math.log10(2)


def test_gradient_matches_finite_differences():
    network = _random_network()
    rng = np.random.default_rng(1)
    inputs, targets, mask = (
        rng.integers(12, size=(5, 3)),
        rng.integers(5, size=(4, 3)),
        rng.random((4, 3)),
    )
    mask = mask < 0.8

    def loss(delta: np.ndarray) -> float:
        return (
            -Network(TINY_SHAPE, network.parameters + delta)
            .log_probabilities(inputs, targets)[mask]
            .sum()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in np.eye(len(network.parameters)) * 1e-6
    ]
    assert network.gradient(inputs, targets, mask) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_attention_is_causal():
    network = _random_network()
    inputs = np.arange(12).reshape(4, 3)
    targets = np.zeros((3, 3), int)
    before = network.log_probabilities(inputs, targets)
    inputs[2, 1] = 0
    changed = (network.log_probabilities(inputs, targets) != before).ravel()
    assert changed.tolist() == [False] * 4 + [True] * 5


def test_overlapping_windows_score_each_token_once_on_edge_cases(odd):
    tokenized = tokenize(odd.selectExpr("*", "text AS kept"))
    model = train_language_model(tokenized)
    for lifts in model.lifts[60:80]:
        within_class_probs = np.exp2(
            model.vocabulary.log_shares + lifts[model.vocabulary.rows]
        )
        assert np.bincount(model.vocabulary.classes, within_class_probs)[
            model.vocabulary.classes
        ] == pytest.approx(1)
    scored_rows = tokenized.select("kept", model.score()).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for text, (score, n_subwords) in scored_rows:
        assert n_subwords == len(TOKENIZER.encode(text or "").ids) + 1
        assert score == pytest.approx(_reference_score(model, text), rel=1e-4)


def test_attention_learns_dependencies_beyond_previous_token(spark):
    def generate_text(seed: int, correlated: bool) -> str:
        rng = random.Random(seed)
        colors = ["red", "green", "blue", "white"]
        subjects = rng.choices(colors, k=500)
        return "".join(
            f" {subject} is {subject if correlated else rng.choice(colors)}."
            for subject in subjects
        )

    model = train_language_model(
        tokenize(
            documents(
                spark, [generate_text(seed, True) for seed in range(400)]
            ).repartition(2)
        )
    )
    held_out = tokenize(
        documents(spark, [generate_text(1000, True), generate_text(1000, False)])
    )
    (_, correlated_score), (_, random_score) = to_sorted_tuples(
        held_out.select("doc_id", model.score()["score"])
    )
    assert (
        random_score
        < 2 * 500 * math.log10(1 / 4)
        < 1.2 * 500 * math.log10(1 / 4)
        < correlated_score
    )


def test_phases_cover_each_shard_once_and_phase_count_is_bounded():
    assert [shard for phase in plan_phases(1000) for shard in phase] == list(
        range(1000)
    )
    assert len(plan_phases(10**7)) == 16


def test_training_is_independent_of_partitioning(spark, configure):
    corpus = documents(spark, [prose(seed, 400) for seed in range(200)])
    single_partition_model = train_language_model(
        tokenize(corpus.coalesce(1)), shard_tokens=10_000
    )
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    multi_partition_model = train_language_model(
        tokenize(corpus.repartition(32)), shard_tokens=10_000
    )
    assert multi_partition_model.parameters == pytest.approx(
        single_partition_model.parameters, abs=1e-5
    )


def test_model_beats_unigram_baseline_on_held_out_texts_from_many_files(
    spark, tmp_path
):
    corpus = spark.read.parquet(
        f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet"
    )
    corpus.repartition(32).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = language_model_scores(spark, str(tmp_path)).filter("held_out")
    model_score, baseline_score = held_out.selectExpr(
        "sum(score)", "sum(base_score)"
    ).first()
    assert model_score > baseline_score


@pytest.mark.parametrize("broadcast_words", [0, 100, 10_000])
def test_unigram_scores_match_reference_for_any_broadcast_limit(odd, broadcast_words):
    counts = Counter(
        word
        for doc_id, text, _ in EDGE_CASE_ROWS
        if doc_id != 10
        for word in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scored_df = compute_unigram_scores(
        odd.selectExpr("*", "text AS kept"),
        odd.filter("NOT doc_id <=> 10"),
        broadcast_words,
    )
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        tokens = [*split_words(row.kept), None]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row.train_tokens, row["head"], row.row_key) == (
            counts.total(),
            "mine",
            "mine",
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )


def test_held_out_texts_do_not_leak_into_training_scores(spark, tmp_path):
    results = []
    for version in (0, 1):
        texts = [
            prose(doc_id + 100 * version * (fold_of(doc_id) == 1), 80)
            for doc_id in range(30)
        ]
        documents(spark, texts).coalesce(1).write.parquet(
            f"{tmp_path}/{version}/documents.parquet"
        )
        results.append(
            to_sorted_tuples(
                language_model_scores(spark, f"{tmp_path}/{version}").filter(
                    "NOT held_out"
                )
            )
        )
    assert [row[0] for row in results[0]] == [
        doc_id for doc_id in range(30) if fold_of(doc_id) != 1
    ]
    assert np.allclose(*results, rtol=1e-6)
