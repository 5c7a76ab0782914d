"""Test importance resampling against a pure-Python reference that enumerates every n-gram."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import is_plausible_count, count_shuffled_rows, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm import resampling
from tillhouse.llm.queries import importance_ranks, read_corpus
from tillhouse.llm.resampling import (
    NGrams,
    rank_sample,
    fit_importance,
    gumbel_noise,
    filter_sampled,
    resample,
    with_importance_weights,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def _words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _ngram_buckets(text, max_n=2):
    words = _words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def _brute_force_resample(rows, targets):
    source_counts = Counter(
        bucket for _, text in rows for bucket in _ngram_buckets(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in _ngram_buckets(text)
    )
    n_source = source_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in range(10_000)
    ]
    results, eligible = [], []
    for doc_id, text in rows:
        buckets = _ngram_buckets(text)
        weight = (
            sum(log_ratios[bucket] for bucket in buckets) // len(buckets)
            if buckets
            else 0
        )
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append([doc_id, len(buckets), weight, score, None])
        if len(_words(text)) >= 20:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0], row[1]))
    for rank, row in enumerate(eligible[: len(eligible) // 4], start=1):
        row[4] = rank
    return Counter(map(tuple, results))


def test_sample_corpus_matches_brute_force(spark, larger_sample_dir):
    rows = to_sorted_tuples(
        read_corpus(spark, larger_sample_dir, "documents"), "doc_id", "text"
    )
    targets = [
        text
        for (text,) in to_sorted_tuples(
            read_corpus(spark, larger_sample_dir, "benchmark"), "text"
        )
    ]
    assert Counter(
        to_sorted_tuples(importance_ranks(spark, larger_sample_dir), *COLUMNS)
    ) == _brute_force_resample(rows, targets)


@pytest.mark.parametrize(
    "targets",
    [[prose(8, 60), None, "", "ÄÖÜ İß_two-WORDS"], []],
    ids=["odd", "no target"],
)
def test_edge_case_rows_match_brute_force_and_preserve_columns(spark, odd, targets):
    ranked_df = rank_sample(
        with_importance_weights(odd, fit_importance(odd, documents(spark, targets)))
    )
    assert Counter(to_sorted_tuples(ranked_df, *COLUMNS)) == _brute_force_resample(
        [row[:2] for row in EDGE_CASE_ROWS], targets
    )
    assert set(
        to_sorted_tuples(ranked_df, "weighed", "row", "_slot", "`odd.name`")
    ) == {("mine",) * 4}


@pytest.mark.parametrize("longest", [1, 2, 3, 5])
@pytest.mark.parametrize(
    "text",
    ["", "?!", "One", "a  b,,,,,,,,,,,,,,,,,,,,,,,,c", "x" * 40 + " É", prose(1, 300)],
)
def test_ngrams_spanning_chunk_boundaries_are_counted_once(monkeypatch, longest, text):
    monkeypatch.setattr(resampling, "_STRETCH_BYTES", 7)
    actual = [
        bucket
        for _, buckets in NGrams(longest).buckets(text.encode())
        for bucket in buckets
    ]
    assert sorted(actual) == sorted(_ngram_buckets(text, longest))


def test_breaks_ties_by_smallest_id_and_ranks_duplicates_separately(spark):
    ids_df = create_local_df(
        spark, zip([9, 3, 3, None, 5, 7, 8, 1]), "doc_id bigint"
    ).repartition(3)
    tied_df = ids_df.select(
        "*",
        (-gumbel_noise(7)).alias("weight"),
        F.expr("if(doc_id <=> 1, 19, 20) AS n_words"),
    )
    ranked_df = rank_sample(tied_df.withColumn("n_features", F.lit(39)), percent=60)
    assert to_sorted_tuples(ranked_df.dropna(subset="rank"), "rank", "doc_id") == [
        (1, None),
        (2, 3),
        (3, 3),
        (4, 5),
    ]
    assert ranked_df.count() == 8


def test_weight_of_log_three_triples_sampling_probability(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "id % 2 * 1099 AS weight", "20 n_words", "39 n_features"
    )
    sampled_df = rank_sample(weighted_df, percent=2).dropna(subset="rank")
    assert to_sorted_tuples(sampled_df, "rank") == list(zip(range(1, 1201)))
    assert is_plausible_count(sampled_df.filter("weight = 0").count(), 300)


def test_resample_returns_full_documents_similar_to_target(spark):
    def make_target_text(seed):
        return prose(seed, 80).translate(str.maketrans("aeiou", "yyxxq"))

    texts = [
        make_target_text(seed) if seed % 4 == 0 else prose(seed, 80)
        for seed in range(400)
    ]
    sampled_rows = to_sorted_tuples(
        resample(
            documents(spark, texts),
            documents(spark, map(make_target_text, range(500, 900))),
            percent=10,
        )
    )
    assert len(sampled_rows) == 40
    assert all(text == texts[doc_id] for doc_id, text, *_ in sampled_rows)
    assert sum(doc_id % 4 == 0 for doc_id, *_ in sampled_rows) >= 28


@pytest.mark.parametrize("percent", [0, 25, 40, 100])
def test_filter_sampled_sorts_only_rows_tied_at_cutoff(spark, monkeypatch, percent):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "id doc_id", "20 n_words", "39 n_features", "'mine' rank"
    )
    weighted_df = df.withColumn("weight", F.col("doc_id") % 10 - gumbel_noise(7))
    expected = to_sorted_tuples(
        rank_sample(weighted_df, percent).dropna(subset="rank"),
        "doc_id",
        "score",
        F.lit("mine"),
    )
    original_ranked = resampling._ranked
    sorted_row_counts = []
    monkeypatch.setattr(
        resampling,
        "_ranked",
        lambda tied_df: sorted_row_counts.append(tied_df.count())
        or original_ranked(tied_df),
    )
    sampled_df = filter_sampled(weighted_df, percent)
    assert (
        to_sorted_tuples(sampled_df, "doc_id", "score", "rank") == expected
        and len(expected) == 10 * percent
    )
    assert (sorted_row_counts, count_shuffled_rows(sampled_df)) == ([100], 0)


def test_filter_sampled_preserves_columns_of_edge_case_rows(spark, odd):
    weighted_df = with_importance_weights(
        odd, fit_importance(odd, documents(spark, [prose(8, 60)]))
    )
    columns = ["doc_id", "text", "score", "row", "`odd.name`"]
    assert to_sorted_tuples(
        filter_sampled(weighted_df, 50), *columns
    ) == to_sorted_tuples(rank_sample(weighted_df, 50).filter("rank > 0"), *columns)
    assert filter_sampled(weighted_df.limit(0)).isEmpty()


def test_rows_with_null_weight_or_word_count_are_not_sampled(spark):
    rows = [(1, None, 30, 59), (2, 5, None, None), (3, 5, 30, 59)]
    weighted_df = create_local_df(
        spark, rows, "doc_id bigint, weight bigint, n_words bigint, n_features bigint"
    )
    assert to_sorted_tuples(rank_sample(weighted_df, 100), "doc_id", "rank") == [
        (1, None),
        (2, None),
        (3, 1),
    ]
