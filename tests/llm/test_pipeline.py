"""Test each corpus pipeline stage, and run the jobs on edge-case and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import to_sorted_tuples
from tillhouse.execution import materialize
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import PLACEHOLDER, find_secrets

PER_DOCUMENT_JOBS = [
    queries.language_model_scores,
    queries.secret_findings,
    queries.source_mix,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.simhash_groups,
    queries.importance_ranks,
    queries.exact_copies,
]
OTHER_JOBS = [
    queries.page_main_texts,
    queries.packed_pieces,
    queries.nearest_embeddings,
    queries.whitened_embeddings,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark, larger_sample_dir):
    stage_dfs = [queries.read_corpus(spark, larger_sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], larger_sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, redacted, mixed = (
        to_sorted_tuples(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    labels = to_sorted_tuples(
        queries.read_corpus(spark, larger_sample_dir, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in dict(filtered)) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert set(deduped) < set(filtered) < set(raw)
    assert (
        len({text for _, text in deduped})
        == len(deduped)
        >= 0.98 * len({text for _, text in filtered})
    )

    ids_with_secrets = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            find_secrets(stage_dfs[2]).filter("size(findings) > 0"), "doc_id"
        )
    }
    assert (
        ids_with_secrets
        == {doc_id for doc_id, _ in set(deduped) - set(redacted)}
        != set()
    )
    assert all(PLACEHOLDER in dict(redacted)[doc_id] for doc_id in ids_with_secrets)
    assert (
        find_secrets(stage_dfs[3])
        .filter("size(findings) > 0 OR n_chars != length(text)")
        .isEmpty()
    )

    assert set(mixed) < set(redacted)
    assert set(Counter(mixed).values()) == {1, 2}
    assert to_sorted_tuples(stage_dfs[-1].filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]
    piece_cols = ["doc_id", "piece", "ids_crc32"]
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, larger_sample_dir), *piece_cols
    ) == to_sorted_tuples(stage_dfs[-1], *piece_cols)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, odd, odd_corpus_dir, name, stage):
    result = stage(spark, odd, odd_corpus_dir)
    assert result.collect()
    assert result.dtypes == odd.dtypes or name == corpus_pipeline.STAGES[-1][0]


@pytest.mark.parametrize("report", PER_DOCUMENT_JOBS)
def test_returns_one_row_per_edge_case_document_without_unexpected_nulls(
    spark, odd_corpus_dir, report
):
    rows = (
        report(spark, odd_corpus_dir)
        .drop("source", "component_id", "rank", "keep_id")
        .collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _, _ in EDGE_CASE_ROWS
    )
    assert all(None not in row[1:] for row in rows)


@pytest.mark.parametrize("report", PER_DOCUMENT_JOBS + OTHER_JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, report):
    assert report(spark, empty_corpus_dir).collect() == []
