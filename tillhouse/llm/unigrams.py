"""Word unigram model built from exact corpus-wide counts, used as a baseline for evaluating language models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.batches import (
    lengths_to_offsets,
    apply_text_udf,
    iter_chunks,
    text_bytes,
)
from tillhouse.llm.columns import unique_column_name
from tillhouse.operators.joins import lookup_join

SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 500_000

_MAX_BROADCAST_WORD_LENGTH = 64
_TOKEN_STATS_SCHEMA = (
    "n_tokens bigint, n_known bigint, gain double, other_words array<binary>"
)


def count_words(documents: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` across all texts. Words are ASCII-lowercased and stored as UTF-8 bytes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                yield pa.record_batch(
                    _words(texts)[0].value_counts().flatten(), ["word", "count"]
                )

    partial_counts_df = documents.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def compute_unigram_scores(
    documents: DataFrame,
    training_df: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score each document, replacing ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A text is tokenized into its words plus an end-of-sequence (EOS) token; null text has only the EOS token. Given N
    tokens in ``training_df``, V of them distinct, a token seen c times has probability (c + 0.5) / (N + 0.5 (V + 1))
    and counts as known if c > 0. ``base_score`` is the total log10 probability of the document's tokens.

    Counts for up to ``max_broadcast_words`` of the most frequent short words are broadcast. Only the remaining words
    are looked up with a join, which keeps the join small and avoids skew from hot keys.
    """
    counts_df = materialize(count_words(training_df))
    n_eos_tokens = training_df.count()
    frequency_bucket = F.when(
        F.length("word") <= _MAX_BROADCAST_WORD_LENGTH, F.floor(4 * F.log2("count"))
    ).otherwise(-1)
    histogram = sorted(
        counts_df.groupBy(frequency_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    vocab_size = sum(n_words for _, n_words, _ in histogram) + (n_eos_tokens > 0)
    n_train_tokens = sum(n_tokens for _, _, n_tokens in histogram) + n_eos_tokens
    within_limit = (
        np.cumsum([n_words for _, n_words, _ in histogram]) <= max_broadcast_words
    )
    is_frequent = frequency_bucket.isin(
        [
            bucket
            for (bucket, _, _), fits in zip(histogram, within_limit)
            if fits and bucket >= 0
        ]
    )
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        counts_df.filter(is_frequent).toArrow().combine_chunks()
    )

    def compute_token_stats(texts: pa.Array) -> pa.Array:
        words, text_indices = _words(texts)
        vocab_indices = pc.index_in(words, broadcast_counts.value["word"])
        is_matched = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        gains = _log_prob_gain(broadcast_counts.value["count"].to_numpy())[
            vocab_indices.drop_null().to_numpy()
        ]
        n_words, n_matched = (
            np.bincount(indices, minlength=len(texts))
            for indices in (text_indices, text_indices[is_matched])
        )
        fields = {
            "n_tokens": n_words + 1,
            "n_known": n_matched + (n_eos_tokens > 0),
            "gain": np.bincount(text_indices[is_matched], gains, len(texts))
            + _log_prob_gain(n_eos_tokens),
            "other_words": pa.ListArray.from_arrays(
                lengths_to_offsets(n_words - n_matched), words.filter(~is_matched)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    row_key_col, head_col, tail_col = (
        unique_column_name(documents, name) for name in ("row_key", "head", "tail")
    )
    head_stats_df = documents.withColumn(
        head_col, apply_text_udf(compute_token_stats, _TOKEN_STATS_SCHEMA)
    ).drop("text")
    head_stats_df = materialize(
        head_stats_df.withColumn(row_key_col, F.monotonically_increasing_id())
    )
    tail_words_df = head_stats_df.select(
        row_key_col, F.explode(f"{head_col}.other_words").alias("word")
    )
    tail_aggs = F.struct(
        F.count("*").alias("n_known"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
    )
    tail_stats_df = (
        lookup_join(tail_words_df, counts_df.filter(~is_frequent), ["word"])
        .groupBy(row_key_col)
        .agg(tail_aggs.alias(tail_col))
    )

    def sum_head_and_tail(field: str) -> Column:
        return F.col(head_col)[field] + F.coalesce(F.col(tail_col)[field], F.lit(0))

    oov_log_prob = float(
        np.log10(SMOOTHING / (n_train_tokens + SMOOTHING * (vocab_size + 1)))
    )
    output_columns = {
        "n_tokens": F.col(head_col)["n_tokens"],
        "n_known": sum_head_and_tail("n_known"),
        "train_tokens": F.lit(n_train_tokens).cast("bigint"),
        "base_score": sum_head_and_tail("gain")
        + F.col(head_col)["n_tokens"] * oov_log_prob,
    }
    return (
        head_stats_df.join(tail_stats_df, row_key_col, "left")
        .withColumns(output_columns)
        .drop(row_key_col, head_col, tail_col)
    )


def _log_prob_gain(counts: np.ndarray | int) -> np.ndarray:
    """Return each token's log10 probability minus that of an out-of-vocabulary token."""
    return np.log10(counts / SMOOTHING + 1)


def _words(texts: pa.LargeBinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into ASCII-lowercased words and return them with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        word_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )
