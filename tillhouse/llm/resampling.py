"""Sample documents that resemble a target corpus, using importance resampling on hashed word n-grams.

Both corpora are aggregated to counts per hash bucket. A document's weight is the mean log ratio of its features'
frequencies in the two corpora. Adding Gumbel noise to the weights and taking the top k samples without replacement
(Xie et al., NeurIPS 2023). Logarithms are stored as fixed-point thousandths, so sums are order-independent.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import mod
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.batches import apply_text_udf, text_bytes
from tillhouse.llm.columns import unique_column_name
from tillhouse.operators.ranking import add_row_numbers

SAMPLE_PERCENT = 25
MIN_WORDS = 20
SEED = 7
FIXED_POINT_SCALE = 1000

# Lowercase A-Z and map non-alphanumeric ASCII to spaces. Non-ASCII bytes are unchanged.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_STRETCH_BYTES = 1 << 18


@dataclass(frozen=True)
class NGrams:
    """A featurizer that hashes all space-joined n-grams of 1 to ``longest`` words into ``n_buckets``."""

    longest: int = 2
    n_buckets: int = 10_000

    def buckets(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """For each chunk of a UTF-8 text, yield each n-gram length and the buckets of the n-grams ending in the chunk.

        Each n-gram's checksum seeds that of the next longer n-gram, so the n-gram strings are never built.
        """
        overlap_words: list[bytes] = []
        for chunk in _iter_text_chunks(text.translate(_BYTE_NORMALIZATION_TABLE)):
            words = overlap_words + chunk.split()
            checksums = list(map(crc32, words))
            for length in range(1, self.longest + 1):
                if length > 1:
                    checksums = list(
                        map(
                            crc32,
                            words[length - 1 :],
                            map(crc32, repeat(b" "), checksums),
                        )
                    )
                n_emitted = max(len(overlap_words) - length + 1, 0)
                yield length, list(
                    map(mod, checksums[n_emitted:], repeat(self.n_buckets))
                )
            overlap_words = words[max(len(words) - self.longest + 1, 0) :]


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket ``gains``: the log ratio of target frequency to corpus frequency, in thousandths."""

    features: NGrams
    gains: list[int]

    def weigh(self, text: bytes) -> dict[str, int]:
        n_words = n_features = total_gain = 0
        for length, buckets in self.features.buckets(text):
            n_words += len(buckets) if length == 1 else 0
            n_features += len(buckets)
            total_gain += sum(map(self.gains.__getitem__, buckets))
        return {
            "n_words": n_words,
            "n_features": n_features,
            "weight": total_gain // max(n_features, 1),
        }


def resample(
    documents: DataFrame,
    target: DataFrame,
    featurizer: NGrams = NGrams(),
    **options: int,
) -> DataFrame:
    """Sample documents that resemble ``target``, returning full rows with ranks. ``options`` go to ``rank_sample``."""
    weighted_df = with_importance_weights(
        documents, fit_importance(documents, target, featurizer)
    )
    return rank_sample(weighted_df, **options).filter(F.col("rank").isNotNull())


def count_features(texts: DataFrame, featurizer: NGrams = NGrams()) -> DataFrame:
    """Return the ``count`` of each non-empty ``bucket``. Each task pre-aggregates to at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in featurizer.buckets(text.as_py()):
                    counts.update(buckets)
        columns = [
            pa.array(list(column), pa.int64())
            for column in (counts.keys(), counts.values())
        ]
        yield pa.record_batch(columns, ["bucket", "count"])

    partial_counts_df = texts.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    return partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count"))


def fit_importance(
    documents: DataFrame, target: DataFrame, featurizer: NGrams = NGrams()
) -> ImportanceModel:
    """Fit per-bucket log ratios from all feature occurrences in both corpora, including repeats.

    Counts use add-one smoothing, so an empty corpus is treated as a uniform distribution.
    """
    corpus_counts, target_counts = (
        Counter(dict(count_features(texts, featurizer).collect()))
        for texts in (documents, target)
    )
    corpus_total, target_total = (
        float(counts.total() + featurizer.n_buckets)
        for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(featurizer.n_buckets)
    )
    return ImportanceModel(
        featurizer,
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios],
    )


def with_importance_weights(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean log ratio of the text's features, rounded down.

    All three are 0 for a text without words, such as a null or empty one.
    """
    field_names = ["n_words", "n_features", "weight"]

    def compute_weights(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.weigh(text.as_py()) for text in texts],
            pa.struct(dict.fromkeys(field_names, pa.int64())),
        )

    result_col = unique_column_name(documents, "weighed")
    weighted_df = documents.withColumn(
        result_col,
        apply_text_udf(
            compute_weights, ", ".join(f"{name} bigint" for name in field_names)
        ),
    )
    return weighted_df.withColumns(
        {name: F.col(result_col)[name] for name in field_names}
    ).drop(result_col)


def rank_sample(
    weighted_df: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``score`` (weight plus Gumbel noise) and a 1-based ``rank``, which is null for unsampled documents.

    Among documents with at least ``min_words``, the top ``percent`` percent by score are sampled, rounded down. Ties
    are broken by ascending ``doc_id``, nulls first. Duplicate rows get the same score but separate ranks.
    Rows with a null weight or word count are retained but never sampled.

    Scores are integers in a range bounded by the logarithms, so their exact histogram is small. It gives the cutoff
    score, and only rows at or above the cutoff are sorted.
    """
    scored = _with_gumbel_scores(weighted_df.drop("rank"), seed)
    is_eligible = _is_eligible(min_words)
    cutoff = _find_cutoff(scored.filter(is_eligible), percent)
    is_candidate = is_eligible & (F.col("score") >= cutoff.lowest_score)
    rank = F.when(F.col("rank") <= cutoff.n_drawn, F.col("rank"))
    ranked_df = _ranked(scored.filter(is_candidate)).select("row.*", rank.alias("rank"))
    return ranked_df.union(
        scored.filter(~is_candidate).withColumn("rank", F.lit(None).cast("bigint"))
    )


def filter_sampled(
    weighted_df: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows that ``rank_sample`` would rank, with their ``score`` but without the rank.

    Prefer this for rows that carry full texts: only rows tied at the cutoff score are sorted, and all others are
    filtered without a shuffle.
    """
    eligible_df = _with_gumbel_scores(weighted_df, seed).filter(_is_eligible(min_words))
    cutoff = _find_cutoff(eligible_df, percent)
    ties_df = _ranked(eligible_df.filter(F.col("score") == cutoff.lowest_score))
    sampled_ties_df = ties_df.filter(
        F.col("rank") <= cutoff.n_drawn - cutoff.n_above
    ).select("row.*")
    return eligible_df.filter(F.col("score") > cutoff.lowest_score).union(
        sampled_ties_df
    )


def gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise in thousandths from the SHA-256 of ``<seed>:<doc_id>``; a null id is left blank."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("bigint") + 0.5) / float(2**32)
    return F.floor(-FIXED_POINT_SCALE * F.log(-F.log(uniform)))


class _Cutoff(NamedTuple):
    n_drawn: int
    lowest_score: int
    n_above: int


def _with_gumbel_scores(weighted_df: DataFrame, seed: int) -> DataFrame:
    return materialize(
        weighted_df.withColumn("score", F.col("weight") + gumbel_noise(seed))
    )


def _is_eligible(min_words: int) -> Column:
    return (
        F.col("score").isNotNull()
        & F.col("n_words").isNotNull()
        & (F.col("n_words") >= min_words)
    )


def _find_cutoff(eligible_df: DataFrame, percent: int) -> _Cutoff:
    """Return the sample size, the lowest sampled score, and the number of rows above that score."""
    if not 0 <= percent <= 100:
        raise ValueError("The percentage to draw must be from 0 to 100.")
    histogram = sorted(eligible_df.groupBy("score").count().collect(), reverse=True)
    sample_size = sum(count for _, count in histogram) * percent // 100
    n_above = 0
    for score, count in histogram:
        if n_above + count >= sample_size:
            return _Cutoff(sample_size, score, n_above)
        n_above += count
    return _Cutoff(0, 0, 0)


def _ranked(scored: DataFrame) -> DataFrame:
    sort_order = [F.desc("row.score"), "row.doc_id", "row.n_features"]
    return add_row_numbers(
        scored.select(F.struct("*").alias("row")), sort_order, "rank"
    )


def _iter_text_chunks(normalized_text: bytes) -> Iterator[bytes]:
    """Split the text into chunks at spaces, so a very long text never has all its words in memory at once."""
    start = 0
    while (end := normalized_text.find(b" ", start + _STRETCH_BYTES)) >= 0:
        yield normalized_text[start:end]
        start = end
    yield normalized_text[start:]
