"""Sparse text features: hashed words, stems and character n-grams, with feature selection for two classes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    lengths_to_offsets,
    apply_text_udf,
    iter_chunks,
    text_bytes,
)
from tillhouse.llm.fitting import WordBatch

# Hash prefixes as well as whole words, so that unseen forms of a discriminative stem are recognised.
STEM_LENGTHS = (4, 5, 6, 7)
# Character n-grams substitute for words in text that is not space-delimited.
NGRAM_LENGTHS = (2, 3, 4)

_HASH_BITS = 22
_CHUNK_BYTES = 1 << 18
_MIN_LIFT = 3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def collected(cls, entries: pa.ChunkedArray, n_features: int) -> "SparseRows":
        """Build the matrix from the collected output of ``sparse_features_column``."""
        list_array = entries.combine_chunks()
        columns, values = (field.to_numpy() for field in list_array.flatten().flatten())
        return cls(
            pc.list_parent_indices(list_array).to_numpy(),
            columns,
            values,
            (len(list_array), n_features),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def build_feature_matrix(
    texts: pa.LargeBinaryArray, features: np.ndarray
) -> SparseRows:
    """Build a text-by-feature matrix holding the square root of each feature's smoothed term frequency."""
    hash_to_column = np.full(1 << _HASH_BITS, -1, np.int32)
    hash_to_column[features] = np.arange(len(features))
    is_selected = hash_to_column >= 0
    n_columns = max(len(features), 1)
    flat_indices, word_counts, row_offset = [], [], 0
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        words = WordBatch(chunk)
        text_indices, hashes = _hash_features(words)
        selected = np.flatnonzero(is_selected[hashes])
        flat_indices.append(
            (row_offset + text_indices[selected]) * n_columns
            + hash_to_column[hashes[selected]]
        )
        word_counts.append(np.diff(words.bounds))
        row_offset += len(chunk)
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, n_columns)
    # The smoothing constant stops a single word in a very short text from outweighing all other evidence.
    values = np.sqrt(counts / (np.concatenate(word_counts)[rows] + 50)).astype(
        np.float32
    )
    return SparseRows(rows, columns, values, (len(texts), len(features)))


def sparse_features_column(features: np.ndarray) -> Column:
    """Return each text's row of ``build_feature_matrix`` as an array of ``feature`` and ``value`` structs."""

    def featurize(texts: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(texts, features)
        entries = pa.record_batch(
            {"feature": matrix.columns.astype(np.int32), "value": matrix.values}
        )
        offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, entries.to_struct_array())

    return apply_text_udf(featurize, "array<struct<feature: int, value: float>>")


def find_discriminative_features(texts: DataFrame, marked_share: float) -> DataFrame:
    """Return each ``feature`` that is several times more or less frequent in ``marked`` texts than in the others.

    ``surprise`` is the z-score of the feature's document frequency in the marked texts, relative to chance.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in batches:
            for label, mask in enumerate((pc.invert(batch["marked"]), batch["marked"])):
                for chunk in iter_chunks(batch["text"].filter(mask), _CHUNK_BYTES):
                    text_indices, hashes = _hash_features(WordBatch(chunk))
                    pairs = np.sort((text_indices << _HASH_BITS) | hashes)
                    np.add.at(
                        counts[label],
                        pairs[np.diff(pairs, prepend=-1) > 0] % (1 << _HASH_BITS),
                        np.int32(1),
                    )
        seen = np.flatnonzero(counts[0] | counts[1])
        yield pa.record_batch(
            {"feature": seen, "others": counts[0, seen], "marked": counts[1, seen]}
        )

    text_bytes_df = texts.select(text_bytes().alias("text"), "marked")
    partial_counts = text_bytes_df.mapInArrow(
        count_document_frequencies, "feature bigint, others int, marked int"
    )
    # Reweight the counts as if both classes had the same number of texts.
    marked = F.sum("marked") * (1 - marked_share)
    others = F.sum("others") * marked_share
    variance = (F.sum("marked") + F.sum("others")) * marked_share * (1 - marked_share)
    has_min_lift = F.greatest(marked, others) >= _MIN_LIFT * F.least(marked, others)
    scored = partial_counts.groupBy("feature").agg(
        ((marked - others) / F.sqrt(variance)).alias("surprise"),
        (has_min_lift & (F.greatest(F.sum("marked"), F.sum("others")) > 1)).alias(
            "typical"
        ),
    )
    return scored.filter("typical").drop("typical")


def select_top_features(candidates: DataFrame, count: int) -> np.ndarray:
    return (
        candidates.orderBy(F.abs("surprise").desc(), "feature")
        .limit(count)
        .toArrow()["feature"]
        .to_numpy()
    )


def _hash_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every word, stem and character n-gram."""
    subword_hashes = [
        *map(words.stem_hashes, STEM_LENGTHS),
        *map(words.run_hashes, NGRAM_LENGTHS),
    ]
    text_indices, hashes = zip(
        (words.owners, words.hashes()), *subword_hashes, strict=True
    )
    return np.concatenate(text_indices), (
        np.concatenate(hashes) >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
