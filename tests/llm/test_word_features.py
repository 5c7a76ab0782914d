"""Test batched word feature hashing against a pure-Python reference tokenizer."""

import numpy as np
import pyarrow as pa

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.plain_features import feature_counts, feature_values
from tillhouse.llm.fitting import WordBatch
from tillhouse.llm.word_features import build_feature_matrix


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.large_binary())


def test_features_match_reference_tokenizer():
    texts = [
        "中文",
        "字かなabc中文字，中 ภาษา",
        "“Straße”—STRASSE_42 ΟΔΟΣ",
        *(text or "" for _, text, _ in EDGE_CASE_ROWS),
    ]
    features = sorted({feature for text in texts for feature in feature_counts(text)})
    sparse = build_feature_matrix(to_binary_array(texts), np.array(features))
    dense = np.zeros(sparse.shape)
    dense[sparse.rows, sparse.columns] = sparse.values
    assert np.allclose(dense, [feature_values(text, features) for text in texts])


def test_hash_depends_on_every_character_of_long_word():
    variants = [
        "a" * position + "b" + "a" * (300 - position) for position in range(301)
    ]
    assert len(set(WordBatch(to_binary_array(variants)).hashes())) == len(variants)


def test_invalid_utf8_bytes_separate_words():
    assert WordBatch(
        pa.array([b"ab\xffcde", b"", b"\xe4"], pa.large_binary())
    ).lengths.tolist() == [2, 3]
