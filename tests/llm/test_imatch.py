"""Test I-Match fingerprints against term sets computed in pure Python."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, prose
from tests.llm.spark_hashes import bigint, murmur3, xxhash64
from tests.support import to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm.imatch import (
    SUBSET_FRACTIONS,
    build_lexicon,
    format_fingerprint,
    fingerprint_texts,
    likeness,
)

TEXTS = [prose(seed, 300 if seed < 100 else 3) for seed in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS))


def test_primary_hashes_match_iff_lexicon_terms_match(spark, lexicon):
    term_sets = [frozenset(re.findall(r"\w+", text)) for text in TEXTS]
    doc_freqs = Counter(term for doc_terms in term_sets for term in doc_terms)
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 0.3 <= math.log(300 / count, 300) <= 0.9
    }
    assert lexicon.count() == len(lexicon_terms)
    fingerprints = to_sorted_tuples(fingerprint_texts(documents(spark, TEXTS), lexicon))
    pairs = {
        (term_sets[doc_id] & lexicon_terms or TEXTS[doc_id], hashes[0])
        for doc_id, hashes in fingerprints
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({primary_hash for _, primary_hash in pairs})
        < len(TEXTS)
    )
    assert (
        to_sorted_tuples(
            fingerprint_texts(documents(spark, TEXTS), lexicon, broadcast_terms=0)
        )
        == fingerprints
    )
    assert 0 < lexicon.n_common < 400 < lexicon.ranked.count()
    assert (
        to_sorted_tuples(
            fingerprint_texts(documents(spark, TEXTS), lexicon, broadcast_terms=400)
        )
        == fingerprints
    )


def test_subset_hashes_and_similarity_match_reference(spark, lexicon):
    doc_freqs = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text))
    )
    sorted_terms = sorted(
        doc_freqs, key=lambda term: (-doc_freqs[term], xxhash64([term.encode()]))
    )
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 0.3 <= math.log(300 / count, 300) <= 0.9
    }
    ranks = {
        term: rank for rank, term in enumerate(sorted_terms, 1) if term in lexicon_terms
    }
    subsets = [set(ranks.values())]
    for subset_index, fraction in enumerate(SUBSET_FRACTIONS):
        rank_hashes = {
            rank: murmur3([bigint(rank), bigint(subset_index)[:4]]) + 2**31
            for rank in subsets[0]
        }
        subsets.append(
            {
                rank
                for rank, rank_hash in rank_hashes.items()
                if rank_hash <= fraction * (2**32 - 1)
            }
        )

    def compute_fingerprint(text):
        doc_ranks = {ranks.get(term) for term in re.findall(r"\w+", text)}
        return [
            (
                xxhash64(map(bigint, sorted(doc_ranks & subset)))
                if doc_ranks & subset
                else None
            )
            for subset in subsets
        ]

    texts = [TEXTS[0][offset:] + TEXTS[1][:offset] for offset in range(0, 1500, 50)]
    original = compute_fingerprint(texts[0])
    expected = []
    for doc_id, hashes in enumerate(map(compute_fingerprint, texts)):
        matches = [
            left == right
            for left, right in zip(hashes, original, strict=True)
            if left or right
        ]
        expected.append((doc_id, hashes, sum(matches) / len(matches)))
    fingerprints = fingerprint_texts(documents(spark, texts), lexicon)
    assert (
        to_sorted_tuples(
            fingerprints.withColumn(
                "likeness", likeness("fingerprint", F.lit(original))
            )
        )
        == expected
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def make_variants(seed: int) -> list[str]:
        words = TEXTS[seed].split()
        other_words = TEXTS[seed + 50].split()
        reformatted = "\n".join([*words[::-1], "ke", "tpyo"]).upper()
        return [
            TEXTS[seed],
            reformatted,
            *(" ".join(words[n:] + other_words[:n]) for n in (10, 150, 300)),
        ]

    fingerprints = fingerprint_texts(
        documents(spark, [text for seed in range(30) for text in make_variants(seed)]),
        lexicon,
    )
    originals = fingerprints.filter("doc_id % 5 = 0").toDF("origin", "original")
    pairs = fingerprints.withColumn("origin", F.expr("doc_id - doc_id % 5")).join(
        originals, "origin"
    )
    means = pairs.groupBy(F.expr("doc_id % 5")).agg(
        F.avg(likeness("original", "fingerprint"))
    )
    identical, reformatted, lightly_edited, half_replaced, unrelated = (
        mean for _, mean in to_sorted_tuples(means)
    )
    assert (
        1
        == identical
        == reformatted
        > lightly_edited
        > 0.5
        > half_replaced
        > 3 * unrelated
    )


def test_all_edge_case_rows_are_fingerprinted(odd, lexicon):
    fingerprints = to_sorted_tuples(fingerprint_texts(odd, lexicon))
    by_id = dict(fingerprints)
    assert len(fingerprints) == odd.distinct().count()
    assert by_id[0] == by_id[1] != by_id[3] != by_id[7]
    assert by_id[8] == by_id[9] != by_id[None]
    assert by_id[0][1:] == [None] * len(SUBSET_FRACTIONS)
    assert fingerprint_texts(odd.limit(0), build_lexicon(odd.limit(0))).isEmpty()


def test_similarity_ignores_subsets_empty_on_both_sides(spark):
    pair_df = create_local_df(
        spark,
        [([-1, None, 2, None], [-1, None, 3, 4])],
        "a array<bigint>, b array<bigint>",
    )
    assert to_sorted_tuples(
        pair_df.select(likeness("a", "b"), format_fingerprint("a"))
    ) == [(1 / 3, f"{'f' * 16}::{2:016x}:")]
