"""Test SimHash grouping against bit-by-bit reference fingerprints and a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_words
from tests.support import to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.llm import simhash
from tillhouse.llm.queries import simhash_groups
from tillhouse.operators.components import connected_components


def _reference_simhash(text: str | None) -> int:
    words = split_words(text)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _brute_force_groups(fingerprints: set[int], radius: int = 4) -> list[set[int]]:
    groups, unvisited = [], set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            group += neighbors
            unvisited -= neighbors
        groups.append(set(group))
    return groups


def _generate_near_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints, most a few bits from an earlier one; a third differ only in the same 11 bits."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    for _ in range(count):
        base = rng.choice(fingerprints) if rng.random() < 0.8 else rng.getrandbits(64)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        )
    dense_cluster = [
        fingerprints[-1] ^ sum(rng.getrandbits(1) << 5 * bit for bit in range(11))
        for _ in range(count // 2)
    ]
    return np.array(fingerprints + dense_cluster, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("cell_size", [25, 5000])
def test_hamming_edge_components_match_brute_force_with_skewed_bucket(spark, cell_size):
    fingerprints = _generate_near_fingerprints(900)
    edges_df = simhash.build_hamming_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"),
        cell_size=cell_size,
    )
    expected = {
        member: min(group)
        for group in _brute_force_groups(set(fingerprints))
        if len(group) > 1
        for member in group
    }
    assert dict(to_sorted_tuples(connected_components(edges_df))) == expected
    assert edges_df.count() < 10 * len(fingerprints)


@pytest.mark.parametrize(
    ("radius", "key_bits"),
    [(0, 30), (4, 0), (4, 12), (4, 13), (4, 25), (7, 14), (63, 5)],
)
def test_at_least_one_band_mask_excludes_all_differing_bits(radius, key_bits):
    rng = random.Random(0)
    masks = simhash.build_band_masks(radius, key_bits)
    assert masks == [0] or min((mask % 2**64).bit_count() for mask in masks) >= key_bits
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not mask & differing_bits for mask in masks)


def test_skips_tile_pairs_whose_popcount_gap_exceeds_radius():
    popcounts = np.array([1, 2, 6, 9, 14, 20, 24], np.uint8)
    assert simhash.find_candidate_tile_pairs(popcounts, 4, 2) == [
        (0, 0),
        (0, 2),
        (2, 2),
        (4, 4),
        (4, 6),
        (6, 6),
    ]


def test_edge_case_rows_get_expected_fingerprints_and_groups(spark, odd_corpus_dir):
    group_ids = {1: 0, 2: 0, 9: 8}
    expected = [
        (doc_id, f"{_reference_simhash(text):016x}", group_ids.get(doc_id, doc_id))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(
        to_sorted_tuples(simhash_groups(spark, odd_corpus_dir)), key=str
    ) == sorted(expected, key=str)


def test_keeps_smallest_id_per_transitive_near_duplicate_group(spark):
    texts = [
        " ".join(prose(seed, 700).split()[offset:])
        for seed in range(4)
        for offset in range(0, 200, 25)
    ]
    fingerprints = list(map(_reference_simhash, texts))
    expected_ids = sorted(
        (min(map(fingerprints.index, group)),)
        for group in _brute_force_groups(set(fingerprints))
    )
    assert 4 <= len(expected_ids) < len(set(fingerprints))
    assert (
        to_sorted_tuples(
            simhash.drop_near_duplicates(documents(spark, texts)), "doc_id"
        )
        == expected_ids
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(odd):
    assert to_sorted_tuples(simhash.drop_near_duplicates(odd)) == to_sorted_tuples(
        odd.distinct().filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 9)")
    )
