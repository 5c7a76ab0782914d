"""Token set matching agrees with brute-force scoring of all pairs using the standard LCS recurrence."""

import random
import re
from collections import defaultdict

import pytest

from tests.support import assert_same_table, run_sql, to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.operators import token_sets
from tillhouse.operators.token_sets import (
    match_by_token_set,
    lcs_length,
    pairs_by_words,
)
from tillhouse.plans.catalog.candidates import token_product_candidates
from tillhouse.plans.catalog.price_table import token_price_table
from tillhouse.plans.catalog.sql import MAIN_LEAF_PAIRS, TOKEN_CATEGORY_PRICES
from tillhouse.plans.runs.sql import PRODUCTS
from tillhouse.plans.segments.preferences import token_preference_redistribute

WORDS = [
    "tea",
    "teas",
    "green",
    "grean",
    "cup",
    "cups",
    "pot",
    "crème",
    "抹茶",
    "𐐨",
    "ｚ",
    "7",
    "home",
    "garden",
]


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for position, right_char in enumerate(right):
            row.append(
                prev_row[position] + 1
                if left_char == right_char
                else max(prev_row[position + 1], row[-1])
            )
    return row[-1]


def scores(label, target):
    def similarity(left, right):
        return int(
            200 * reference_lcs_length(left, right) / (len(left) + len(right)) + 0.5
        )

    label_tokens, target_tokens = (
        set(re.findall(r"[^\W_]+", text.lower())) for text in (label, target)
    )
    if not label_tokens or not target_tokens:
        return 0, 0
    shared_tokens = sorted(label_tokens & target_tokens)
    intersection, left, right = (
        " ".join(shared_tokens + sorted(diff))
        for diff in ([], label_tokens - target_tokens, target_tokens - label_tokens)
    )
    return max(
        similarity(intersection, left),
        similarity(intersection, right),
        similarity(left, right),
    ), similarity(left, right)


def match(spark, labels, targets, **options):
    labels_df = create_local_df(spark, [(label,) for label in labels], "label string")
    targets_df = create_local_df(spark, enumerate(targets), "place int, target string")
    return to_sorted_tuples(
        match_by_token_set(labels_df, targets_df, "target", ["place"], **options),
        "label",
        "target",
        "score",
    )


def test_bit_parallel_lcs_matches_reference():
    rng = random.Random(1)
    for _ in range(300):
        left, right = (
            "".join(rng.choices("abc é😀", k=rng.randrange(90))) for _ in range(2)
        )
        assert lcs_length(left, right) == reference_lcs_length(left, right)


@pytest.mark.parametrize(
    ("page_size", "targets_per_word"), [(7, 100), (2000, 100), (7, 2), (2000, 0)]
)
def test_index_and_score_bound_never_prune_best_match(
    spark, page_size, targets_per_word
):
    rng = random.Random(2)

    def generate_texts(indices, max_words):
        return [
            rng.choice([" ", "-", " & "]).join(
                rng.sample(WORDS, rng.randint(1, max_words))
            )
            for _ in indices
        ]

    targets = [*generate_texts(range(25), 2), "??", "a" * 120 + "b", "a" * 120 + " pot"]
    labels = sorted(
        {
            *generate_texts(range(250), 4),
            "",
            "*",
            "TEA_Green",
            "graden",
            "a" * 120,
            " ".join(WORDS * 40),
        }
    )
    best_matches = [
        max(targets, key=lambda target: scores(label, target)) for label in labels
    ]
    expected = [
        (label, best, scores(label, best)[0])
        for label, best in zip(labels, best_matches, strict=True)
    ]
    assert (
        match(
            spark,
            labels,
            targets,
            page_size=page_size,
            targets_per_word=targets_per_word,
        )
        == expected
    )


def test_matching_ignores_token_order_case_and_extra_tokens(spark):
    labels = ["GARDEN and home", "Garden, Home", "garden", "gardn", None]
    assert match(spark, labels, ["Toys", "Home & Garden", "Garden", None]) == [
        (None, None, None),
        ("GARDEN and home", "Home & Garden", 100),
        ("Garden, Home", "Home & Garden", 100),
        ("garden", "Garden", 100),
        ("gardn", "Garden", 91),
    ]


def test_label_containing_all_target_tokens_skips_fuzzy_fallback(spark, monkeypatch):
    original_fn = token_sets._best_by_spelling
    fallback_rows = []

    def spy(*args):
        fallback_rows.extend(to_sorted_tuples(original_fn(*args), "words"))
        return original_fn(*args)

    monkeypatch.setattr(token_sets, "_best_by_spelling", spy)
    labels = [f"tea {number}" for number in range(3000)] + ["taa"]
    assert {row[1] for row in match(spark, labels, ["cup", "tea", "garden"])} == {"tea"}
    assert fallback_rows == [(["taa"],)]


def test_matching_handles_empty_targets_or_labels(spark):
    assert match(spark, ["tea"], []) == [("tea", None, None)]
    assert match(spark, [], ["tea"]) == []


def spy_on_row_counts(monkeypatch, function_name):
    """Patch a `token_sets` function and return a list that records the row count of each of its results."""
    original_fn = getattr(token_sets, function_name)
    row_counts = []

    def spy(*args):
        df = original_fn(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(token_sets, function_name, spy)
    return row_counts


def generate_random_words(count):
    rng = random.Random(3)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(count)
    ]


def test_token_common_to_all_texts_adds_no_candidate_pairs(spark, monkeypatch):
    join_row_counts = spy_on_row_counts(monkeypatch, "salted_join")
    words = sorted(generate_random_words(300))
    actual = match(
        spark, [f"pack {word}" for word in words], [f"{word} pack" for word in words]
    )
    assert actual == [(f"pack {word}", f"{word} pack", 100) for word in words]
    assert max(join_row_counts) == len(words)


def match_labels(spark, labels, targets, min_score):
    labels_df = create_local_df(spark, zip(labels), "label string")
    targets_df = create_local_df(spark, zip(targets), "target string")
    return to_sorted_tuples(
        pairs_by_words(
            labels_df, targets_df.selectExpr("*", "1 AS score", "1 AS words"), min_score
        )
    )


@pytest.mark.parametrize("at_least", [68, 81, 100])
def test_pairs_meeting_threshold_match_brute_force(spark, at_least):
    rng = random.Random(at_least)
    words = WORDS + [
        "".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(30)
    ]
    labels, targets = (
        [" ".join(rng.sample(words, rng.randint(1, 4))) for _ in range(150)]
        for _ in range(2)
    )
    labels += ["", "*", "TEA_Green", "a" * 200, " ".join(words * 9), "axbxcxdxexfxgxh"]
    targets += ["", "??", "a" * 150 + "b", "abcdefgh"]
    scored_pairs = {
        (label, target, scores(label, target)[0])
        for label in labels
        for target in targets
    }
    expected = sorted(row for row in scored_pairs if row[2] >= at_least)
    assert match_labels(spark, [*labels, None], [*targets, None], at_least) == expected


def test_most_pairs_are_pruned_despite_token_common_to_all_texts(spark, monkeypatch):
    candidate_counts = spy_on_row_counts(monkeypatch, "_pairs_sharing_enough")
    words = sorted(generate_random_words(500))
    labels = [f"pack {word}s" for word in words]
    targets = [f"{word} pack" for word in words]
    assert [row[:2] for row in match_labels(spark, labels, targets, 90)] == list(
        zip(labels, targets, strict=True)
    )
    assert candidate_counts[0] < 0.05 * len(words) ** 2


def test_pair_matching_handles_empty_targets_and_rejects_unsupported_threshold(spark):
    assert match_labels(spark, ["tea"], [], 81) == []
    with pytest.raises(ValueError, match="from 68 to 100"):
        match_labels(spark, ["tea"], ["tea"], 67)


def fetch_sql_rows(statement, data_dir):
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def test_product_candidates_match_brute_force(spark, data_dir):
    labels = fetch_sql_rows(
        "SELECT DISTINCT category FROM run_transactions WHERE category IS NOT NULL",
        data_dir,
    )
    paths = fetch_sql_rows(
        f"SELECT category, list(product_id) FROM {PRODUCTS} WHERE category != '' GROUP BY ALL",
        data_dir,
    )
    expected = [
        (label, product_id, path, score)
        for (label,) in labels
        for path, product_ids in paths
        if (score := scores(label, path)[0]) > 80
        for product_id in product_ids
    ]
    assert expected and to_sorted_tuples(
        token_product_candidates(spark, data_dir)
    ) == sorted(expected)


def test_token_preferences_cover_every_leaf_category(spark, data_dir):
    hierarchy = fetch_sql_rows(f"FROM {MAIN_LEAF_PAIRS}", data_dir)
    mains, leaves = (sorted(set(names)) for names in zip(*hierarchy, strict=True))
    shares_sql = """SELECT branch, product_line, count(*) / sum(count(*)) OVER (PARTITION BY branch) FROM commerce_invoices
        WHERE branch IS NOT NULL AND product_line IS NOT NULL GROUP BY branch, product_line"""
    weights = defaultdict(lambda: dict.fromkeys(leaves, 0.01))
    for branch, product_line, share in sorted(fetch_sql_rows(shares_sql, data_dir)):
        main, leaf = (
            max(names, key=lambda name: scores(product_line, name))
            for names in (mains, leaves)
        )
        is_main_match = scores(product_line, main)[0] > scores(product_line, leaf)[0]
        matched_leaves = (
            [child for parent, child in hierarchy if parent == main]
            if is_main_match
            else [leaf]
        )
        weights[branch] |= dict.fromkeys(matched_leaves, share / len(matched_leaves))
    expected = {
        (branch, leaf): leaf_weights[leaf] / sum(leaf_weights.values())
        for branch, leaf_weights in weights.items()
        for leaf in leaves
    }
    actual = to_sorted_tuples(token_preference_redistribute(spark, data_dir))
    assert len(actual) == len(expected) and {
        row[:2]: row[2] for row in actual
    } == pytest.approx(expected)


def test_token_price_table_matches_reference_sql(spark, data_dir):
    expected = run_sql(TOKEN_CATEGORY_PRICES, data_dir)
    assert expected.num_rows
    assert_same_table(
        token_price_table(spark, data_dir).select(*expected.column_names), expected
    )


def test_jobs_return_no_rows_on_empty_input(spark, empty_dir):
    assert token_product_candidates(spark, empty_dir).isEmpty()
    assert token_preference_redistribute(spark, empty_dir).isEmpty()
