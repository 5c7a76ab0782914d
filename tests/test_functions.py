"""Tests for column expressions against hand-computed cases. The malformed strings are synthetic."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import ks_distance, normal_cdf
from tillhouse.execution import create_local_df
from tillhouse.functions import chance, dates, money, text
from tillhouse.functions.similarity import edit_similarity, partial_similarity

DAY = dt.date(2025, 1, 2)


@pytest.fixture
def check(spark):
    def assert_cases(function, cases, schema="value string"):
        df = create_local_df(
            spark,
            [case if isinstance(case, tuple) else (case,) for case in cases],
            schema,
        )
        results = [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_purchase_date_parses_three_formats_and_returns_null_otherwise(check):
    invalid = [
        None,
        "",
        "2025/13/01",
        "20250230",
        "2025-1-2",
        " 20250102",
        "20250102\n",
        "20250102.00",
        "00000102",
    ]
    check(
        dates.purchase_date,
        dict.fromkeys(["20250102", "20250102.0", "2025-01-02"], DAY)
        | dict.fromkeys(invalid),
    )


def test_leading_date_is_validated_but_date_parts_are_not(check):
    check(
        dates.leading_date,
        {
            "2025-01-02 10:00:00": DAY,
            "2025-01-02": DAY,
            "2025-02-30 1": None,
            "x2025-01-02": None,
        },
    )
    check(
        lambda value: F.array(*dates.extract_date_parts(value).values()),
        {"2025-02-30 1": ["30", "02", "2025"], "soon": [None] * 3},
    )


def test_formats_date_key_display_date_and_padded_weekday_name(check):
    check(dates.date_key, {DAY: 20250102, None: None}, "value date")
    check(dates.display_date, {DAY: "01/02/25"}, "value date")
    check(dates.weekday_name, {DAY: "Thursday "}, "value date")


def test_null_input_gives_null_line_total_and_zero_order_value(check):
    check(
        money.line_total, {(2.5, 2): 5.0, (None, 2): None}, "price double, quantity int"
    )
    check(
        money.order_value,
        {(2.5, -2): -5.0, (2.5, None): 0.0},
        "price double, quantity int",
    )


def test_invalid_prices_default_to_one(check):
    check(
        money.positive_price,
        {0.5: 0.5, 0.0: 1.0, -2.0: 1.0, None: 1.0, float("nan"): 1.0},
        "value double",
    )


def test_plain_decimal_rejects_other_number_formats(check):
    check(
        text.plain_decimal,
        {"3": 3.0, "-3.50": -3.5}
        | dict.fromkeys(["two", "1e3", ".5", "3.", " 3", "1,5", None]),
    )


def test_currency_amount_parses_text_after_first_character(check):
    amounts = {"$1.50": 1.5, "€2": 2.0, "15": 5.0, "😀3": 3.0, "\n4": 4.0}
    check(
        text.currency_amount,
        amounts | dict.fromkeys(["0", "$", "$1 off", "$-1", "$1\n", None], 0.0),
    )


def test_list_literals_are_parsed_without_being_evaluated(check):
    invalid = [
        "[]",
        '["Toys", "Pu',
        '["Toys", "Pu]',
        '["Toys", ["a"]',
        "Toys",
        "__import__('os')",
        None,
    ]
    check(
        text.first_of_list,
        {"['Toys', 'Kites']": "Toys", '["Kid\'s, new"]': "Kid's, new"}
        | dict.fromkeys(invalid),
    )


def test_mean_rating_is_weighted_by_vote_count(check):
    without_votes = [
        "{}",
        '{"five_stars": 0}',
        '{"five_stars": 3, "one',
        '{"five_stars": 3, "o}',
        None,
    ]
    rated = {
        "{'five_stars': 1, 'one_star': 1}": 3.0,
        '{"four_stars": 1, "unrated": 1}': 2.0,
    }
    check(text.mean_rating, rated | dict.fromkeys(without_votes, 0.0))


def test_open_ended_age_ranges_are_capped_at_eighty(check):
    cases = {
        "18-25": [18, 25],
        "55+": [55, 80],
        "1-2-3": [1, 80],
        "not given": [None, None],
        None: [None, None],
    }
    check(lambda age_range: F.array(*text.parse_age_range(age_range)), cases)


def test_byte_sizes_are_formatted_in_binary_units(check):
    check(
        text.size_text,
        {512: "512 B", 1023: "1023 B", 1536: "1.5 KB", 2_097_152: "2.0 MB"},
        "value bigint",
    )


def test_similarities_count_characters_not_bytes(check):
    schema = "a string, b string"
    check(
        edit_similarity,
        {("crème", "creme"): 0.8, ("", ""): 0.0, ("a", ""): 0.0},
        schema,
    )
    cases = {
        ("kite", "big kite"): 100,
        ("a puzzle box", "puzzel"): 67,
        ("abcdefgh", "abcdexyz"): 63,
        ("", "a"): 0,
    }
    check(
        partial_similarity, cases | {("?a", "x😀a"): 50, ("a\nb", "xa\nc"): 67}, schema
    )


def test_partial_similarity_finds_match_at_end_of_long_string(check):
    check(
        partial_similarity,
        {("zé " * 100_000 + "mackarel", "mackerel"): 88},
        "a string, b string",
    )


def test_hash_based_random_numbers_follow_expected_distributions(spark):
    random_columns = [
        chance.uniform(1, "id"),
        chance.uniform(2, "id"),
        chance.normal(1, "id"),
        chance.uniform_integer(1, 9, 1, "id"),
    ]
    uniform_1, uniform_2, normal, digits = (
        spark.range(20_000).select(*random_columns).toPandas().to_numpy().T
    )
    assert ks_distance(uniform_1) < 0.015
    assert ks_distance(normal_cdf(normal)) < 0.015
    assert abs(np.corrcoef(uniform_1, uniform_2)[0, 1]) < 0.03
    assert set(digits) == set(range(1, 10))
