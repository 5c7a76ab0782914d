"""Tests for approximate distinct counts and the wide-format shopper indicator matrix."""

from tests.odd_tables import write_tables
from tests.support import assert_same_table, run_sql
from tillhouse.functions import quoted
from tillhouse.operators.profiling import estimate_distinct
from tillhouse.plans.quality.profiles import approx_distinct_profile
from tillhouse.plans.quality.sql import EXACT_DISTINCT_COUNTS
from tillhouse.plans.shoppers.purchases import shopper_indicator_matrix
from tillhouse.plans.shoppers.sql import SHOPPER_INDICATOR_SUMS


def test_distinct_estimates_are_within_five_percent(spark, larger_sample_dir, odd_dir):
    for data_dir in (larger_sample_dir, odd_dir):
        exact = run_sql(EXACT_DISTINCT_COUNTS, data_dir).to_pandas()
        merged = (
            approx_distinct_profile(spark, data_dir)
            .toPandas()
            .merge(exact, on=["table_name", "column_name", "n_values"])
        )
        assert len(merged) == len(exact)
        assert (
            (merged.approx_distinct - merged.n_distinct).abs()
            <= (0.05 * merged.n_distinct).clip(lower=2)
        ).all()


def test_distinct_estimates_ignore_row_order_and_duplicates(spark):
    df = spark.range(0, 60_000, 1, 1).selectExpr("id", "string(NULL) AS nothing")
    shuffled_df = df.union(df).repartition(5)
    assert_same_table(
        estimate_distinct(df).drop("n_values"),
        estimate_distinct(shuffled_df).drop("n_values"),
    )


def test_indicator_matrix_has_selected_sums_and_unique_column_names(spark, odd_dir):
    matrix_df = shopper_indicator_matrix(spark, odd_dir, like="gender")
    assert matrix_df.columns == [
        "user_id",
        "gender_M",
        "gender_M ",
        "gender_M.`",
        "gender_m#",
    ]
    unpivoted_df = matrix_df.unpivot(
        "user_id", [quoted(name) for name in matrix_df.columns[1:]], "name", "n_rows"
    ).where("n_rows > 0")
    expected = run_sql(
        f"FROM ({SHOPPER_INDICATOR_SUMS}) WHERE feature LIKE 'gender%'", odd_dir
    )
    assert_same_table(
        unpivoted_df.selectExpr("user_id", "replace(name, '#') AS feature", "n_rows"),
        expected,
    )


def test_indicator_matrix_supports_thousands_of_columns(spark, tmp_path):
    rows = [
        {"row_id": code, "user_id": code % 2, "product_category": code}
        for code in range(2501)
    ]
    matrix = shopper_indicator_matrix(
        spark, write_tables(tmp_path, {"shopper_purchases": rows})
    ).toPandas()
    assert list(matrix.columns) == [
        "user_id",
        *(f"product_category_{code}" for code in range(1, 2501)),
    ]
    assert matrix.sort_values("user_id").to_numpy().tolist() == [
        [0, *[0, 1] * 1250],
        [1, *[1, 0] * 1250],
    ]
