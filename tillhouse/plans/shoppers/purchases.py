"""Shopper demographics, spend statistics and features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, union_all
from tillhouse.functions.money import to_usd, total
from tillhouse.functions.text import parse_age_range
from tillhouse.operators.encoding import (
    IndicatorEncoder,
    nullify_baselines,
    decode_first_indicator,
    indicator_matrix,
    indicator_sums,
)
from tillhouse.operators.histograms import histogram
from tillhouse.operators.reshaping import select_columns_containing, melt
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table

SHOPPER_ATTRIBUTES = [
    "gender",
    "age",
    "occupation",
    "city_category",
    "stay_in_current_city_years",
    "marital_status",
    "product_category",
]
# Defaults used when none of a shopper's rows sets an indicator for the attribute.
BASELINE_OCCUPATION = 21
BASELINE_AGE_BAND = "0-17"


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper_purchases")


def _drop_null_users(purchases: DataFrame) -> DataFrame:
    return purchases.filter("user_id IS NOT NULL")


def build_shopper_profiles(purchases: DataFrame) -> DataFrame:
    """Return one row per shopper with purchase count, spend in USD and demographics decoded from all their rows."""
    shoppers = (
        _drop_null_users(nullify_baselines(purchases, ["occupation", "age"]))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_purchases"),
            F.log1p(F.count("*")).alias("log_purchases"),
            to_usd(total("purchase")).alias("total_usd"),
            F.expr("if(any(gender = 'M'), 'Male', 'Female') AS gender"),
            F.expr(
                "if(any(marital_status = 1), 'Married', 'Single') AS marital_status"
            ),
            decode_first_indicator("occupation", BASELINE_OCCUPATION).alias(
                "occupation"
            ),
            decode_first_indicator("age", BASELINE_AGE_BAND).alias("age_band"),
        )
    )
    age_low, age_high = parse_age_range("age_band")
    return shoppers.withColumns({"age_low": age_low, "age_high": age_high})


def shopper_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases into one profile per shopper."""
    return build_shopper_profiles(_read_purchases(spark, data_dir))


def occupation_mean_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank occupations by average total spend per shopper."""
    occupations = (
        build_shopper_profiles(_read_purchases(spark, data_dir))
        .groupBy("occupation")
        .agg(F.count("*").alias("n_users"), F.avg("total_usd").alias("mean_spend_usd"))
    )
    rank_window = Window.orderBy(F.round("mean_spend_usd", 6).desc(), "occupation")
    return occupations.withColumn("list_rank", F.row_number().over(rank_window))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count and the total and average spend in USD per category code."""
    return (
        _read_purchases(spark, data_dir)
        .filter("product_category IS NOT NULL")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("n_purchases"),
            to_usd(total("purchase")).alias("total_usd"),
            to_usd(F.avg("purchase")).alias("avg_usd"),
        )
    )


def shopper_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of purchase count and spend per shopper, on linear and log scales."""
    shoppers = materialize(
        _drop_null_users(_read_purchases(spark, data_dir))
        .groupBy("user_id")
        .agg(F.count("*").alias("purchases"), to_usd(total("purchase")).alias("spend"))
        .selectExpr(
            "purchases",
            "spend",
            "log1p(purchases) AS log_purchases",
            "log1p(spend) AS log_spend",
        )
    )
    binned = histogram(melt(shoppers, [], shoppers.columns, "double"), ["attribute"])
    return binned.withColumnsRenamed({"attribute": "measure", "count": "n_users"})


def shopper_demographic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of purchases and shoppers for each attribute value."""
    purchases = _read_purchases(spark, data_dir)
    total_rows = purchases.agg(F.count("*")).scalar()
    total_users = purchases.agg(F.count_distinct("user_id")).scalar()
    counts = (
        melt(purchases, ["user_id"], SHOPPER_ATTRIBUTES)
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    )
    return counts.select(
        "attribute",
        "value",
        "n_rows",
        (F.col("n_rows") / total_rows).alias("row_share"),
        "n_users",
        F.try_divide("n_users", total_users).alias("user_share"),
    )


def build_shopper_features(
    purchases: DataFrame, output_dir: str | None = None
) -> TableStore:
    """Publish purchase counts per shopper and attribute value, excluding each attribute's baseline (lowest) value.

    ``indicator_sums`` is in long format, with one row per shopper and feature. ``indicator_matrix`` holds the same
    sums in wide format, with one row per shopper and one column per feature.
    """
    store = TableStore(purchases.sparkSession, output_dir)
    masked_df = nullify_baselines(purchases, SHOPPER_ATTRIBUTES)
    sums, encoder = run_concurrently(
        store.spark,
        [
            lambda: store.replace(
                "indicator_sums",
                indicator_sums(
                    _drop_null_users(masked_df), ["user_id"], SHOPPER_ATTRIBUTES
                ),
            ),
            lambda: IndicatorEncoder(masked_df, SHOPPER_ATTRIBUTES),
        ],
    )
    sums_with_all_users = union_all(
        [sums, _drop_null_users(purchases).select("user_id")]
    )
    store.replace(
        "indicator_matrix",
        indicator_matrix(sums_with_all_users, ["user_id"], encoder.names()),
    )
    store.publish()
    return store


def shopper_indicator_sums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, like: str = ""
) -> DataFrame:
    """Publish the shopper-level features and return those whose name contains ``like``, in long format."""
    sums = build_shopper_features(_read_purchases(spark, data_dir), output_dir)[
        "indicator_sums"
    ]
    return sums.filter(F.col("feature").contains(like))


def shopper_indicator_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, like: str = ""
) -> DataFrame:
    """Publish the shopper-level features and return those whose name contains ``like``, one row per shopper."""
    matrix = build_shopper_features(_read_purchases(spark, data_dir), output_dir)[
        "indicator_matrix"
    ]
    return select_columns_containing(matrix, like, keep=["user_id"])
