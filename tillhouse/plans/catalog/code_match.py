"""Map anonymized shopper category codes to the store categories with the closest standardized mean revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, union_all
from tillhouse.functions.money import line_total, to_usd
from tillhouse.operators.joins import Catalogue
from tillhouse.operators.scaling import standardize
from tillhouse.plans.catalog.keywords import categorized_products
from tillhouse.sources.tables import read_table


def match_codes(
    shoppers: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Match each category code to the store category with the nearest standardized mean revenue.

    ``products`` holds the categorized store products. The group means on both sides are standardized first, which
    makes them comparable across currencies and basket sizes.
    """
    revenue = line_total()
    product_totals = sales.groupBy("product_id").agg(
        F.sum(revenue).alias("revenue"), F.count(revenue).alias("n")
    )
    by_category = (
        product_totals.filter("n > 0")
        .join(products, "product_id")
        .groupBy("main_category")
    )
    by_code = shoppers.dropna(subset=["product_category", "purchase"]).groupBy(
        "product_category"
    )

    def to_z_scores(means: DataFrame, score_col: str) -> DataFrame:
        return standardize(materialize(means), {"mean": score_col}).drop("mean")

    code_scores, category_lookup = run_concurrently(
        shoppers.sparkSession,
        [
            lambda: to_z_scores(
                by_code.agg(F.avg("purchase").alias("mean")), "code_score"
            ),
            lambda: Catalogue(
                to_z_scores(
                    by_category.agg(F.expr("sum(revenue) / sum(n) AS mean")),
                    "category_score",
                )
            ),
        ],
    )

    def build_sort_key(category: Column) -> Column:
        # Round so that distances differing only by floating-point error tie and the category name breaks the tie.
        distance = F.round(F.abs(F.col("code_score") - category.category_score), 12)
        return F.struct(
            distance,
            category.main_category.alias("name"),
            category.category_score.alias("score"),
        )

    matches = category_lookup.best(code_scores, build_sort_key).filter(
        "best IS NOT NULL"
    )
    return matches.selectExpr(
        "product_category",
        "code_score",
        "best.name AS matched_category",
        "best.score AS category_score",
        "abs(code_score - best.score) AS distance",
    )


def load_code_matches(
    spark: SparkSession, data_dir: str, products: DataFrame | None = None
) -> DataFrame:
    """Compute the code matches for the tables in ``data_dir``, reusing the categorized ``products`` if given."""
    shoppers, sales = (
        read_table(spark, data_dir, name)
        for name in ("shopper_purchases", "store_transactions")
    )
    return match_codes(
        shoppers,
        sales,
        categorized_products(spark, data_dir) if products is None else products,
    )


def category_code_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper category code with its nearest store category and the total distance over all matches."""
    matches = load_code_matches(spark, data_dir)
    return matches.withColumn("total_distance", matches.agg(F.sum("distance")).scalar())


def standardize_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every shopper purchase and store sale with its revenue as a z-score within its own dataset."""
    sources = [
        ("shopper", "shopper_purchases", "row_id", to_usd("purchase")),
        ("store", "store_transactions", "sales_id", line_total()),
    ]
    revenue_dfs = (
        read_table(spark, data_dir, table)
        .select(F.lit(source), key, revenue)
        .toDF("source", "row_key", "revenue")
        for source, table, key, revenue in sources
    )
    return union_all(
        standardize(df, {"revenue": "scaled_revenue"}) for df in revenue_dfs
    )
