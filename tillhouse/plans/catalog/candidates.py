"""Match the categories that customers request to product category paths."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_name, path_leaf, path_root
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.matching import similar_pairs
from tillhouse.operators.token_sets import pairs_by_words
from tillhouse.plans.runs.views import get_current_products
from tillhouse.sources.tables import read_table

# A category path matches a label if its similarity score is strictly above this threshold.
MIN_SIMILARITY_SCORE = 80


def extract_main_leaf_pairs(paths: DataFrame) -> DataFrame:
    """Return the distinct ``main_category`` and ``leaf`` pairs in a column of paths, skipping root-only paths."""
    nested_paths = paths.toDF("path").filter(F.col("path").contains(">")).distinct()
    segments = {"main_category": path_root("path"), "leaf": path_leaf("path")}
    return nested_paths.select(
        *(normalize_name(segment).alias(name) for name, segment in segments.items())
    ).distinct()


def main_category_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf categories in use under each main category."""
    pairs = extract_main_leaf_pairs(
        read_table(spark, data_dir, "run_products").select("category")
    )
    return pairs.groupBy("main_category").agg(
        F.sort_array(F.collect_list("leaf")).alias("leaves"),
        F.count("*").cast("int").alias("n_leaves"),
    )


def category_product_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate products for each requested category by fuzzy matching on the category path."""
    return _find_similar_products(spark, data_dir, similar_pairs)


def token_product_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate products for each requested category by token-set matching on the category path.

    Token order and path level are ignored: "fruit, fresh" matches "Grocery > Fresh Produce > Fruit", while "tea"
    does not match "Steam Irons".
    """
    return _find_similar_products(spark, data_dir, pairs_by_words)


def _find_similar_products(
    spark: SparkSession, data_dir: str, match_fn: Callable[..., DataFrame]
) -> DataFrame:
    labels = read_table(spark, data_dir, "run_transactions").selectExpr(
        "category AS label"
    )
    products = get_current_products(read_table(spark, data_dir, "run_products")).select(
        "product_id", "category"
    )
    matches = match_fn(
        labels,
        products.selectExpr("category AS target"),
        at_least=MIN_SIMILARITY_SCORE + 1,
    )
    candidates = lookup_join(
        products, matches.withColumnRenamed("target", "category"), ["category"]
    )
    return candidates.select("label", "product_id", "category", "score")
