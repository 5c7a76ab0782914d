"""Categorize free-text labels and product names by token-set matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import union_all
from tillhouse.functions.text import first_of_list
from tillhouse.operators.token_sets import match_by_token_set
from tillhouse.plans.catalog.taxonomy import deduplicate_nodes_by_name, read_taxonomy
from tillhouse.sources.tables import read_table

MATCH_COLUMNS = ["source", "label", "n_rows", "target", "score", "category"]


def match_to_taxonomy(labels: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add the best-matching taxonomy node name for each ``label`` as ``target``, and its path as ``category``."""
    candidates = deduplicate_nodes_by_name(taxonomy).selectExpr(
        "cat_name AS target", "category_path AS category", "first_order"
    )
    return match_by_token_set(labels, candidates, "target", ["first_order"]).drop(
        "first_order"
    )


def match_to_keywords(labels: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the best-matching keyword for each ``label`` as ``target``, and its main category as ``category``."""
    candidates = keywords.selectExpr(
        "keyword AS target", "main_category AS category", "keyword_rank"
    )
    return match_by_token_set(labels, candidates, "target", ["keyword_rank"]).drop(
        "keyword_rank"
    )


def token_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match category labels to the taxonomy and product names to keywords, ignoring token order and extra tokens.

    Returns one row per source and distinct, non-empty label, with its source row count.
    """

    def count_labels(source: str, table: str, label: Column) -> DataFrame:
        labels = read_table(spark, data_dir, table).select(
            F.lit(source).alias("source"), label.alias("label")
        )
        counts = labels.groupBy("source", "label").agg(
            F.count_if(F.col("label") != "").alias("n_rows")
        )
        return counts.filter("n_rows > 0")

    category_labels = [
        count_labels("listing", "catalog_listings", first_of_list("categories")),
        count_labels("invoice", "commerce_invoices", F.col("product_line")),
        count_labels("transaction", "run_transactions", F.col("category")),
    ]
    product_names = count_labels("product", "store_products", F.col("product_name"))
    matches = [
        match_to_taxonomy(union_all(category_labels), read_taxonomy(spark, data_dir)),
        match_to_keywords(
            product_names, read_table(spark, data_dir, "category_keywords")
        ),
    ]
    return union_all(matches).select(*MATCH_COLUMNS)
