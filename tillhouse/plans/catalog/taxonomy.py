"""Flatten the category tree, map its nodes to source datasets and match free-text labels to its nodes."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, union_all
from tillhouse.functions.text import first_of_list
from tillhouse.operators.matching import most_similar
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.trees import build_root_paths
from tillhouse.plans.catalog.code_match import load_code_matches
from tillhouse.plans.catalog.keywords import categorized_products
from tillhouse.plans.catalog.preparation import write_prepared
from tillhouse.sources.tables import read_table

PATH_SEPARATOR = " > "
NO_PARENT = "-"
# Source assigned to nodes that exist only to group other nodes.
NO_SOURCE = "Surrogate"


def flatten(nodes: DataFrame) -> DataFrame:
    """Flatten the tree to one row per node reachable from a root.

    Each row has a positional ``cat_id`` such as ``1-2-3``, along with the node's level, path and depth-first order.
    """
    paths = build_root_paths(
        nodes, "node_id", "parent_node_id", "sibling_order", "cat_name"
    )
    positions = F.col("positions").cast("array<string>")
    level = F.size("positions")
    return add_row_numbers(paths, ["positions"], "tree_order").select(
        F.array_join(positions, "-").alias("cat_id"),
        F.when(level > 1, F.array_join(F.slice(positions, 1, level - 1), "-"))
        .otherwise(NO_PARENT)
        .alias("parent_id"),
        level.alias("level"),
        F.element_at("labels", -1).alias("cat_name"),
        F.array_join("labels", PATH_SEPARATOR).alias("path"),
        "tree_order",
    )


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the category tree in ``data_dir``."""
    return flatten(read_table(spark, data_dir, "category_nodes"))


def load_taxonomy_and_products(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Compute the flattened taxonomy and the categorized store products concurrently, ready for reuse."""
    return run_concurrently(
        spark,
        [
            lambda: read_taxonomy(spark, data_dir),
            lambda: materialize(categorized_products(spark, data_dir)),
        ],
    )


def taxonomy_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the category tree into ``taxonomy.csv``."""
    return write_prepared(read_taxonomy(spark, data_dir), output_dir, "taxonomy")


def build_source_mapping(
    taxonomy: DataFrame, labels_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Map each node to the first source that uses its name, ignoring case.

    ``labels_by_source`` holds one single-column DataFrame per source, in order of precedence.
    """
    ranked_labels = union_all(
        df.toDF("label")
        .distinct()
        .select(F.lower("label").alias("name"), F.lit(rank).alias("rank"))
        for rank, df in enumerate(labels_by_source.values())
    )
    first_source = ranked_labels.groupBy("name").agg(
        F.lit(list(labels_by_source))[F.min("rank")].alias("source_table")
    )
    return taxonomy.join(
        first_source, F.lower("cat_name") == F.col("name"), "left"
    ).select(
        "cat_id",
        F.col("cat_name").alias("raw_category_label"),
        F.coalesce("source_table", F.lit(NO_SOURCE)).alias("source_table"),
    )


def _read_listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    category_lists = (
        read_table(spark, data_dir, "catalog_listings").select("categories").distinct()
    )
    return category_lists.select(first_of_list("categories").alias("label"))


def _read_invoice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commerce_invoices").selectExpr(
        "product_line AS label"
    )


def category_source_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``mapping.csv``, which maps each taxonomy node to the dataset its name comes from."""
    taxonomy, products = load_taxonomy_and_products(spark, data_dir)
    sold_product_ids = (
        read_table(spark, data_dir, "store_transactions")
        .select("product_id")
        .distinct()
    )
    labels_by_source = {
        "Product": _read_listing_labels(spark, data_dir),
        "Commerce": _read_invoice_labels(spark, data_dir),
        "Customer": load_code_matches(spark, data_dir, products).select(
            "matched_category"
        ),
        "Transaction": products.join(sold_product_ids, "product_id").select(
            "main_category"
        ),
    }
    return write_prepared(
        build_source_mapping(taxonomy, labels_by_source), output_dir, "mapping"
    )


def deduplicate_nodes_by_name(taxonomy: DataFrame) -> DataFrame:
    """Keep the last node in tree order for each ``cat_name``, with the name's first position as ``first_order``."""
    return taxonomy.groupBy("cat_name").agg(
        F.max_by("cat_id", "tree_order").alias("cat_id"),
        F.max_by("path", "tree_order").alias("category_path"),
        F.min("tree_order").alias("first_order"),
    )


def match_labels(
    labels: DataFrame,
    taxonomy: DataFrame,
    match_fn: Callable[..., DataFrame] = most_similar,
) -> DataFrame:
    """Match each distinct, non-empty ``label`` to the node with the most similar name, breaking ties by tree order."""
    matches = match_fn(
        labels.filter("label != ''"),
        deduplicate_nodes_by_name(taxonomy),
        "cat_name",
        ["first_order"],
    )
    return matches.select("label", "cat_name", "cat_id", "category_path", "score")


def fuzzy_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every category label of the listings and invoices to a node of the category tree."""
    labels = _read_listing_labels(spark, data_dir).union(
        _read_invoice_labels(spark, data_dir)
    )
    return match_labels(labels, read_taxonomy(spark, data_dir))
