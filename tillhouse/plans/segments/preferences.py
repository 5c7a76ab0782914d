"""Convert each segment's preferences for coarse labels into a probability distribution over leaf categories."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, union_all
from tillhouse.operators.joins import Catalogue, lookup_join
from tillhouse.operators.matching import most_similar
from tillhouse.operators.segmentation import MIN_SEGMENT_SIZE
from tillhouse.operators.token_sets import most_similar_by_words
from tillhouse.plans.catalog.candidates import extract_main_leaf_pairs
from tillhouse.plans.catalog.code_match import load_code_matches
from tillhouse.plans.catalog.preparation import transform_shoppers
from tillhouse.plans.catalog.price_table import harmonize_archive
from tillhouse.plans.catalog.taxonomy import load_taxonomy_and_products
from tillhouse.plans.segments.models import (
    INVOICE_FEATURES,
    Features,
    cluster_into_segments,
)
from tillhouse.plans.shoppers.purchases import SHOPPER_ATTRIBUTES
from tillhouse.sources.store import publish_table
from tillhouse.sources.tables import read_table

# Default weight for leaves with no matching label, so every category has a nonzero purchase probability.
UNMATCHED_WEIGHT = 0.01


def redistribute_preferences(
    label_counts: DataFrame,
    segment_cols: Sequence[str],
    category_paths: DataFrame,
    match_fn: Callable[..., DataFrame] = most_similar,
) -> DataFrame:
    """Return a ``probability`` for every ``leaf`` in ``category_paths``, summing to 1 per segment.

    ``label_counts`` holds a ``count`` per segment and ``label``. If a label is more similar to a main category
    than to any leaf, its share is split equally across that category's leaves; otherwise it is assigned to the
    most similar leaf. If several labels map to the same leaf, the lexicographically last one is used.
    ``match_fn`` performs the similarity matching.
    """
    segment_cols = list(segment_cols)
    spark = label_counts.sparkSession
    share = F.try_divide(
        "count",
        F.sum(F.when(F.col("label").isNotNull(), F.col("count"))).over(
            Window.partitionBy(*segment_cols)
        ),
    )
    label_shares, main_leaf_pairs = run_concurrently(
        spark,
        [
            lambda: materialize(label_counts.withColumn("share", share)),
            lambda: materialize(extract_main_leaf_pairs(category_paths)),
        ],
    )
    main_categories = main_leaf_pairs.groupBy("main_category").agg(
        F.count("*").alias("n_leaves")
    )
    leaves = main_leaf_pairs.select("leaf").distinct()
    main_matches, leaf_matches, all_leaves = run_concurrently(
        spark,
        [
            lambda: match_fn(
                label_shares, main_categories, "main_category", ["main_category"]
            ),
            lambda: match_fn(label_shares, leaves, "leaf", ["leaf"]),
            lambda: Catalogue(leaves),
        ],
    )
    best_matches = main_matches.join(
        leaf_matches.toDF("label", "leaf_score", "closest_leaf"), "label"
    )
    resolved_matches = best_matches.withColumn(
        "main_category", F.expr("if(score > leaf_score, main_category, NULL)")
    )
    label_to_leaf = lookup_join(
        resolved_matches, main_leaf_pairs, ["main_category"], "left"
    ).selectExpr(
        "label",
        "coalesce(leaf, closest_leaf) AS leaf",
        "if(leaf IS NULL, 1, n_leaves) AS n_shares",
    )
    matched_weights = (
        lookup_join(label_shares, label_to_leaf, ["label"])
        .groupBy(*segment_cols, "leaf")
        .agg(F.expr("max_by(share / n_shares, label) AS weight"))
    )
    segment_leaf_pairs = all_leaves.with_pages(
        label_shares.select(*segment_cols).distinct()
    ).select(*segment_cols, F.inline("page"))
    weights = segment_leaf_pairs.join(
        matched_weights, [*segment_cols, "leaf"], "left"
    ).fillna({"weight": UNMATCHED_WEIGHT})
    probability = F.col("weight") / F.sum("weight").over(
        Window.partitionBy(*segment_cols)
    )
    return weights.select(*segment_cols, "leaf", probability.alias("probability"))


def preference_redistribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute each branch's product line preferences across all leaf categories in ``run_products``."""
    return _compute_branch_preferences(spark, data_dir, most_similar)


def token_preference_redistribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute each branch's product line preferences across all leaf categories using token set similarity.

    For example, "Sports and travel" maps to the leaves of "Sports", regardless of the label's extra tokens.
    """
    return _compute_branch_preferences(spark, data_dir, most_similar_by_words)


def _compute_branch_preferences(
    spark: SparkSession, data_dir: str, match_fn: Callable[..., DataFrame]
) -> DataFrame:
    product_lines = (
        read_table(spark, data_dir, "commerce_invoices")
        .selectExpr("branch", "product_line AS label")
        .dropna()
    )
    category_paths = read_table(spark, data_dir, "run_products").select("category")
    return redistribute_preferences(
        product_lines.groupBy("branch", "label").count(),
        ["branch"],
        category_paths,
        match_fn,
    )


def _count_segment_labels(
    source: str, df: DataFrame, features: Features, label_col: str
) -> DataFrame:
    """Cluster a dataset into segments and count the rows per segment and label."""
    members, feature_space, clustering = cluster_into_segments(df, features)
    counts = members.groupBy("segment_id", F.col(label_col).alias("label")).count()
    segment_size = clustering.size_of("segment_id")
    enriched_counts = counts.withColumns(
        {
            "source": F.lit(source),
            "segment_share": F.try_divide(segment_size, F.lit(feature_space.n_rows)),
        }
    )
    return enriched_counts.filter(segment_size >= MIN_SEGMENT_SIZE)


def _count_shopper_labels(
    spark: SparkSession, data_dir: str, products: DataFrame
) -> DataFrame:
    code_matches = load_code_matches(spark, data_dir, products)
    purchases = transform_shoppers(
        read_table(spark, data_dir, "shopper_purchases"), code_matches
    )
    categorical_cols = [
        "category_name" if name == "product_category" else name
        for name in SHOPPER_ATTRIBUTES
    ]
    return _count_segment_labels(
        "shopper",
        purchases,
        Features(categorical_cols, ["purchase_usd"]),
        "category_name",
    )


def segment_preference_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit shopper and invoice segments and publish their purchase probabilities for every priced leaf category.

    Returns one row per ``source`` (``shopper`` or ``invoice``), ``segment_id`` and ``leaf``, with the segment's
    share of its source. Shopper preferences come from the store categories matched to their category codes, and
    invoice preferences from their product lines.
    """
    taxonomy, products = load_taxonomy_and_products(spark, data_dir)
    invoices = read_table(spark, data_dir, "commerce_invoices")
    *label_counts, category_paths = run_concurrently(
        spark,
        [
            lambda: _count_shopper_labels(spark, data_dir, products),
            lambda: _count_segment_labels(
                "invoice", invoices, INVOICE_FEATURES, "product_line"
            ),
            lambda: harmonize_archive(spark, data_dir, taxonomy, products).select(
                "category_path"
            ),
        ],
    )
    preferences = redistribute_preferences(
        union_all(label_counts),
        ["source", "segment_id", "segment_share"],
        category_paths,
    )
    return publish_table(preferences, output_dir, "segment_preferences")
