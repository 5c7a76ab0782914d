"""Sample synthetic customers, products and category choices from observed distributions, and validate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize, union_all
from tillhouse.functions.chance import DEFAULT_SEED, normal, uniform
from tillhouse.operators.densities import Densities, scott_bandwidth
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshaping import repeat_rows
from tillhouse.operators.sampling import sample_weighted, sample_at_most
from tillhouse.operators.segmentation import SegmentDistributions, compare_shares
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.runs.views import CUSTOMER_KEY, get_customer_segments, purchases
from tillhouse.plans.segments.customers import (
    CUSTOMER_ATTRIBUTES,
    STORE_CUSTOMER_MEASURES,
)
from tillhouse.sources.tables import CUSTOMER_TYPES, read_runs, read_table

SAMPLE_ROWS = 10_000
PRODUCTS_PER_CATEGORY = 1_000
MIN_POPULATION = 1_000
# Lower bound for sampled prices and quantities; also the default mean when there are no observations.
MIN_SAMPLED_VALUE = 1.0
# Minimum number of distinct categories purchased before a customer's budget is sampled from their own history.
MIN_BUDGET_CATEGORIES = 5
# The real dataset that each synthetic customer type is modelled on.
REAL_SOURCES = {"cust1": "shopper_purchases", "cust2": "commerce_invoices"}


def sample_rows_capped(
    spark: SparkSession,
    data_dir: str,
    count: int = SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic uniform sample of at most ``count`` shopper purchases."""
    return sample_at_most(
        read_table(spark, data_dir, "shopper_purchases"), count, ["row_id"], seed
    )


def sample_category_choices(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one category per customer, weighted by their segment's purchase frequency."""
    runs = read_runs(spark, data_dir, "transactions", "cust1", "cust2")
    customers = materialize(get_customer_segments(runs).dropna())
    segment_cols = ["cust_type", "segment_id"]
    purchases_df = lookup_join(
        purchases(runs["transactions"]).filter("category IS NOT NULL"),
        customers,
        CUSTOMER_KEY,
    )
    frequencies = materialize(
        purchases_df.groupBy(*segment_cols, "category").agg(
            F.count("*").alias("weight")
        )
    )
    return sample_weighted(
        customers, frequencies, segment_cols, "category", CUSTOMER_KEY, seed
    )


def customer_budget_density(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a kernel density to each eligible customer's order values and sample one ``budget`` from it.

    Sampling picks the purchase with the lowest seeded random value, which avoids collecting purchase histories.
    """
    purchases_df = purchases(read_table(spark, data_dir, "run_transactions")).dropna(
        subset=[*CUSTOMER_KEY, "category", "amount"]
    )
    customers = (
        purchases_df.filter(F.col("cust_type").isin(*CUSTOMER_TYPES.values()))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count("*").alias("n_purchases"),
            F.avg("amount").alias("mean_value"),
            scott_bandwidth(F.count("*"), F.stddev_samp("amount")).alias("bandwidth"),
            F.min_by("amount", uniform(f"{seed}:purchase", "transaction_id")).alias(
                "picked"
            ),
            F.count_distinct("category").alias("n_categories"),
        )
    )
    budget = F.col("picked") + F.col("bandwidth") * normal(seed, *CUSTOMER_KEY)
    eligible_customers = customers.filter(
        F.col("n_categories") >= MIN_BUDGET_CATEGORIES
    )
    return eligible_customers.withColumn("budget", budget).drop(
        "picked", "n_categories"
    )


def sample_assortment(
    densities: Densities, category_col: str, per_category: int, seed: int
) -> DataFrame:
    """Generate ``per_category`` products per category, sampling ``unit_price`` and ``avg_quantity`` independently.

    ``densities`` must be keyed by ``category_col`` and ``attribute`` (``price`` or ``quantity``).
    """
    sample_keys = repeat_rows(
        densities.specs.select(category_col, "attribute"), per_category, "product_no"
    )
    samples = densities.sample(sample_keys, sample_keys.columns, seed)
    return samples.groupBy(category_col, "product_no").agg(
        *(
            F.greatest(
                F.max(F.when(F.col("attribute") == attribute, F.col("value"))),
                F.lit(MIN_SAMPLED_VALUE),
            ).alias(name)
            for attribute, name in (
                ("price", "unit_price"),
                ("quantity", "avg_quantity"),
            )
        )
    )


def synthesize_products(
    spark: SparkSession,
    data_dir: str,
    per_category: int = PRODUCTS_PER_CATEGORY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a synthetic assortment from the distributions of purchase price and quantity in each category."""
    purchases_df = purchases(read_table(spark, data_dir, "run_transactions"))
    measures = purchases_df.selectExpr(
        "category", "unit_price AS price", "double(quantity) AS quantity"
    )
    values = measures.unpivot("category", None, "attribute", "value")
    densities = Densities.fit(
        values, ["category", "attribute"], default_mean=MIN_SAMPLED_VALUE
    )
    return sample_assortment(densities, "category", per_category, seed)


def synthesize_customers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic population that matches the store customers in size and segment distributions."""
    attributes = CUSTOMER_ATTRIBUTES["cust1"]
    customers = get_latest_records(
        read_table(spark, data_dir, "run_cust1"), ["unique_id"]
    )
    members = materialize(
        customers.select("segment_id", *attributes, *STORE_CUSTOMER_MEASURES)
    )
    model = SegmentDistributions.fit(members, attributes, STORE_CUSTOMER_MEASURES)
    return model.synthesize(max(model.population(), MIN_POPULATION), seed)


def compare_real_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the attribute distributions of the runs' synthetic customers with those of their source datasets."""
    return union_all(
        compare_shares(
            read_table(spark, data_dir, real_table),
            get_latest_records(
                read_table(spark, data_dir, f"run_{source_system}"), ["unique_id"]
            ),
            CUSTOMER_ATTRIBUTES[source_system],
        ).select(F.lit(source_system).alias("source_system"), "*")
        for source_system, real_table in REAL_SOURCES.items()
    )
