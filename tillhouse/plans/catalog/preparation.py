"""Clean the four raw datasets for use by the price table and the segment models.

Each dataset has a transformation, a ``prepare_*_file`` job that converts the raw CSV to a prepared CSV, and a
wrapper that runs that job on the archived tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import new_output_path, repartition_scan_if_needed
from tillhouse.functions.dates import strip_time
from tillhouse.functions.money import line_total, to_usd
from tillhouse.functions.text import (
    currency_amount,
    first_of_list,
    mean_rating,
    plain_decimal,
)
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.operators.ranking import add_group_numbers
from tillhouse.plans.catalog.code_match import match_codes
from tillhouse.plans.catalog.keywords import categorize
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.source_files import read_source, unpack_sources
from tillhouse.sources.tables import read_table

# Invoices have no customer ID, so these columns serve as a composite customer key.
INVOICE_CUSTOMER_COLUMNS = [
    "branch",
    "city",
    "customer_type",
    "gender",
    "payment_method",
]

_STORE_SOURCES = ("store_transactions", "store_products", "category_keywords")


def transform_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each store sale with its product name and category, and compute its revenue and cost."""
    return salted_join(sales, products, ["product_id"], ["sales_id"], "left").select(
        "sales_id",
        "unit_price",
        "quantity",
        F.col("main_category").alias("product_category"),
        "product_name",
        line_total().alias("revenue"),
        line_total("product_cost").alias("cost"),
    )


def transform_shoppers(shoppers: DataFrame, code_matches: DataFrame) -> DataFrame:
    """Convert shopper purchases to USD and replace each category code with its matched category name."""
    category_names = code_matches.selectExpr(
        "product_category", "matched_category AS category_name"
    )
    enriched = lookup_join(shoppers, category_names, ["product_category"], "left")
    return enriched.withColumn("purchase_usd", to_usd("purchase")).drop(
        "product_category", "purchase"
    )


def cast_invoice_columns(invoices: DataFrame) -> DataFrame:
    """Parse ``quantity`` as a number and strip the time of day from ``dtme``."""
    return invoices.withColumns(
        {"quantity": plain_decimal("quantity"), "dtme": strip_time("dtme")}
    )


def transform_invoices(invoices: DataFrame) -> DataFrame:
    """Cast the invoice columns, drop ``total`` and assign a ``customer_id`` per combination of customer attributes."""
    return add_group_numbers(
        cast_invoice_columns(invoices).drop("total"),
        INVOICE_CUSTOMER_COLUMNS,
        "customer_id",
        ["invoice_id"],
    )


def transform_listings(listings: DataFrame) -> DataFrame:
    """Extract the top-level category, numeric discount and price, and mean star rating of each scraped listing."""
    return repartition_scan_if_needed(listings).select(
        "sku",
        first_of_list("categories").alias("top_category"),
        "category_name",
        currency_amount("discount").alias("discount"),
        F.coalesce("final_price", F.lit(0.0)).alias("final_price"),
        mean_rating("rating_stars").alias("avg_rating"),
    )


def write_prepared(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``rows`` to ``<output_dir>/<name>.csv`` and return the stored data."""
    return write_csv(
        rows,
        f"{output_dir or new_output_path(rows.sparkSession, 'prepared')}/{name}.csv",
    )


def _read_store_sources(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    sales, products, keywords = (
        read_source(spark, source_dir, name) for name in _STORE_SOURCES
    )
    return sales, categorize(products, keywords)


def prepare_sales_file(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the raw store files and write ``sales.csv``."""
    return write_prepared(
        transform_sales(*_read_store_sources(spark, source_dir)), output_dir, "sales"
    )


def prepare_shoppers_file(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the raw shopper and store files and write ``shoppers.csv``."""
    shoppers = read_source(spark, source_dir, "shopper_purchases")
    matches = match_codes(shoppers, *_read_store_sources(spark, source_dir))
    return write_prepared(transform_shoppers(shoppers, matches), output_dir, "shoppers")


def prepare_invoices_file(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the raw, semicolon-delimited invoices and write ``invoices.csv``."""
    return write_prepared(
        transform_invoices(read_source(spark, source_dir, "commerce_invoices")),
        output_dir,
        "invoices",
    )


def prepare_listings_file(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the raw listings and write ``listings.csv``."""
    return write_prepared(
        transform_listings(read_source(spark, source_dir, "catalog_listings")),
        output_dir,
        "listings",
    )


def prepare_store_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the archived store sales: add product name, category, revenue and cost."""
    return prepare_sales_file(
        spark, unpack_sources(spark, data_dir, *_STORE_SOURCES), output_dir
    )


def prepare_shopper_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the archived shopper purchases: convert to USD and map category codes to store category names."""
    return prepare_shoppers_file(
        spark,
        unpack_sources(spark, data_dir, "shopper_purchases", *_STORE_SOURCES),
        output_dir,
    )


def prepare_commerce_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the archived invoices: extract the date, parse the quantity and derive a customer ID."""
    return prepare_invoices_file(
        spark, unpack_sources(spark, data_dir, "commerce_invoices"), output_dir
    )


def prepare_catalog_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the archived listings: extract the top-level category, discount, price and mean rating."""
    return prepare_listings_file(
        spark, unpack_sources(spark, data_dir, "catalog_listings"), output_dir
    )


def listing_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing counts, prices, discounts and ratings by top-level category."""
    return (
        transform_listings(read_table(spark, data_dir, "catalog_listings"))
        .groupBy("top_category")
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr("count(DISTINCT sku) AS n_products"),
            F.expr("min(nullif(final_price, 0)) AS min_price"),
            F.expr("avg(nullif(final_price, 0)) AS avg_price"),
            F.expr("max(nullif(final_price, 0)) AS max_price"),
            F.expr("count_if(discount > 0) / count(*) AS discounted_share"),
            F.expr("avg(nullif(avg_rating, 0)) AS avg_rating"),
        )
    )
