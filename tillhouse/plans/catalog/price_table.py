"""Build the price table: unit price and purchase quantity statistics per category."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.execution import (
    run_concurrently,
    materialize,
    new_output_path,
    new_scratch_path,
    union_all,
)
from tillhouse.functions import quoted
from tillhouse.functions.chance import DEFAULT_SEED, uniform_integer
from tillhouse.functions.text import path_root
from tillhouse.operators.densities import Densities
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.matching import most_similar
from tillhouse.operators.reshaping import repeat_rows
from tillhouse.operators.token_sets import most_similar_by_words
from tillhouse.plans.catalog.code_match import load_code_matches
from tillhouse.plans.catalog.preparation import (
    transform_listings,
    transform_sales,
    cast_invoice_columns,
    write_prepared,
)
from tillhouse.plans.catalog.taxonomy import (
    match_labels,
    deduplicate_nodes_by_name,
    build_source_mapping,
    load_taxonomy_and_products,
)
from tillhouse.sources.csv_files import discover_columns, read_csv, read_header
from tillhouse.sources.store import TableStore, publish_tables
from tillhouse.sources.tables import BIGINT, DOUBLE, TEXT, columns, read_table

log = logging.getLogger(__name__)

# Listings have a price but no quantity, so a quantity is sampled from this range.
LISTING_QUANTITY_RANGE = (1, 99)
# Header substrings used to identify the columns of the store sales file.
SALES_COLUMN_HINTS = {
    "product_category": ["category"],
    "unit_price": ["price", "unit"],
    "quantity": ["quantity"],
}
# Fallback for a category's distribution when the observed mean is null or 0.
DEFAULT_MEAN = 1.0
MEASURES = ("price", "quantity")


def harmonize(
    taxonomy: DataFrame,
    listings: DataFrame,
    invoices: DataFrame,
    sales: DataFrame | None,
    seed: int = DEFAULT_SEED,
    match: Callable[..., DataFrame] = most_similar,
) -> DataFrame:
    """Union the prepared datasets into a common schema of source, category path, price and quantity.

    No rows are dropped. Listing and invoice labels are fuzzy-matched to the most similar node; store categories
    must match a node name exactly. Duplicate listings are numbered so that each samples its own quantity.
    """
    listing_rows = listings.selectExpr(
        "'listing' AS source",
        "string(sku) AS source_key",
        "top_category AS label",
        "final_price AS unit_price",
    )
    invoice_rows = invoices.selectExpr(
        "'invoice' AS source",
        "invoice_id AS source_key",
        "product_line AS label",
        "unit_price",
        "quantity",
    )
    numbered = repeat_rows(
        listing_rows.groupBy(*listing_rows.columns).agg(F.count("*").alias("copies")),
        "copies",
        "copy",
    )
    sampled_quantity = uniform_integer(
        *LISTING_QUANTITY_RANGE, seed, *listing_rows.columns, "copy"
    )
    labelled_rows = union_all(
        [numbered.withColumn("drawn_quantity", sampled_quantity), invoice_rows]
    )
    matches = materialize(
        match_labels(union_all([listing_rows, invoice_rows]), taxonomy, match)
    )
    joined_dfs = [lookup_join(labelled_rows, matches, ["label"], "left")]
    if sales is not None:
        store_rows = sales.selectExpr(
            "'store' AS source",
            "string(sales_id) AS source_key",
            "product_category AS cat_name",
            "unit_price",
            "double(quantity) AS quantity",
        )
        joined_dfs.append(
            lookup_join(
                store_rows, deduplicate_nodes_by_name(taxonomy), ["cat_name"], "left"
            )
        )
    return union_all(joined_dfs).select(
        "source",
        "source_key",
        "category_path",
        "unit_price",
        "quantity",
        "drawn_quantity",
    )


def _select_observations(harmonized: DataFrame) -> DataFrame:
    matched = harmonized.filter("category_path IS NOT NULL")
    return matched.selectExpr(
        "category_path",
        "unit_price AS price",
        "coalesce(quantity, drawn_quantity) AS quantity",
    )


def compute_price_statistics(densities: Densities) -> DataFrame:
    """Return the mean and sample standard deviation of price and quantity for each non-root category."""
    metrics = {
        "avg_unit_price": ("sample_mean", "price"),
        "std_price": ("sample_std", "price"),
        "avg_quantity": ("sample_mean", "quantity"),
        "std_quantity": ("sample_std", "quantity"),
        "quantity_count": ("n_values", "quantity"),
    }
    return _pivot_by_category(
        densities.specs.filter(F.col("category_path").contains(">")), metrics
    )


def _pivot_by_category(
    specs: DataFrame, metrics: dict[str, tuple[str, str]]
) -> DataFrame:
    """Pivot ``specs`` to one row per category; ``metrics`` maps each output column to a (column, measure) pair."""
    return specs.groupBy("category_path").agg(
        *(
            F.expr(f"max({column}) FILTER (WHERE attribute = '{measure}') AS {name}")
            for name, (column, measure) in metrics.items()
        )
    )


def impute_singletons(statistics: DataFrame, like_for_like: bool = False) -> DataFrame:
    """Impute the statistics of single-observation categories with means over their main category.

    By default, following the established rule, ``std_price`` is imputed from the ratios of mean to standard
    deviation and ``avg_quantity`` from the observation counts. With ``like_for_like``, each statistic is imputed
    from its own column instead.
    """
    source_exprs = {
        name: name
        for name in ("avg_unit_price", "std_price", "avg_quantity", "std_quantity")
    }
    if not like_for_like:
        source_exprs |= {
            "std_price": "try_divide(avg_unit_price, std_price)",
            "avg_quantity": "quantity_count",
        }
    is_singleton = F.col("quantity_count") == 1
    window = Window.partitionBy(path_root("category_path"))
    imputed_cols = {
        name: F.when(is_singleton, F.avg(F.expr(expr)).over(window)).otherwise(
            F.col(name)
        )
        for name, expr in source_exprs.items()
    }
    return statistics.withColumns(imputed_cols | {"imputed": is_singleton})


def fit_category_densities(harmonized: DataFrame) -> Densities:
    """Fit a price and a quantity distribution for each category path, keyed by path and ``attribute``."""
    values = _select_observations(harmonized).unpivot(
        "category_path", list(MEASURES), "attribute", "value"
    )
    fitted = Densities.fit(
        values, ["category_path", "attribute"], default_mean=DEFAULT_MEAN
    )
    mean = F.when(F.col("mean") == 0, DEFAULT_MEAN).otherwise(F.col("mean"))
    return Densities(fitted.specs.withColumn("mean", mean), fitted.support)


def save_category_densities(densities: Densities, root: str | None) -> TableStore:
    tables = {"density_specs": densities.specs, "density_support": densities.support}
    return publish_tables(densities.specs.sparkSession, root, tables)


def load_category_densities(store: TableStore) -> Densities:
    """Load the stored distributions, which can be sampled without the source data."""
    return Densities(store["density_specs"], store["density_support"])


def _read_sales(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the store sales file, identifying its columns from the header.

    Return ``None`` if the file or a required column is missing.
    """
    try:
        column_mapping = discover_columns(
            read_header(spark, path).names, SALES_COLUMN_HINTS
        )
    except FileNotFoundError:
        column_mapping = None
    if column_mapping is None:
        log.warning(
            "%s has no category, price and quantity columns; going on without store sales.",
            path,
        )
        return None
    column_types = {
        column_mapping["product_category"]: TEXT,
        column_mapping["unit_price"]: DOUBLE,
        column_mapping["quantity"]: DOUBLE,
    }
    df = read_csv(spark, path, columns(sales_id=TEXT, **column_types))
    return df.selectExpr(
        "sales_id",
        *(f"{quoted(name)} AS {alias}" for alias, name in column_mapping.items()),
    )


def build_price_table(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Build ``price_table.csv`` and the ``distributions`` table store in ``output_dir`` from the prepared CSV files.

    ``source_dir`` contains ``taxonomy.csv``, ``mapping.csv``, ``listings.csv``, ``invoices.csv`` and ``sales.csv``.
    """

    def read_prepared(name: str, **column_types: object) -> DataFrame:
        return read_csv(spark, f"{source_dir}/{name}.csv", columns(**column_types))

    paths = read_prepared("taxonomy", cat_id=TEXT, path=TEXT)
    nodes = read_prepared("mapping", cat_id=TEXT, raw_category_label=TEXT).join(
        paths, "cat_id"
    )
    taxonomy = nodes.selectExpr(
        "cat_id",
        "raw_category_label AS cat_name",
        "path",
        "split(cat_id, '-')::array<int> AS tree_order",
    )
    harmonized = harmonize(
        taxonomy,
        read_prepared("listings", sku=BIGINT, top_category=TEXT, final_price=DOUBLE),
        read_prepared(
            "invoices",
            invoice_id=TEXT,
            product_line=TEXT,
            unit_price=DOUBLE,
            quantity=DOUBLE,
        ),
        _read_sales(spark, f"{source_dir}/sales.csv"),
    )
    return _publish_prices(harmonized, output_dir)


def _publish_prices(harmonized: DataFrame, output_dir: str) -> DataFrame:
    densities = fit_category_densities(harmonized)
    price_table, _ = run_concurrently(
        harmonized.sparkSession,
        [
            lambda: write_prepared(
                impute_singletons(compute_price_statistics(densities)),
                output_dir,
                "price_table",
            ),
            lambda: save_category_densities(densities, f"{output_dir}/distributions"),
        ],
    )
    return price_table


def _load_prepared_datasets(
    spark: SparkSession, data_dir: str, products: DataFrame
) -> dict[str, DataFrame]:
    return {
        "listings": transform_listings(read_table(spark, data_dir, "catalog_listings")),
        "invoices": cast_invoice_columns(
            read_table(spark, data_dir, "commerce_invoices")
        ),
        "sales": transform_sales(
            read_table(spark, data_dir, "store_transactions"), products
        ),
    }


def harmonize_archive(
    spark: SparkSession, data_dir: str, taxonomy: DataFrame, products: DataFrame
) -> DataFrame:
    """Harmonize the tables in ``data_dir`` using the given flattened taxonomy and categorized products."""
    return harmonize(taxonomy, **_load_prepared_datasets(spark, data_dir, products))


def harmonize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union listings, invoices and store sales into a common schema of category path, price and quantity."""
    return harmonize_archive(
        spark, data_dir, *load_taxonomy_and_products(spark, data_dir)
    )


def price_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the archived datasets as prepared CSV files and build the price table from them."""
    taxonomy, products = load_taxonomy_and_products(spark, data_dir)
    datasets = _load_prepared_datasets(spark, data_dir, products)
    source_dir = new_scratch_path(spark, "prepared")

    def write_dataset(name: str, *cols: str) -> DataFrame:
        return write_prepared(datasets[name].select(*cols), source_dir, name)

    listings, invoices, sales, matches, _ = run_concurrently(
        spark,
        [
            partial(write_dataset, "listings", "sku", "top_category", "final_price"),
            partial(
                write_dataset, "invoices", "product_line", "unit_price", "quantity"
            ),
            partial(
                write_dataset, "sales", "product_category", "unit_price", "quantity"
            ),
            lambda: materialize(load_code_matches(spark, data_dir, products)),
            partial(write_prepared, taxonomy, source_dir, "taxonomy"),
        ],
    )
    labels_by_source = {
        "Product": listings.select("top_category"),
        "Commerce": invoices.select("product_line"),
        "Customer": matches.select("matched_category"),
        "Transaction": sales.select("product_category"),
    }
    write_prepared(
        build_source_mapping(taxonomy, labels_by_source), source_dir, "mapping"
    )
    return build_price_table(
        spark, source_dir, output_dir or new_output_path(spark, "prices")
    )


def token_price_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the price table and its distributions, matching labels to the taxonomy by token-set similarity.

    A label with reordered or extra words still counts towards the category it names, whereas edit distance would
    favour any name of a similar length. The output layout is the same as for ``build_price_table``.
    """
    taxonomy, products = load_taxonomy_and_products(spark, data_dir)
    harmonized = harmonize(
        taxonomy,
        **_load_prepared_datasets(spark, data_dir, products),
        match=most_similar_by_words,
    )
    return _publish_prices(harmonized, output_dir or new_output_path(spark, "prices"))


def category_distribution_specs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store the price and quantity distributions, and return one row of parameters per category."""
    store = save_category_densities(
        fit_category_densities(harmonize_sources(spark, data_dir)), output_dir
    )
    spec_cols = {
        "count": "n_values",
        "dist_type": "dist_type",
        "mean": "mean",
        "std": "std",
        "bandwidth": "bandwidth",
    }
    metrics = {
        f"{measure}_{suffix}": (column, measure)
        for measure in MEASURES
        for suffix, column in spec_cols.items()
    }
    return _pivot_by_category(load_category_densities(store).specs, metrics)
