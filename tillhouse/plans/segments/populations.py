"""Generate the initial customers and stocked products of a run by sampling models fitted to the source data."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import literal_array
from tillhouse.functions.chance import DEFAULT_SEED, normal, uniform
from tillhouse.functions.text import parse_age_range, plain_decimal
from tillhouse.operators.densities import Densities
from tillhouse.operators.segmentation import SegmentDistributions, compare_shares
from tillhouse.plans.catalog.preparation import INVOICE_CUSTOMER_COLUMNS
from tillhouse.plans.catalog.price_table import (
    fit_category_densities,
    harmonize_sources,
)
from tillhouse.plans.inventory.ordering import plan_orders
from tillhouse.plans.segments.models import (
    learn_invoice_segments,
    learn_shopper_segments,
)
from tillhouse.plans.segments.synthesis import MIN_POPULATION, sample_assortment
from tillhouse.sources.tables import read_table

# (mean, standard deviation) for attributes that are not in any source dataset.
VISIT_PROBABILITY_PARAMS = (0.10, 0.025)
SUPPLY_TERM_PARAMS = {
    "lead_days": (7, 2),
    "ordering_cost": (20, 5),
    "holding_cost_per_unit": (0.10, 0.02),
}
# Attributes whose distributions are used to sample an online customer's later purchases.
ONLINE_BEHAVIOURS = ["product_line", "quantity", "date", "unit_price"]


def draw_shoppers(
    model: SegmentDistributions, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample store customers from a shopper model, each with an age within their band and an initial ``budget``."""
    customers = model.synthesize(count, seed).withColumnsRenamed(
        {"age": "age_band", "purchase": "budget"}
    )
    age_low, age_high = parse_age_range("age_band")
    mean, stddev = VISIT_PROBABILITY_PARAMS
    visit_prob = mean + stddev * normal(f"{seed}:visits", "row_no")
    return customers.withColumns(
        {
            "age": (
                age_low
                + F.floor(uniform(f"{seed}:age", "row_no") * (age_high - age_low))
            ).cast("int"),
            "visit_prob": F.greatest(visit_prob, F.lit(0.0)),
        }
    )


def synthesize_shoppers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and save the shopper model, then sample as many customers as it has training rows."""
    model = SegmentDistributions.load(learn_shopper_segments(spark, data_dir))
    return draw_shoppers(model, model.population(), seed)


def draw_online_customers(
    model: SegmentDistributions, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample online customers from an invoice model, with an initial ``budget`` of sampled price times quantity.

    The other behaviour distributions stay in the model, keyed by ``segment_id``. Raises ``LookupError`` if the
    model is missing a required distribution.
    """
    missing = [
        name
        for name in INVOICE_CUSTOMER_COLUMNS + ONLINE_BEHAVIOURS
        if name not in model.categorical + model.numeric
    ]
    if missing:
        raise LookupError(f"The model has no distribution of {', '.join(missing)}.")
    valid_values = model.values.filter(
        (F.col("attribute") != "quantity") | plain_decimal("value").isNotNull()
    )
    sampling_model = replace(
        model,
        categorical=[*INVOICE_CUSTOMER_COLUMNS, "quantity"],
        numeric=["unit_price"],
        values=valid_values,
    )
    customers = sampling_model.synthesize(count, seed).withColumn(
        "quantity", plain_decimal("quantity")
    )
    return customers.withColumn("budget", F.col("unit_price") * F.col("quantity"))


def synthesize_online_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save the invoice model, then sample one customer per distinct invoice, with a minimum of 1,000."""
    store = learn_invoice_segments(spark, data_dir, output_dir)
    count = max(
        store["members"].select("invoice_id").distinct().count(), MIN_POPULATION
    )
    return draw_online_customers(SegmentDistributions.load(store), count, seed)


def synthetic_shopper_fidelity(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the segment, attribute and amount distributions of synthetic and real shopper rows.

    Amounts are bucketed into ``purchase_tenth``, a zero-based decile based on the real purchases.
    """
    store = learn_shopper_segments(spark, data_dir)
    model = SegmentDistributions.load(store)
    deciles = store["members"].approxQuantile(
        "purchase", [i / 10 for i in range(1, 10)], 1e-4
    )
    deciles_below = F.filter(
        literal_array(deciles, "double"), lambda decile: decile < F.col("purchase")
    )
    decile_index = F.when(F.col("purchase").isNotNull(), F.size(deciles_below))
    datasets = (store["members"], model.synthesize(model.population(), seed))
    real_df, synthetic_df = (
        df.withColumn("purchase_tenth", decile_index) for df in datasets
    )
    return compare_shares(
        real_df, synthetic_df, ["segment_id", *model.categorical, "purchase_tenth"]
    )


def sample_stocked_products(
    densities: Densities, per_category: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``per_category`` products per category path, with supply terms, order quantity and opening stock."""
    products = sample_assortment(densities, "category_path", per_category, seed)
    supply_terms = {
        name: mean + stddev * normal(f"{seed}:{name}", "category_path", "product_no")
        for name, (mean, stddev) in SUPPLY_TERM_PARAMS.items()
    }
    return plan_orders(
        products.withColumns(
            supply_terms | {"lead_days": supply_terms["lead_days"].cast("int")}
        )
    )


def synthesize_stocked_assortment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an assortment the size of the store catalog, with supply terms and opening stock.

    Products are split evenly across categories. Prices and quantities follow the distributions of the
    harmonized sources.
    """
    densities = fit_category_densities(harmonize_sources(spark, data_dir))
    n_categories = densities.specs.select("category_path").distinct().count()
    per_category = math.ceil(
        read_table(spark, data_dir, "store_products").count() / max(n_categories, 1)
    )
    return sample_stocked_products(densities, per_category, seed)
