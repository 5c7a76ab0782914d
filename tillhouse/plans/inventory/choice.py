"""Select a product for each customer request based on category, preferred price and stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.text import normalize_name, path_leaf
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.runs.views import get_current_products, purchases
from tillhouse.sources.tables import read_runs


def choose_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``outcome`` and ``chosen`` product to each request for a ``category`` at a ``preferred_price``.

    The ``first`` choice is the category's cheapest product if it is affordable, otherwise the one with the lowest id.
    If that is out of stock, the cheapest in stock is the ``second`` choice; if there is none, the outcome is ``none``.
    Only these three candidates can be chosen, so products are pre-aggregated per category to avoid join fan-out.
    """
    offers = products.dropna(subset=["category", "unit_price"]).select(
        normalize_name(path_leaf("category")).alias("leaf"),
        F.expr(
            "struct(product_id, unit_price, coalesce(stock > 0, false) AS in_stock) AS offer"
        ),
    )
    candidates = offers.groupBy("leaf").agg(
        F.expr(
            "max_by(offer, struct(-offer.unit_price, offer.product_id)) AS cheapest"
        ),
        F.expr("min_by(offer, offer.product_id) AS listed_first"),
        F.expr(
            "min_by(offer, struct(offer.unit_price, offer.product_id)) FILTER (WHERE offer.in_stock) AS fallback"
        ),
    )
    joined = lookup_join(
        requests.withColumn("leaf", normalize_name("category")),
        materialize(candidates),
        ["leaf"],
        "left",
    )
    first_choice = F.expr(
        "if(cheapest.unit_price <= preferred_price, cheapest, listed_first)"
    )
    return joined.withColumn("wanted", first_choice).selectExpr(
        *requests.columns,
        "CASE WHEN wanted.in_stock THEN 'first' WHEN fallback IS NOT NULL THEN 'second' ELSE 'none' END AS outcome",
        "if(wanted.in_stock, wanted, fallback) AS chosen",
    )


def price_preference_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat each transaction as a request for its category at its price, and choose a current product for it."""
    runs = read_runs(spark, data_dir, "transactions", "products")
    requests = purchases(runs["transactions"]).selectExpr(
        "transaction_id", "category", "unit_price AS preferred_price"
    )
    choices = choose_products(requests.dropna(), get_current_products(runs["products"]))
    return choices.select(
        "transaction_id", "outcome", "chosen.product_id", "chosen.unit_price"
    )
