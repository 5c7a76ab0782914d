"""Economic order quantity (EOQ) planning and reorder signals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import positive_price
from tillhouse.plans.runs.views import get_current_products, purchases
from tillhouse.sources.tables import read_runs, read_table

# Assume each product sells its average quantity once a week.
PURCHASES_PER_YEAR = 52
MAX_START_STOCK = 100
MIN_ORDER = 50
# Planning parameter -> (default when null, minimum allowed value).
PLANNING_PARAMETERS = {
    "lead_days": (7, 1),
    "ordering_cost": (20.0, 1.0),
    "holding_cost_per_unit": (0.1, 0.01),
}


def start_stock(eoq_col: str) -> Column:
    return F.least(F.floor(eoq_col), F.lit(MAX_START_STOCK)).cast("int")


def order_size(eoq_col: str) -> Column:
    return F.greatest(F.floor(eoq_col), F.lit(MIN_ORDER))


def reorder_point(eoq_col: str) -> Column:
    """Return the stock level below which an order is placed."""
    return F.col(eoq_col) / 2


def lead_time_days() -> Column:
    """Return the product's lead time clamped to at least one day, or null if unknown."""
    return F.when(F.col("lead_days") < 1, 1).otherwise(F.col("lead_days"))


def plan_orders(products: DataFrame) -> DataFrame:
    """Add annual demand, economic order quantity and opening stock to products with an ``avg_quantity``.

    Missing or invalid prices, lead times and costs are imputed or clamped first.
    """
    cleaned_columns = {
        name: F.greatest(F.coalesce(name, F.lit(default)), F.lit(minimum))
        for name, (default, minimum) in PLANNING_PARAMETERS.items()
    }
    cleaned_columns |= {
        "unit_price": positive_price("unit_price"),
        "avg_quantity": F.greatest("avg_quantity", F.lit(1.0)),
    }
    return (
        products.withColumns(cleaned_columns)
        .withColumn("annual_demand", F.col("avg_quantity") * PURCHASES_PER_YEAR)
        .withColumn(
            "planned_eoq",
            F.expr("sqrt(2 * annual_demand * ordering_cost / holding_cost_per_unit)"),
        )
        .withColumn("start_stock", start_stock("planned_eoq"))
    )


def eoq_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's economic order quantity and opening stock from its observed purchases and costs."""
    runs = read_runs(spark, data_dir, "products", "transactions")
    avg_quantities = (
        purchases(runs["transactions"])
        .groupBy("product_id")
        .agg(F.avg("quantity").alias("avg_quantity"))
    )
    products = get_current_products(runs["products"]).select(
        "product_id", "unit_price", *PLANNING_PARAMETERS
    )
    return plan_orders(products.join(avg_quantities, "product_id", "left"))


def restock_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose latest stock is below their reorder point, with order size and arrival date."""
    products = get_current_products(read_table(spark, data_dir, "run_products"))
    return products.filter(F.col("stock") < reorder_point("eoq")).select(
        "product_id",
        "stock",
        "eoq",
        order_size("eoq").alias("order_quantity"),
        F.to_date("run_at").alias("order_date"),
        F.date_add(F.to_date("run_at"), lead_time_days()).alias("arrival_date"),
    )
