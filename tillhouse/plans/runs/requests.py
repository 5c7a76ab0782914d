"""Sample daily purchase requests for the customers in a checkpoint."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import union_all
from tillhouse.functions import bind_once
from tillhouse.functions.chance import (
    DEFAULT_SEED,
    Seed,
    normal,
    uniform,
    weighted_random_key,
)
from tillhouse.functions.money import line_total
from tillhouse.operators.densities import scott_bandwidth
from tillhouse.plans.runs.checkpoints import (
    explode_histories,
    restore_checkpoint,
    unpack_latest_checkpoint,
)
from tillhouse.plans.runs.views import CUSTOMER_KEY
from tillhouse.plans.segments.synthesis import MIN_BUDGET_CATEGORIES
from tillhouse.plans.shoppers.invoices import VISIT_DAYS
from tillhouse.sources.store import TableStore

# Visit probability of an online customer on their preferred days of the month, and on all other days.
PREFERRED_DAY_VISIT_PROBABILITY = 0.8
OTHER_DAY_VISIT_PROBABILITY = 0.3
# A store customer's requested quantity is sampled uniformly from 1 to this value, inclusive.
MAX_STORE_QUANTITY = 9


def build_shopping_profiles(checkpoint_store: TableStore) -> DataFrame:
    """Return each restored customer's request sampling parameters, in a common schema for both customer types."""
    store_customers = checkpoint_store["cust1"].selectExpr(
        "'Cust1' AS cust_type",
        "unique_id",
        "least(greatest((double(floor(100 * visit_prob)) + 1) / 101, 0), 1) AS daily_chance",
        "map_entries(product_category) AS categories",
        f"transform(sequence(1, {MAX_STORE_QUANTITY}), n -> struct(n AS key, 1D AS value)) AS quantities",
        "purchase_data AS points",
        "purchase_bw AS factor",
    )
    ranked_days = "transform(map_entries(map_filter(date, (day, p) -> p IS NOT NULL)), d -> struct(-d.value, d.key))"
    quantity_weights = "transform(map_entries(quantity), q -> struct(try_cast(q.key AS int) AS key, q.value))"
    online_customers = checkpoint_store["cust2"].selectExpr(
        "'Cust2' AS cust_type",
        "unique_id",
        f"slice(array_sort({ranked_days}), 1, {VISIT_DAYS}).key AS likely_days",
        "map_entries(product_line) AS categories",
        f"filter({quantity_weights}, q -> q.key > 0) AS quantities",
        "unit_price_data AS points",
        "unit_price_bw AS factor",
    )
    points = F.array_compact(F.flatten(F.array_compact("points")))
    profiles = union_all([store_customers, online_customers]).withColumn(
        "points", points
    )
    return profiles.withColumn(
        "noise", F.col("factor") * _sample_stddev(F.col("points"))
    ).drop("factor")


def sample_requests(
    profiles: DataFrame, history: DataFrame, day: dt.date, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Sample each customer's request for ``day``. Samples are independent, and null where their inputs are missing.

    If a customer's ``history`` spans enough categories, the budget is sampled from a kernel density estimate (KDE)
    of their past purchase amounts.
    """

    def derive_seed(name: str) -> str:
        return f"{seed}:{day}:{name}"

    def sample_kde(name: str) -> Column:
        index = F.floor(
            uniform(derive_seed(name), *CUSTOMER_KEY) * F.size("points")
        ).cast("int")
        return F.get("points", index) + F.col("noise") * normal(
            derive_seed(name), *CUSTOMER_KEY
        )

    def sample_quantity(name: str) -> Column:
        return weighted_random_key("quantities", derive_seed(name), *CUSTOMER_KEY)

    amount = line_total()
    is_online = F.col("cust_type") == "Cust2"
    sort_key = F.when(
        amount.isNotNull(),
        uniform(derive_seed("purchase"), *CUSTOMER_KEY, "category", "entry_no"),
    )
    noise = scott_bandwidth(F.count(amount), F.stddev_samp(amount)) * normal(
        derive_seed("history"), *CUSTOMER_KEY
    )
    has_enough_categories = F.count_distinct("category") >= MIN_BUDGET_CATEGORIES
    history_budgets = history.groupBy(*CUSTOMER_KEY).agg(
        has_enough_categories.alias("established"),
        (F.min_by(amount, sort_key) + noise).alias("usual_budget"),
    )

    online_visit_prob = F.when(
        F.array_contains("likely_days", f"{day:%d}"), PREFERRED_DAY_VISIT_PROBABILITY
    ).otherwise(OTHER_DAY_VISIT_PROBABILITY)
    visit_prob = F.when(is_online, online_visit_prob).otherwise(F.col("daily_chance"))
    fallback_budget = sample_kde("budget") * F.when(
        is_online, sample_quantity("budget units")
    ).otherwise(1)
    requests = profiles.join(history_budgets, CUSTOMER_KEY, "left").select(
        *CUSTOMER_KEY,
        F.lit(day).alias("day"),
        visit_prob.alias("visit_chance"),
        (uniform(derive_seed("visit"), *CUSTOMER_KEY) < visit_prob).alias("visits"),
        weighted_random_key("categories", derive_seed("category"), *CUSTOMER_KEY).alias(
            "category"
        ),
        sample_quantity("wanted").alias("wanted_quantity"),
        F.when(F.col("established"), F.col("usual_budget"))
        .otherwise(fallback_budget)
        .alias("budget"),
        sample_kde("price").alias("preferred_price"),
    )
    price = F.when(is_online, F.col("preferred_price")).otherwise(
        F.col("budget") / F.col("wanted_quantity")
    )
    return requests.withColumn("preferred_price", price)


def next_day_requests(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each customer's visit flag and purchase request for the day after the latest checkpoint."""
    checkpoint_store = restore_checkpoint(
        spark, unpack_latest_checkpoint(spark, data_dir)
    )
    day = dt.date.fromisoformat(checkpoint_store.notes["resume_date"]) + dt.timedelta(
        days=1
    )
    history = explode_histories(checkpoint_store["purchase_histories"], keep_empty=True)
    return sample_requests(
        build_shopping_profiles(checkpoint_store), history, day, seed
    )


def _sample_stddev(points: Column) -> Column:
    """Return the sample standard deviation of a numeric array, or 0 if it has a single element."""

    def compute_stddev(mean: Column) -> Column:
        sum_of_squares = F.aggregate(
            points, F.lit(0.0), lambda acc, x: acc + (x - mean) ** 2
        )
        return F.sqrt(sum_of_squares / F.greatest(F.size(points) - 1, F.lit(1)))

    return bind_once(
        F.try_divide(
            F.aggregate(points, F.lit(0.0), lambda acc, x: acc + x), F.size(points)
        ),
        compute_stddev,
    )
