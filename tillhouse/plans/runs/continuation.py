"""Resume a run from its checkpoint and simulate further days of purchases, stock changes and reorders."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import (
    run_concurrently,
    materialize,
    new_output_path,
    union_all,
)
from tillhouse.functions.chance import DEFAULT_SEED
from tillhouse.functions.dates import folder_day
from tillhouse.functions.money import line_total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.matching import similar_pairs
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.operators.serving import serve_requests
from tillhouse.plans.catalog.candidates import MIN_SIMILARITY_SCORE
from tillhouse.plans.inventory.ordering import order_size, reorder_point
from tillhouse.plans.runs.checkpoints import (
    to_run_files,
    explode_histories,
    assign_transaction_ids,
    build_record_lines,
    restore_checkpoint,
    unpack_latest_checkpoint,
)
from tillhouse.plans.runs.export import export_runs, get_run_folders
from tillhouse.plans.runs.metrics import daily_metrics, publish_metrics
from tillhouse.plans.runs.requests import sample_requests, build_shopping_profiles
from tillhouse.plans.runs.views import CUSTOMER_KEY, union_customer_snapshots
from tillhouse.sources.checkpoints import (
    FIRST_TRANSACTION_ID,
    Checkpoint,
    CheckpointFolders,
)
from tillhouse.sources.store import TableStore

DAYS_PER_RUN = 10

_SELLABLE_CONDITION = "unit_price IS NOT NULL AND stock IS NOT NULL AND EOQ IS NOT NULL AND lead_days IS NOT NULL"
_REQUEST_COLUMNS = ["category", "wanted_quantity", "budget", "preferred_price"]
_PURCHASE_COLUMNS = ["product_id", "unit_price", "quantity"]


def continue_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = DAYS_PER_RUN,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate more days from the latest checkpoint in ``output_dir``, or from the archive if there is none yet."""
    output_dir = output_dir or new_output_path(spark, "runs")
    checkpoints_dir = f"{output_dir}/checkpoints"
    if not CheckpointFolders(spark, checkpoints_dir).root.names():
        unpack_latest_checkpoint(spark, data_dir, checkpoints_dir)
    return continue_checkpoint(spark, checkpoints_dir, output_dir, days, seed)


def continue_checkpoint(
    spark: SparkSession,
    checkpoints_dir: str,
    output_dir: str,
    days: int = DAYS_PER_RUN,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate the days after the latest checkpoint and return one row per visit, with its ``turn`` and ``outcome``.

    The outcome is ``first`` or ``second`` if the customer bought their first or second choice, ``left`` if they left
    without buying, and ``none`` if nothing was in stock. Purchases, customers, products and daily metrics are written
    to a run folder in ``output_dir``, named after the last day. The next checkpoint is written last, so an
    interrupted run can safely be retried.
    """
    folders = CheckpointFolders(spark, checkpoints_dir)
    restored = restore_checkpoint(spark, checkpoints_dir)
    prev_checkpoint = folders.newest()
    products = (
        restored["product"]
        .filter(_SELLABLE_CONDITION)
        .withColumnRenamed("unique_id", "product_id")
    )
    profiles = materialize(build_shopping_profiles(restored))
    history, (candidates, first_choices) = run_concurrently(
        spark,
        [
            lambda: materialize(
                explode_histories(restored["purchase_histories"], keep_empty=True)
            ),
            lambda: _match_candidate_products(profiles, products),
        ],
    )
    first_free_id = (
        FIRST_TRANSACTION_ID + history.filter("entry_no IS NOT NULL").count()
    )

    dates = [
        prev_checkpoint.resume_date + dt.timedelta(days=offset + 1)
        for offset in range(days)
    ]
    daily_visits, stock_levels = [], []
    for day in dates:
        requests = (
            sample_requests(profiles, history, day, seed).filter("visits").dropna()
        )
        daily_visits.append(
            _fulfill_requests(
                requests, candidates, first_choices, products, f"{seed}:{day}"
            )
        )
        day_purchases = daily_visits[-1].filter("product_id IS NOT NULL")
        products = materialize(_update_daily_inventory(products, day_purchases, day))
        history = union_all([history, _to_history_entries(day_purchases)])
        stock_levels.append(products.select(F.lit(day).alias("day"), "stock"))

    visits = add_row_numbers(
        union_all(daily_visits),
        ["day", F.asc_nulls_last("wave"), "position", *CUSTOMER_KEY],
        "turn",
    )
    last_day = f"{dates[-1]:%Y%m%d}"
    checkpoint = Checkpoint(prev_checkpoint.run_ts, last_day, dates[-1])
    purchases = _to_history_entries(visits.filter("product_id IS NOT NULL"))
    transactions = assign_transaction_ids(
        purchases,
        checkpoint,
        TableStore(spark, f"{output_dir}/counters"),
        first_free_id,
    )
    unsellable_products = restored["product"].filter(f"NOT ({_SELLABLE_CONDITION})")
    products = products.withColumnRenamed("product_id", "unique_id").unionByName(
        unsellable_products
    )
    runs = to_run_files(
        transactions,
        restored["cust1"],
        restored["cust2"],
        products,
        last_day,
        F.lit(dates[-1]),
    )
    stockouts = (
        union_all(stock_levels)
        .groupBy("day")
        .agg(F.count_if(F.col("stock") <= 0).alias("stockout_count"))
    )
    run_folders = get_run_folders(spark, output_dir)
    report, _ = run_concurrently(
        spark,
        [
            partial(daily_metrics, runs, also_days=dates),
            partial(export_runs, runs, run_folders),
        ],
    )
    publish_metrics(report, stockouts, run_folders, last_day, checkpoint.run_id)
    lines = build_record_lines(
        union_customer_snapshots(restored), history, "entry_no", products, checkpoint
    )
    folders.write(checkpoint, lines, prev_checkpoint.resume_date)
    return visits.select(
        "day", *CUSTOMER_KEY, "turn", *_REQUEST_COLUMNS, "outcome", *_PURCHASE_COLUMNS
    )


def _match_candidate_products(
    profiles: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fuzzy-match each ``label`` to products by category path.

    Returns the candidate products and, per label, the two possible first choices: the cheapest and the first listed.
    """
    labels = profiles.select(F.explode("categories.key").alias("label"))
    product_prices = products.selectExpr(
        "product_id", "unit_price", "product_category AS target"
    )
    candidates = materialize(
        lookup_join(
            product_prices,
            similar_pairs(labels, product_prices, MIN_SIMILARITY_SCORE + 1),
            ["target"],
        )
    )
    first_choices = candidates.groupBy("label").agg(
        F.expr("max_by(product_id, struct(-unit_price, product_id)) AS cheapest"),
        F.min("unit_price").alias("lowest_price"),
        F.min("product_id").alias("listed_first"),
    )
    return candidates.select("label", "product_id"), materialize(first_choices)


def _fulfill_requests(
    requests: DataFrame,
    candidates: DataFrame,
    first_choices: DataFrame,
    products: DataFrame,
    seed: str,
) -> DataFrame:
    """Allocate stock to requests and add each request's ``outcome``.

    The first choice is the cheapest product if it costs no more than the preferred price, otherwise the first listed.
    """
    choice_cols = {
        "request_no": F.shiftleft("unique_id", 1)
        + (F.col("cust_type") == "Cust2").cast("int"),
        "first_choice": F.expr(
            "if(lowest_price <= preferred_price, cheapest, listed_first)"
        ),
    }
    with_choices = lookup_join(
        requests.withColumn("label", F.col("category")),
        first_choices,
        ["label"],
        "left",
    )
    prepared_requests = materialize(with_choices.withColumns(choice_cols))
    allocations = prepared_requests.join(
        serve_requests(prepared_requests, candidates, products, seed),
        "request_no",
        "left",
    )
    outcome = (
        F.when(F.col("wave").isNull(), "none")
        .when(F.col("wave") == 0, "first")
        .when(F.col("product_id").isNull(), "left")
        .otherwise("second")
    )
    visits = allocations.withColumns(
        {"outcome": outcome, "quantity": F.col("quantity").cast("int")}
    )
    return materialize(
        visits.select(
            "day",
            *CUSTOMER_KEY,
            "wave",
            "position",
            *_REQUEST_COLUMNS,
            "outcome",
            *_PURCHASE_COLUMNS,
        )
    )


def _to_history_entries(purchases: DataFrame) -> DataFrame:
    """Convert purchases to history entries.

    A customer buys at most once a day, so ``entry_no`` is derived from the date, offset to sort after all restored
    entries.
    """
    entry_no = (F.unix_date("day") + F.lit(2**32)).alias("entry_no")
    return purchases.select(
        *CUSTOMER_KEY,
        "category",
        entry_no,
        *_PURCHASE_COLUMNS,
        folder_day("day").alias("date_purchased"),
    )


def _update_daily_inventory(
    products: DataFrame, purchases: DataFrame, day: dt.date
) -> DataFrame:
    """Apply the day's sales, reorder low-stock products with no open order, then receive the orders that are due."""
    sales = purchases.groupBy(F.col("product_id").alias("sold_id")).agg(
        F.sum("quantity").alias("units"), F.sum(line_total()).alias("amount")
    )
    day_key = f"{day:%Y%m%d}"
    pending_orders = F.col("pending_restock_orders")
    other_days_sales = F.map_filter("total_sales", lambda key, _: key != day_key)
    updated_sales = F.map_concat(
        other_days_sales, F.create_map(F.lit(day_key), "amount")
    )
    after_sales = products.join(
        sales, F.col("product_id") == F.col("sold_id"), "left"
    ).withColumns(
        {
            "stock": F.expr("stock - coalesce(units, 0)"),
            "daily_sales": F.expr("coalesce(amount, 0)"),
            "total_sales": F.when(
                F.col("units").isNull(), F.col("total_sales")
            ).otherwise(updated_sales),
        }
    )

    due_at = F.date_add(F.lit(day), "lead_days").try_cast("timestamp_ntz")
    new_order = F.struct(due_at.alias("due_at"), order_size("EOQ").alias("quantity"))
    needs_reorder = (F.size(pending_orders) == 0) & (
        F.col("stock") < reorder_point("EOQ")
    )
    after_reorder = after_sales.withColumn(
        "pending_restock_orders",
        F.when(needs_reorder, F.array(new_order)).otherwise(pending_orders),
    )
    is_due = f"coalesce(date(o.due_at) <= DATE '{day}', false)"
    received_units = f"aggregate(pending_restock_orders, 0D, (n, o) -> n + if({is_due}, coalesce(o.quantity, 0), 0))"
    restock_updates = {
        "stock": F.expr(f"int(least(stock + {received_units}, {2**31 - 1}))"),
        "pending_restock_orders": F.expr(
            f"filter(pending_restock_orders, o -> NOT {is_due})"
        ),
    }
    return after_reorder.withColumns(restock_updates).select(*products.columns)
