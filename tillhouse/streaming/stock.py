"""Stock levels and open orders, updated incrementally from the transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import create_local_df, materialize, new_output_path
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.replenishment import advance_positions, resume_replay
from tillhouse.operators.versions import get_latest_records
from tillhouse.plans.inventory.ledger import aggregate_daily_demand, build_reorder_rules
from tillhouse.sources.store import PARTS_PER_MERGE, TableStore
from tillhouse.sources.tables import read_table
from tillhouse.streaming.inbox import (
    append_new_purchases,
    replay_archive,
    start_batch_updates,
)

_STOCK_POSITION_FIELDS = (
    "as_of: date, end_stock: bigint, total_sold: bigint, total_lost: bigint, n_orders: bigint, open_quantity: bigint,"
    " open_due_date: date"
)
_SALES_DAYS_SCHEMA = f"product_id bigint, day_no bigint, demand bigint, before struct<{_STOCK_POSITION_FIELDS}>, version int"
_MAX_DAY_SENTINEL = 2**31


def update_stock(store: TableStore, batch: DataFrame, rules: DataFrame) -> None:
    """Add the batch's new demand and replay each affected product from its earliest changed day.

    A late purchase affects every later day, so ``sales_days`` stores each day's demand with its opening stock position
    and earlier days never need to be reread. Demand is pre-aggregated before grouping by product to avoid skew from
    best-sellers. Only the replayed days and products get a new ``version``.
    """
    new_purchases = append_new_purchases(store, batch, "product_id", "day", "quantity")
    new_demand = materialize(
        aggregate_daily_demand(new_purchases).selectExpr(
            "product_id", "bigint(unix_date(day)) AS day_no", "demand"
        )
    )
    affected_days = materialize(get_affected_days(store, new_demand))
    start_positions = affected_days.groupBy("product_id").agg(
        F.min_by("before", "day_no").alias("position")
    )
    combined_demand = (
        affected_days.select(*new_demand.columns).dropna().union(new_demand)
    )
    daily_demand = combined_demand.groupBy(
        "product_id", F.date_from_unix_date("day_no").alias("day")
    ).agg(F.expr("sum(demand) demand"))
    replayed = materialize(
        resume_replay(daily_demand, rules, start_positions)
    ).withColumn("version", F.lit(store.version))
    store.append(
        "sales_days",
        replayed.drop("after", "is_last").sortWithinPartitions("day_no"),
        by="day_no",
    )
    store.append(
        "positions",
        replayed.filter("is_last").select("product_id", "after.*", "version"),
    )
    if store.version % PARTS_PER_MERGE == PARTS_PER_MERGE - 1:
        store.replace(
            "positions",
            get_latest_records(store["positions"], ["product_id"], "version"),
        )
    store.publish()


def get_affected_days(store: TableStore, new_demand: DataFrame) -> DataFrame:
    """Return each product's stored days from its earliest day in ``new_demand`` onward.

    The product's latest position is included as the ``before`` value of a trailing sentinel day.
    """
    min_day, max_day = new_demand.agg(F.min("day_no"), F.max("day_no")).first()
    if min_day is not None:
        store.notes["last_day_no"] = max(
            max_day, store.notes.get("last_day_no", max_day)
        )
    if min_day is None or "sales_days" not in store:
        return create_local_df(store.spark, [], _SALES_DAYS_SCHEMA)
    day_range = store.spark.range(min_day, store.notes["last_day_no"] + 1).toDF(
        "day_no"
    )
    position = F.struct(*store["positions"].drop("product_id", "version").columns)
    sentinel_rows = store["positions"].select(
        "product_id", F.lit(_MAX_DAY_SENTINEL), F.lit(None), position, "version"
    )
    earliest_days = materialize(
        new_demand.groupBy("product_id").agg(F.min("day_no").alias("earliest"))
    )
    stored_days = store.matching("sales_days", "day_no", day_range).select(
        *new_demand.columns, "before", "version"
    )
    candidates = lookup_join(
        stored_days.union(sentinel_rows), earliest_days, ["product_id"]
    )
    return get_latest_records(
        candidates.filter("day_no >= earliest").drop("earliest"),
        ["product_id", "day_no"],
        "version",
    )


def get_current_stock(store: TableStore) -> DataFrame:
    """Return each product's stock, totals and open order as of the end of the latest day with any demand."""
    positions = get_latest_records(store["positions"], ["product_id"], "version").drop(
        "version"
    )
    return advance_positions(positions, store["positions"].agg(F.max("as_of")).scalar())


def start_stock_tracking(
    arrivals: DataFrame, rules: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start tracking stock in ``output_dir`` for the products in ``rules``. Read it with ``get_current_stock``."""
    return start_batch_updates(
        arrivals,
        output_dir,
        lambda store, batch: update_stock(store, batch, rules),
        interval,
    )


def stream_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all runs and return each product's stock and open order."""
    output_dir = new_output_path(spark, "stock")
    rules = materialize(
        build_reorder_rules(read_table(spark, data_dir, "run_products"))
    )
    replay_archive(
        spark,
        data_dir,
        lambda arrivals: start_stock_tracking(arrivals, rules, output_dir),
    )
    return get_current_stock(TableStore(spark, output_dir))
