"""Simulate inventory by replaying daily demand against a reorder-point policy.

Each day's stock depends on the previous day's, a recurrence that window functions cannot express. Demand is
aggregated per product and day first, so the length of a product's history is bounded by the number of days rather
than by sales volume. Each task then simulates many products at once with NumPy. Days without demand are skipped:
nothing is sold and no reorder can be triggered, because a delivery always raises stock above the reorder point.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NO_ORDER = np.iinfo(np.int64).max
_SALES_DAY_SCHEMA = (
    "product_id bigint, order_size bigint, day_no bigint, next_day_no bigint, demand bigint, sold bigint,"
    " reordered boolean, stock bigint, due_day_no bigint"
)


def replay_demand(demand: DataFrame, rules: DataFrame) -> DataFrame:
    """Simulate sales and reorders, returning one row per product and day with demand.

    ``demand`` has one row per ``product_id`` and ``day``. ``rules`` has one row per product, with ``start_stock``,
    ``reorder_below``, ``order_size`` and ``lead_days``. Each day, demand is filled from available stock, an order is
    placed if stock is below the reorder point and no order is open, and then any order that is due is received.
    The optional ``start_due`` column gives the arrival day of an order that is already open at the start.

    Output days are numbered from the Unix epoch. ``stock`` is the stock remaining after the day's sales, and
    ``due_day_no`` is the arrival day of the order open at that point.
    """
    history = F.expr(
        "sort_array(collect_list(struct(unix_date(day) AS day_no, demand))) AS history"
    )
    histories = demand.groupBy("product_id").agg(history).join(rules, "product_id")
    return histories.mapInArrow(_replay_batches, _SALES_DAY_SCHEMA)


def _replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_replay_batch(batch) for batch in batches if len(batch))


def _replay_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    lengths = batch["history"].value_lengths().to_numpy()
    end_offsets = np.cumsum(lengths)
    day, demand = (
        field.to_numpy().astype(np.int64)
        for field in batch["history"].flatten().flatten()
    )
    reorder_point, order_size, lead_days = (
        batch[name].to_numpy() for name in ("reorder_below", "order_size", "lead_days")
    )

    sold, stock_after, due_after = (np.empty(len(day), np.int64) for _ in range(3))
    reordered = np.empty(len(day), bool)
    stock = batch["start_stock"].to_numpy().astype(np.int64)
    start_due = (
        batch["start_due"]
        if "start_due" in batch.column_names
        else pa.nulls(len(batch), pa.int64())
    )
    due_day = start_due.fill_null(_NO_ORDER).to_numpy()
    active = np.arange(len(batch))
    offsets = end_offsets - lengths
    while len(active):
        arrived = due_day < day[offsets]
        stock = stock + arrived * order_size[active]
        due_day = np.where(arrived, _NO_ORDER, due_day)
        sold[offsets] = np.minimum(demand[offsets], stock)
        stock -= sold[offsets]
        reordered[offsets] = (due_day == _NO_ORDER) & (stock < reorder_point[active])
        due_day = np.where(
            reordered[offsets], day[offsets] + lead_days[active], due_day
        )
        stock_after[offsets], due_after[offsets] = stock, due_day
        has_next = offsets + 1 < end_offsets[active]
        active = active[has_next]
        offsets = offsets[has_next] + 1
        stock = stock[has_next]
        due_day = due_day[has_next]

    is_last = np.zeros(len(day), bool)
    is_last[end_offsets - 1] = True
    return pa.record_batch(
        {
            "product_id": np.repeat(batch["product_id"].to_numpy(), lengths),
            "order_size": np.repeat(order_size, lengths),
            "day_no": day,
            "next_day_no": pa.array(np.roll(day, -1), mask=is_last),
            "demand": demand,
            "sold": sold,
            "reordered": reordered,
            "stock": stock_after,
            "due_day_no": pa.array(due_after, mask=due_after == _NO_ORDER),
        }
    )


def build_daily_ledger(sales_days: DataFrame, last_day: Column) -> DataFrame:
    """Expand the replay to one row per product and calendar day, from its first demand through ``last_day``."""
    date_ranges = sales_days.withColumn(
        "until", F.coalesce(F.col("next_day_no") - 1, F.unix_date(last_day))
    )
    return date_ranges.withColumn(
        "today", F.expr("explode(sequence(day_no, until))")
    ).selectExpr(
        "product_id",
        "date_from_unix_date(today) AS day",
        "if(today = day_no, demand, 0) AS demand",
        "if(today = day_no, sold, 0) AS sold",
        "if(today = day_no, demand - sold, 0) AS lost",
        "if(today = day_no AND reordered, order_size, 0) AS ordered",
        "if(today = due_day_no, order_size, 0) AS received",
        "stock + if(today >= due_day_no, order_size, 0) AS end_stock",
    )


def resume_replay(
    demand: DataFrame, rules: DataFrame, start_positions: DataFrame
) -> DataFrame:
    """Return each product's inventory position ``before`` and ``after`` the sales of each day with demand.

    A position holds a product's running totals, stock and open order immediately after a day's sales. Products in
    ``start_positions`` resume from their ``position``; the rest start from scratch, with a null ``before`` on their
    first day.
    """
    # An order with an out-of-range due date stays open indefinitely.
    start_due_sql = f"if(position.open_quantity > 0, coalesce(unix_date(position.open_due_date), {2**31}), NULL)"
    initial_state = {
        "start_stock": F.coalesce("position.end_stock", "start_stock"),
        "start_due": F.expr(start_due_sql),
    }
    rules = (
        rules.join(start_positions, "product_id", "left")
        .withColumns(initial_state)
        .drop("position")
    )
    product_window = Window.partitionBy("product_id").orderBy("day_no")
    increments = {
        "total_sold": "sold",
        "total_lost": "demand - sold",
        "n_orders": "bigint(reordered)",
    }
    after = F.struct(
        F.expr("date_from_unix_date(day_no) AS as_of"),
        F.expr("stock AS end_stock"),
        *(
            (
                F.expr(f"sum({increment})").over(product_window)
                + F.expr(f"coalesce(position.{name}, 0)")
            ).alias(name)
            for name, increment in increments.items()
        ),
        F.expr("if(due_day_no IS NULL, 0, order_size) AS open_quantity"),
        F.expr("date_from_unix_date(try_cast(due_day_no AS int)) AS open_due_date"),
    )
    sales_days = (
        replay_demand(demand, rules)
        .join(start_positions, "product_id", "left")
        .withColumn("after", after)
    )
    before = F.coalesce(F.lag("after").over(product_window), "position").alias("before")
    return sales_days.select(
        "product_id",
        "day_no",
        "demand",
        before,
        "after",
        F.isnull("next_day_no").alias("is_last"),
    )


def advance_positions(positions: DataFrame, as_of: Column) -> DataFrame:
    """Roll positions forward to the end of day ``as_of``, receiving due orders and assuming no further demand."""
    return positions.withColumn("as_of", as_of).withColumns(
        {
            "end_stock": F.expr(
                "end_stock + if(open_due_date <= as_of, open_quantity, 0)"
            ),
            "open_quantity": F.expr("if(open_due_date <= as_of, 0, open_quantity)"),
            "open_due_date": F.expr("if(open_due_date <= as_of, NULL, open_due_date)"),
        }
    )
