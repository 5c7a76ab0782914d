"""A streaming event log of stockouts, reorders and receipts.

The first query pre-aggregates each micro-batch by product and day to avoid skew from best-sellers. The second keeps
each product's stock, open order and open day in keyed state. The watermark determines which days are closed, and an
event-time timeout processes products whose day has closed or whose order is due, even without new purchases.

Invoking Python costs milliseconds per key, far more than processing one product-day. State is therefore keyed by a
hash bucket of products (the ``aisle`` column), which share one state row and one timeout and are updated with
vectorized operations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillhouse.execution import create_local_df, materialize, new_output_path
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.inventory.ledger import aggregate_daily_demand, build_reorder_rules
from tillhouse.plans.runs.views import get_dated_purchases, with_day_and_amount
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_runs
from tillhouse.streaming.inbox import (
    await_completion,
    read_committed_output,
    replay_deliveries,
    start_parquet_append,
    start_exactly_once_updates,
)
from tillhouse.streaming.relay import (
    MILLISECONDS_PER_DAY,
    StagingFolder,
    date_to_ordinal,
    ordinal_to_date,
    with_event_time_watermark,
)

EVENTS_SCHEMA = "product_id bigint, day date, event string, quantity bigint, stock_after bigint, due_date date"

# Checkpointed state is keyed by bucket, so this value must not change for an existing event log.
_NUM_BUCKETS = 1024
# Bucket for heartbeat rows, which have no product and only advance the watermark.
_NO_BUCKET = -1
_NO_DUE_DAY = np.iinfo(np.int64).max

_REORDER_POLICY_SCHEMA = "reorder_below double, order_size bigint, lead_days int"
_DEMAND_SCHEMA = f"product_id bigint, day_no bigint, demand bigint, {_REORDER_POLICY_SCHEMA}, start_stock int"
_STATE_SCHEMA = "shelves binary"
_NUMBERED_EVENTS_SCHEMA = EVENTS_SCHEMA.replace(" date", " bigint")
_EVENT_COLUMNS = [field.split()[0] for field in EVENTS_SCHEMA.split(", ")]

# Per-product state: reorder rule, stock level, due day of the open order, and the open day with its demand so far.
_PRODUCT_STATE_DTYPE = np.dtype(
    [("product_id", "<i8"), ("reorder_below", "<f8")]
    + [
        (name, "<i8")
        for name in (
            "order_size",
            "lead_days",
            "stock",
            "due_day",
            "open_day",
            "open_demand",
        )
    ]
)


class InventoryBucket:
    """One bucket's product state (``shelves``, sorted by product ID) and the events recorded since it was loaded."""

    def __init__(self, serialized_state: bytes = b""):
        self.shelves = np.frombuffer(serialized_state, _PRODUCT_STATE_DTYPE).copy()
        self._events: list[tuple[np.ndarray, ...]] = []

    def book(self, demand_pdf: pd.DataFrame) -> None:
        """Apply aggregated demand in day order, vectorized across products. Each row closes its product's earlier days."""
        sort_order = np.lexsort(
            (demand_pdf["day_no"].to_numpy(), demand_pdf["product_id"].to_numpy())
        )
        product_ids, days, demand = (
            demand_pdf[name].to_numpy()[sort_order]
            for name in ("product_id", "day_no", "demand")
        )
        unique_ids, offsets, counts = np.unique(
            product_ids, return_index=True, return_counts=True
        )
        self._add_shelves(
            demand_pdf,
            sort_order[offsets[~np.isin(unique_ids, self.shelves["product_id"])]],
        )
        idx = np.searchsorted(self.shelves["product_id"], unique_ids)
        end_offsets = offsets + counts
        while len(idx):
            self._advance(idx, days[offsets])
            self.shelves["open_day"][idx] = days[offsets]
            self.shelves["open_demand"][idx] += demand[offsets]
            has_next = offsets + 1 < end_offsets
            idx = idx[has_next]
            offsets = offsets[has_next] + 1
            end_offsets = end_offsets[has_next]

    def end_days_before(self, current_day: int) -> None:
        self._advance(np.arange(len(self.shelves)), current_day)

    def next_deadline(self) -> int | None:
        """Return the earliest open day or order due day, or None if nothing is pending."""
        day = min(
            self.shelves[name].min(initial=_NO_DUE_DAY)
            for name in ("open_day", "due_day")
        )
        return None if day == _NO_DUE_DAY else int(day)

    def events(self) -> Iterator[pd.DataFrame]:
        if self._events:
            *columns, due_days = map(np.concatenate, zip(*self._events, strict=True))
            columns.append(np.where(due_days == _NO_DUE_DAY, None, due_days))
            # Spark pads the frames with nulls, so use object dtype to stop large integers being coerced to floats.
            yield pd.DataFrame(
                dict(zip(_EVENT_COLUMNS, columns, strict=True)), dtype=object
            )

    def _add_shelves(self, demand_pdf: pd.DataFrame, row_idx: np.ndarray) -> None:
        new_states = np.zeros(len(row_idx), _PRODUCT_STATE_DTYPE)
        for name in ("product_id", "reorder_below", "order_size", "lead_days"):
            new_states[name] = demand_pdf[name].to_numpy()[row_idx]
        new_states["stock"], new_states["due_day"], new_states["open_day"] = (
            demand_pdf["start_stock"].to_numpy()[row_idx],
            _NO_DUE_DAY,
            _NO_DUE_DAY,
        )
        states = np.concatenate([self.shelves, new_states])
        self.shelves = states[np.argsort(states["product_id"], kind="stable")]

    def _advance(self, idx: np.ndarray, current_day: np.ndarray | int) -> None:
        """Close all days before ``current_day``. Each day applies sales, then reorders if stock is low, then receipts."""
        open_day = self.shelves["open_day"]
        due_day = self.shelves["due_day"]
        self._receive(idx[due_day[idx] < np.minimum(open_day[idx], current_day)])
        self._sell_and_order(idx[open_day[idx] < current_day])
        self._receive(idx[due_day[idx] < current_day])

    def _sell_and_order(self, idx: np.ndarray) -> None:
        states = self.shelves
        stock = self.shelves["stock"]
        due_day = self.shelves["due_day"]
        day = states["open_day"][idx]
        sold = np.minimum(states["open_demand"][idx], stock[idx])
        stock[idx], states["open_day"][idx], states["open_demand"][idx] = (
            stock[idx] - sold,
            _NO_DUE_DAY,
            0,
        )
        if (is_sold_out := (sold != 0) & (stock[idx] == 0)).any():
            self._note(
                "sold_out",
                idx[is_sold_out],
                day[is_sold_out],
                sold[is_sold_out],
                np.full(is_sold_out.sum(), _NO_DUE_DAY),
            )
        if (
            needs_reorder := (due_day[idx] == _NO_DUE_DAY)
            & (stock[idx] < states["reorder_below"][idx])
        ).any():
            idx, day = idx[needs_reorder], day[needs_reorder]
            due_day[idx] = day + states["lead_days"][idx]
            self._note("ordered", idx, day, states["order_size"][idx], due_day[idx])

    def _receive(self, idx: np.ndarray) -> None:
        if len(idx):
            day = self.shelves["due_day"][idx]
            order_size = self.shelves["order_size"][idx]
            self.shelves["stock"][idx] += order_size
            self.shelves["due_day"][idx] = _NO_DUE_DAY
            self._note("received", idx, day, order_size, day)

    def _note(
        self,
        event_type: str,
        idx: np.ndarray,
        day: np.ndarray,
        quantity: np.ndarray,
        due_day: np.ndarray,
    ) -> None:
        event_types = np.array([event_type], object).repeat(len(idx))
        self._events.append(
            (
                self.shelves["product_id"][idx],
                day,
                event_types,
                quantity,
                self.shelves["stock"][idx],
                due_day,
            )
        )


class StockEventPipeline:
    """Manage both stock event queries and their tables in one directory.

    Purchases must arrive exactly once and in date order. Demand for a closed day cannot change the event log and is
    written to the ``late_demand`` table. Use ``start_stock_tracking`` if late data must correct earlier results.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir
        self._relay = StagingFolder(spark, f"{output_dir}/demand", _DEMAND_SCHEMA)

    def start_summing(
        self, arrivals: DataFrame, rules: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query that aggregates daily demand for the products in ``rules``."""

        def stage_demand(store: TableStore, batch: DataFrame, batch_id: int) -> None:
            demand = lookup_join(
                aggregate_daily_demand(with_day_and_amount(batch)),
                rules,
                ["product_id"],
            )
            demand = materialize(demand.withColumn("day_no", date_to_ordinal("day")))
            current_day = store.notes.get("today", 0)
            min_day, max_day = (
                demand.agg(F.min("day_no"), F.max("day_no")).fillna(current_day).first()
            )
            if min_day < current_day:
                store.append(
                    "late_demand",
                    demand.where(F.col("day_no") < current_day).select(
                        "product_id", "day", "demand"
                    ),
                )
            self._relay.send(
                str(batch_id), demand.where(F.col("day_no") >= current_day).drop("day")
            )
            store.notes["today"] = max(max_day, current_day)

        return start_exactly_once_updates(
            arrivals, self.output_dir, stage_demand, interval
        )

    def start_logging(self, interval: str | None = None) -> StreamingQuery:
        """Start the stateful query that tracks inventory and appends each day's events once that day closes."""
        bucket_id = F.expr(
            f"if(product_id IS NULL, {_NO_BUCKET}, pmod(xxhash64(product_id), {_NUM_BUCKETS}))"
        )
        # A half-day watermark delay keeps further purchases for the latest day from being treated as late.
        buckets = (
            with_event_time_watermark(self._relay.stream(), 0.5)
            .withColumn("aisle", bucket_id)
            .groupBy("aisle")
        )
        events = buckets.applyInPandasWithState(
            _update_bucket_state,
            _NUMBERED_EVENTS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        dated_events = events.withColumns(
            {name: ordinal_to_date(name) for name in ("day", "due_date")}
        )
        return start_parquet_append(dated_events, f"{self.output_dir}/events", interval)

    def finish_day(self) -> None:
        """Close the latest day by staging a heartbeat for the next. The ``start_summing`` query must be stopped."""
        store = TableStore(self.spark, self.output_dir)
        self._relay.require_settled(store.notes.get("batch_id", -1))
        next_day = store.notes.get("today", 0) + 1
        store.publish(today=next_day)
        self._relay.send(
            f"dawn-{next_day}",
            create_local_df(self.spark, [(next_day,)], "day_no bigint"),
        )

    def events(self) -> DataFrame:
        """Return the events for all closed days."""
        return read_committed_output(
            self.spark, f"{self.output_dir}/events", EVENTS_SCHEMA
        )


def _update_bucket_state(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a bucket's new demand, close days up to the watermark, set the next timeout and yield the events."""
    if key[0] == _NO_BUCKET:
        return
    bucket = InventoryBucket(*state.get) if state.exists else InventoryBucket()
    if not state.hasTimedOut:
        bucket.book(pd.concat(frames))
    bucket.end_days_before(state.getCurrentWatermarkMs() // MILLISECONDS_PER_DAY + 1)
    state.update((bucket.shelves.tobytes(),))
    if timeout_day := bucket.next_deadline():
        state.setTimeoutTimestamp(timeout_day * MILLISECONDS_PER_DAY)
    yield from bucket.events()


def stream_stock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchases in date order and return the stockout, reorder and receipt events."""
    runs = read_runs(spark, data_dir, "products", "transactions")
    pipeline = StockEventPipeline(spark, new_output_path(spark, "stock-log"))
    rules = materialize(build_reorder_rules(runs["products"]))
    purchases = materialize(get_dated_purchases(runs["transactions"]))
    is_recent = F.col("day") > F.date_sub(purchases.agg(F.max("day")).scalar(), 30)
    deliveries = [
        purchases.where(condition).drop("day", "amount")
        for condition in (~is_recent, is_recent)
    ]
    replay_deliveries(
        deliveries,
        lambda arrivals: pipeline.start_summing(arrivals, rules),
        lambda _: pipeline.start_logging(),
    )
    pipeline.finish_day()
    await_completion(pipeline.start_logging())
    return pipeline.events()
