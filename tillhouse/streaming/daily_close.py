"""Finalize each sales day exactly once, with immutable metrics.

After each run, the watermark (or horizon) is the latest purchase date seen so far minus a grace period, and all earlier
days are closed. The pipeline has two queries. The first deduplicates transactions, writes purchases for closed days to
``late_purchases`` (a watermark alone would drop them), and stages partial aggregates of the rest. The second sums those
in one-day tumbling windows and appends a day to ``closed_days`` once the watermark has passed it.

A run may span several micro-batches, so its aggregates are buffered until the next run begins or ``finish_run`` is
called.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import (
    literal_array,
    create_local_df,
    materialize,
    new_output_path,
    union_all,
)
from tillhouse.functions.dates import purchase_date
from tillhouse.sources.store import TableStore
from tillhouse.streaming.inbox import (
    await_completion,
    read_committed_output,
    append_new_purchases,
    replay_archive,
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

GRACE_DAYS = 2
# Maps each daily metric to the SQL expression for one purchase's contribution.
METRIC_EXPRESSIONS = {
    "n_purchases": "1L",
    "daily_sales": "amount",
    "cust1_sales": "if(cust_type = 'Cust1', amount, 0)",
    "cust2_sales": "if(cust_type = 'Cust2', amount, 0)",
}

_METRICS_SCHEMA = (
    "n_purchases bigint, daily_sales double, cust1_sales double, cust2_sales double"
)
_SUMS_SCHEMA = f"run_at timestamp_ntz, day_no bigint, {_METRICS_SCHEMA}"


class DailyClose:
    """Manage both daily close queries and their tables in one directory. Transactions must arrive in run order."""

    def __init__(
        self, spark: SparkSession, output_dir: str, grace_days: int = GRACE_DAYS
    ):
        if (
            grace_days < 0
            or TableStore(spark, output_dir).notes.get("grace_days", grace_days)
            != grace_days
        ):
            raise ValueError(
                "The days of grace can't be negative, or change once a folder is in use."
            )
        self.spark = spark
        self.output_dir = output_dir
        self.grace_days = grace_days
        self._relay = StagingFolder(spark, f"{output_dir}/on_time", _SUMS_SCHEMA)

    def start_sorting(
        self, arrivals: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query that deduplicates purchases and classifies them as on time or late."""
        return start_exactly_once_updates(
            arrivals, self.output_dir, self._sort_out, interval
        )

    def start_closing(self, interval: str | None = None) -> StreamingQuery:
        """Start the stateful query that aggregates open days and emits each day when it closes."""
        watermarked = with_event_time_watermark(self._relay.stream(), self.grace_days)
        daily_totals = watermarked.groupBy(
            F.window("clock", f"{MILLISECONDS_PER_DAY} milliseconds")
        ).agg(*_sum_columns(METRIC_EXPRESSIONS))
        closed = daily_totals.select(
            ordinal_to_date(F.unix_seconds("window.start")).alias("day"),
            *METRIC_EXPRESSIONS,
        )
        return start_parquet_append(
            closed.filter("n_purchases > 0"), f"{self.output_dir}/closed_days", interval
        )

    def finish_run(self) -> None:
        """Mark the latest run complete and flush its aggregates. The ``start_sorting`` query must be stopped."""
        store = TableStore(self.spark, self.output_dir)
        self._relay.require_settled(store.notes.get("batch_id", -1))
        if "held" in store:
            self._relay.send(store.notes["held_as"], store["held"])

    def closed_days(self) -> DataFrame:
        """Return the final metrics for all days closed so far."""
        return read_committed_output(
            self.spark, f"{self.output_dir}/closed_days", f"day date, {_METRICS_SCHEMA}"
        )

    def reconciliation(self) -> DataFrame:
        """Return each day's close time, on-time metrics and late totals. Call once both queries have caught up."""
        store = TableStore(self.spark, self.output_dir)
        max_day_by_run = store.notes.get("latest_days", {})
        watermark_day = max(max_day_by_run.values(), default=0) - self.grace_days
        open_days = self._relay.everything().filter(
            f"day_no >= {watermark_day} AND n_purchases > 0"
        )
        metrics = self.closed_days().unionByName(
            open_days.select(
                ordinal_to_date("day_no").alias("day"), *METRIC_EXPRESSIONS
            )
        )
        late_purchases = store.get("late_purchases") or create_local_df(
            self.spark, [], "day date, amount double"
        )
        metrics = union_all(
            [
                metrics,
                late_purchases.selectExpr(
                    "day", "1L AS late_purchases", "amount AS late_sales"
                ),
            ]
        ).fillna(0)

        day_no = date_to_ordinal("day")
        closing_run_index = F.size(
            F.filter(
                self._horizons(max_day_by_run), lambda watermark: watermark <= day_no
            )
        )
        closed_at = F.get(
            _run_timestamps_array(max_day_by_run), closing_run_index
        ).alias("closed_at")
        return metrics.groupBy("day").agg(closed_at, *_sum_columns(metrics.columns[1:]))

    def _sort_out(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        max_day_by_run = _get_max_day_per_run(
            store.notes.get("latest_days", {}), batch, self._is_holding(store)
        )
        if not max_day_by_run:
            return
        new_purchases = append_new_purchases(
            store, batch, *batch.drop("transaction_id").columns, "day", "amount"
        )
        run_index = (
            F.array_position(
                _run_timestamps_array(max_day_by_run), F.col("run_at")
            ).cast("int")
            - 1
        )
        is_late = date_to_ordinal("day") < F.coalesce(
            F.get(self._horizons(max_day_by_run), run_index - 1), F.lit(0)
        )
        store.append(
            "late_purchases", new_purchases.filter(is_late), by="transaction_id"
        )

        metric_columns = (
            F.expr(expression).alias(name)
            for name, expression in METRIC_EXPRESSIONS.items()
        )
        on_time = new_purchases.filter(~is_late).fillna({"amount": 0.0})
        on_time = on_time.select(
            "run_at", date_to_ordinal("day").alias("day_no"), *metric_columns
        )
        # Duplicates also advance the watermark, so emit a zero-valued heartbeat row for each run's latest day.
        heartbeats = create_local_df(
            self.spark, max_day_by_run.items(), "run_at string, day_no bigint"
        ).filter("day_no > 0")
        heartbeats = heartbeats.filter(
            F.col("run_at") >= max(store.notes.get("latest_days", [""]))
        )
        metrics = union_all(
            [
                on_time,
                heartbeats.withColumn("run_at", F.col("run_at").cast("timestamp_ntz")),
            ]
        ).fillna(0)
        self._relay_finished_runs(
            store,
            metrics,
            _run_timestamps_array(max_day_by_run)[len(max_day_by_run) - 1],
            batch_id,
        )
        store.notes |= {"latest_days": max_day_by_run, "grace_days": self.grace_days}

    def _relay_finished_runs(
        self,
        store: TableStore,
        metrics: DataFrame,
        latest_run_at: Column,
        batch_id: int,
    ) -> None:
        if self._is_holding(store):
            metrics = metrics.unionByName(store["held"])
        totals = materialize(
            metrics.groupBy("run_at", "day_no").agg(*_sum_columns(METRIC_EXPRESSIONS))
        )
        self._relay.send(str(batch_id), totals.filter(F.col("run_at") < latest_run_at))
        store.replace("held", totals.filter(F.col("run_at") == latest_run_at))
        store.notes["held_as"] = f"{batch_id}-held"

    def _is_holding(self, store: TableStore) -> bool:
        return "held" in store and not self._relay.has_sent(store.notes["held_as"])

    def _horizons(self, max_day_by_run: dict[str, int]) -> Column:
        return literal_array(
            [day_no - self.grace_days for day_no in max_day_by_run.values()], "bigint"
        )


def _get_max_day_per_run(
    previous_max_days: dict[str, int], batch: DataFrame, is_latest_run_open: bool
) -> dict[str, int]:
    """Return the running maximum purchase day ordinal for each run, in run order, or 0 if there is none yet."""
    batch_max_days = batch.groupBy("run_at").agg(
        F.max(date_to_ordinal(purchase_date("date_purchased"))).alias("day_no")
    )
    max_day_by_run = dict(previous_max_days)
    for run_at, day_no in sorted(
        batch_max_days.selectExpr("string(run_at)", "coalesce(day_no, 0)").collect()
    ):
        if (
            run_at < max(max_day_by_run, default="")
            or run_at in previous_max_days
            and not is_latest_run_open
        ):
            raise ValueError(
                f"Rows of the run of {run_at} arrived after a later one, or after it was finished."
            )
        max_day_by_run[run_at] = max([day_no, *max_day_by_run.values()])
    return max_day_by_run


def _run_timestamps_array(max_day_by_run: dict[str, int]) -> Column:
    return literal_array(max_day_by_run, "string").cast("array<timestamp_ntz>")


def _sum_columns(column_names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]


def stream_daily_close(
    spark: SparkSession, data_dir: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Stream all runs and return each sales day's closing run, on-time metrics and late totals."""
    pipeline = DailyClose(spark, new_output_path(spark, "daily-close"), grace_days)
    replay_archive(
        spark, data_dir, pipeline.start_sorting, lambda _: pipeline.start_closing()
    )
    pipeline.finish_run()
    await_completion(pipeline.start_closing())
    return pipeline.reconciliation()
