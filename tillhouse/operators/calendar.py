"""Gap-free daily time series. Windows run over one row per day, so the date range bounds each partition's size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if the range is empty."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Add a zero-filled row for every missing day between the first and last ``day`` of a single series."""
    next_day = F.lead("day").over(Window.orderBy("day"))
    spans = daily_df.withColumn("_until", F.coalesce(F.date_sub(next_day, 1), "day"))
    return _explode_spans(
        spans, zeroed=[name for name in daily_df.columns if name != "day"]
    )


def forward_fill(
    daily_df: DataFrame, keys: Sequence[str], last_day: Column, zeroed: Sequence[str]
) -> DataFrame:
    """Forward-fill each key's series to one row per day, from its first ``day`` through ``last_day``.

    Filled rows copy the previous row, except that the ``zeroed`` columns are set to 0. They are generated
    after the only shuffle, so they add no network traffic.
    """
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    spans = daily_df.withColumn("_until", F.date_sub(next_day, 1))
    return _explode_spans(
        spans.withColumn("_until", F.coalesce("_until", last_day)), zeroed
    )


def _explode_spans(spans: DataFrame, zeroed: Sequence[str]) -> DataFrame:
    offset = F.col("_offset")
    days = spans.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.datediff("_until", "day")))
    )
    zero_filled = {
        name: F.when(offset == 0, F.col(name)).otherwise(0) for name in zeroed
    }
    return days.withColumns({"day": F.date_add("day", offset), **zero_filled}).drop(
        "_until", "_offset"
    )


def running_total(amount_col: str, keys: Sequence[str] = ()) -> Column:
    """Return the cumulative sum of a daily amount, ordered by ``day``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount_col).over(window)


def step_number() -> Column:
    """Return the 1-based row number of each ``day`` in a single daily series."""
    return F.row_number().over(Window.orderBy("day"))
