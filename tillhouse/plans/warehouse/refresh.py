"""Scheduled refresh job: load the latest run folder, then rebuild and test the star schema."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import new_output_path
from tillhouse.plans.runs.export import unpack_latest_day
from tillhouse.plans.warehouse.loading import load_newest_folder
from tillhouse.plans.warehouse.star import build_star
from tillhouse.sources.files import Location, exclusive_lease
from tillhouse.sources.store import TableStore

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 5.0
LEASE_SECONDS = 2 * 60 * 60.0

Result = TypeVar("Result")


def _with_retries(
    name: str, stage: Callable[[], Result], delay_seconds: float
) -> Result:
    for attempt in range(1, MAX_RETRIES + 1):
        try:
            return stage()
        except Exception:
            log.exception(
                "Stage %s failed on attempt %d and will be retried.", name, attempt
            )
            time.sleep(delay_seconds)
    return stage()


def refresh_warehouse(
    spark: SparkSession,
    runs_dir: str,
    output_dir: str,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    lease_seconds: float = LEASE_SECONDS,
) -> DataFrame:
    """Load the latest run folder into ``<output_dir>/warehouse``, rebuild ``<output_dir>/marts``, return test results.

    Each stage publishes atomically, so it can be retried, or the job restarted, at any point. An exclusive
    lease prevents concurrent refreshes of the same output directory.
    """

    def load_warehouse() -> TableStore:
        return load_newest_folder(spark, runs_dir, f"{output_dir}/warehouse")

    def build_marts() -> DataFrame:
        return build_star(
            warehouse,
            TableStore(spark, f"{output_dir}/marts"),
            warehouse.notes["folder_day"],
        )

    with exclusive_lease(Location(spark, output_dir), lease_seconds):
        warehouse = _with_retries("load", load_warehouse, retry_delay_seconds)
        return _with_retries("build", build_marts, retry_delay_seconds)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest day's runs, refresh the warehouse from that folder, and return one test result per model."""
    report = refresh_warehouse(
        spark,
        unpack_latest_day(spark, data_dir),
        output_dir or new_output_path(spark, "refresh"),
    )
    return report.select("model", "row_count", "failing_rows", "status")
