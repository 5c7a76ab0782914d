"""Tests for the command-line interface."""

import datetime as dt

from tests.support import assert_same_table
from tillhouse.cli import build_parser, main
from tillhouse.plans.reports.leaderboards import recent_transactions


def test_job_runs_with_typed_options_and_saves_output(spark, odd_dir, tmp_path):
    main(
        [
            "--save",
            f"{tmp_path}/rows",
            "recent_transactions",
            odd_dir,
            "--limit",
            "500",
            "--since",
            "2024-04-30",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/rows")
    assert {row.date_purchased for row in saved_df.collect()} == {dt.date(2024, 4, 30)}
    assert_same_table(
        saved_df, recent_transactions(spark, odd_dir, limit=saved_df.count())
    )


def test_help_lists_the_file_based_entry_points():
    help_text = build_parser().format_help()
    assert all(
        name in help_text
        for name in ("refresh_warehouse", "build_price_table", "restore_checkpoint")
    )
