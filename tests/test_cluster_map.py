"""Tests that the cluster map's grid and axes are consistent with its underlying rows."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.support import to_sorted_tuples
from tillhouse.execution import create_local_df
from tillhouse.operators.histograms import histogram_2d


def test_histogram_2d_matches_hand_computed_bins(spark):
    points = [
        (0.0, 7.0, "b", 3),
        (1.0, 7.0, "a", 1),
        (1.0, 7.0, "a", 2),
        (2.0, 7.0, None, 3),
        (4.0, 7.0, "a", 1),
    ]
    points_df = create_local_df(
        spark,
        [*points, (None, 0.0, "a", 9)],
        "x double, y double, kind string, count bigint",
    )
    bins_df = histogram_2d(
        points_df.selectExpr("*", "'mine' AS share", "'mine' AS x_bin"),
        ["x", "y"],
        "kind",
        2,
    )
    assert to_sorted_tuples(bins_df) == [
        (0, 0, 0.5, 7.0, 6, 2, "a", 0.5),
        (1, 0, 2.5, 7.0, 4, 2, None, 0.75),
    ]
