"""Test helpers for comparing Spark results with reference SQL, brute-force results and expected distributions."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame

from tillhouse.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Convert list columns to strings and sort the rows in an order that is stable under floating-point error."""
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            joined = pc.binary_join(table[field.name].cast(pa.list_(pa.string())), "|")
            table = table.set_column(index, field.name, joined)
    exact_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in table.column_names if name not in exact_cols]
    sort_keys = pa.table(
        {name: table[name] for name in exact_cols}
        | {name: pc.round(table[name], 6) for name in float_cols}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=tolerance,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def to_sorted_tuples(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*cols) if cols else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def normal_cdf(values: np.ndarray) -> np.ndarray:
    grid = np.linspace(-9, 9, 20_001)
    return np.interp(
        values, grid, [math.erfc(-point / math.sqrt(2)) / 2 for point in grid]
    )


def ks_distance(quantiles: np.ndarray) -> float:
    """Return the Kolmogorov-Smirnov distance between the quantiles and the standard uniform distribution."""
    sorted_quantiles = np.sort(quantiles)
    ecdf = np.arange(len(quantiles) + 1) / len(quantiles)
    return max(
        (sorted_quantiles - ecdf[:-1]).max(), (ecdf[1:] - sorted_quantiles).max()
    )


def is_plausible_count(count: float, expected: float) -> bool:
    """Return whether a random count is within about five standard deviations of its expected value."""
    return abs(count - expected) <= 5 * math.sqrt(expected) + 5


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute the DataFrame and sum a metric over all nodes of the executed plan."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        metric = node.metrics().get(metric_name)
        total += metric.get().value() if metric.isDefined() else 0
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_shuffled_rows(df: DataFrame) -> int:
    return sum_plan_metric(df, "shuffleRecordsWritten")
