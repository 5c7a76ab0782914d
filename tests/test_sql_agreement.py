"""Every job expressible in SQL matches its reference query on the sample and edge-case tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import tillhouse
from tests.support import assert_same_table, run_sql
from tillhouse.cli import find_jobs


def _find_sql_statements() -> dict[str, str]:
    """Return the SQL constants that are named after a job, keyed by job name."""
    modules = [
        info.name
        for info in pkgutil.walk_packages(tillhouse.__path__, "tillhouse.")
        if info.name.endswith(".sql")
    ]
    constants = {
        name: value
        for module in modules
        for name, value in vars(importlib.import_module(module)).items()
    }
    return {name: constants[name.upper()] for name in JOBS if name.upper() in constants}


JOBS = find_jobs()
STATEMENTS = _find_sql_statements()
JOBS_WITH_ROWS_ON_EMPTY_INPUT = [
    "dq_null_counts",
    "dq_source_freshness",
    "entity_counts",
    "profile_columns",
    "warehouse_catalog_publish",
    "warehouse_load_latest",
    "warehouse_refresh",
]


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Submit the selected tests' jobs up front on four threads, since on tiny tables each mostly waits for Spark."""

    def run_job(job: str, data_dir: str):
        return JOBS[job](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(f"{case['tables']}_dir")
        for case in cases
    }
    pool = ThreadPoolExecutor(4)
    futures = {
        (c["job"], c["tables"]): pool.submit(run_job, c["job"], data_dirs[c["tables"]])
        for c in cases
    }
    yield lambda job, tables: (
        futures[job, tables].result(),
        run_sql(STATEMENTS[job], data_dirs[tables]),
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(result_of, job, tables):
    assert_same_table(*result_of(job, tables))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", JOBS_WITH_ROWS_ON_EMPTY_INPUT)
def test_job_returns_report_rows_on_empty_input(result_of, job, tables):
    actual, expected = result_of(job, tables)
    assert expected.num_rows
    assert_same_table(actual, expected)
