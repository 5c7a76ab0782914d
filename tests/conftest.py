import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tillhouse.session import build_local_session

SETTINGS = {
    # Fail any test in which a missing join condition causes an implicit cross join.
    "spark.sql.crossJoin.enabled": "false",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(settings=SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
