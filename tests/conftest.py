"""Shared pytest fixtures, including one local Spark session for all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from signyard.operators import groups
from signyard.session import create_local_session
from tests.awkward import write_edge_case_tables
from tests.support import sample_dir


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable small-table optimizations and salt keys that have only a few rows."""
    monkeypatch.setattr(groups, "comes_from_small_files", lambda table: False)
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 2)


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session", params=["awkward", "sf0.01"])
def data_dir(request: pytest.FixtureRequest, awkward_dir: str) -> str:
    """Return the input directory, parametrized over the edge-case and sample tables."""
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)
