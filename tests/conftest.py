"""Shared fixtures for the Spark session and the input tables."""

import os

import pytest

from statlens.session import build_session, overridden
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_TABLE_SETTINGS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.default.parallelism": 3,
        "spark.driver.memory": "6g",
        # The tables are tiny, so the JVM's optimising JIT compiler would only compete for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Directory of sample tables with malformed files of every kind and enough rows to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, ties, duplicates, extreme values and one hot key."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force every operator to use the code path for tables too large for a single task or a broadcast."""
    with overridden(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run with the sample tables on the default code paths, then the edge-case tables on the large-table paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
