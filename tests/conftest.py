"""Shared fixtures: a local Spark session and the test data directories."""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from skyledger.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone far from UTC, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "128")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """The smallest sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample tables with enough flights to evaluate a model or an estimate."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    """The smallest sample tables, with many overlapping edge-case rows added."""
    return samples.write_edge_case_folder(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """All five tables, without rows."""
    return samples.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def in_background(request):
    """A helper that submits ``job(name)`` for the module's selected tests and returns futures by name.

    Queries on tiny tables are dominated by single-threaded planning, so several run concurrently.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield lambda job: {name: pool.submit(job, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse with its own catalog database."""
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
