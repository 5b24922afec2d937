"""Shared fixtures: a local Spark session and the test data directories."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables
from tillbook.session import build_session
from tillbook.sinks.catalog import TableName


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create the shared Spark session, using a time zone far from UTC to expose time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, so compilation and bookkeeping overhead dominate the runtime.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "10",
        "spark.ui.retainedStages": "10",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def shared_session_is_active(spark, monkeypatch):
    """Reactivate the shared session, as an earlier ``createDataFrame`` may have activated one with other settings."""
    monkeypatch.setattr(SparkSession, "_activeSession", spark)


def shared_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Run the test against both the regular dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table() -> TableName:
    """Return a table name in a database that does not exist yet."""
    return TableName(f"test_{uuid.uuid4().hex}", "retail_sales")
