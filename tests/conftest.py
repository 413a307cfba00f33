"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from millrace.session import build_session
from tests import awkward_data

# The tests run thousands of tiny jobs, whose runtime is dominated by bookkeeping and buffers sized for large jobs.
TEST_SPARK_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Spark coalesces small partitions down to this count. Pin it so skew tests don't depend on the number of cores.
        "spark.default.parallelism": "8",
        "spark.driver.memory": "2g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("millrace tests", TEST_SPARK_SETTINGS | settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to a small dataset with the feeds' typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Path to a dataset large enough to test the accuracy of estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a dataset in which nearly every row contains an edge case."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), rows=400)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset with empty feed tables."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), rows=0)
