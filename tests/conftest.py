"""Shared fixtures for the SparkSession, sample tables and per-test config overrides."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.building import copy_with_edge_cases
from trailsift.session import build_session
from trailsift.settings import MAX_BLOCK_ITEMS, MAX_GROUP_ROWS, MAX_PAIRING_ROWS

# The tests run many short queries, which don't benefit from the JVM's slower optimizing compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "trailsift tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "2g",
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest sample dataset with edge-case rows added."""
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return copy_with_edge_cases(source_dir, tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset large enough to measure the accuracy of estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides session config for the duration of a test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["roomy", "tight"])
def limits(request: pytest.FixtureRequest, configure: Callable) -> None:
    """Run a test with default limits, then with limits that treat small groups as hot keys."""
    if request.param == "tight":
        configure(
            {
                MAX_GROUP_ROWS.key: 14,
                MAX_PAIRING_ROWS.key: 6,
                MAX_BLOCK_ITEMS.key: 5,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )
