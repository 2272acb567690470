"""Shared Spark session and the datasets that every job is tested against.

On small tables, query planning dominates a job's runtime. Tests therefore declare their job with a ``job``
marker and use the ``result`` fixture, which lets the marked jobs run concurrently in the background.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from skyarc.session import build_session
from skyarc.sources.store import Store
from tests.support.data import LOW_LIMITS_CONF, settings

EDGE_CASE_DATASET = "awkward"
MAX_CONCURRENT_JOBS = 4


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default=f"sf0.001,{EDGE_CASE_DATASET}",
        help=f"comma-separated data sets: folders of $TEST_DATA_DIR, or '{EDGE_CASE_DATASET}' for the one that the tests build",
    )
    parser.addoption(
        "--model-tables",
        default="sf0.01",
        help="the folder of $TEST_DATA_DIR to score the models on",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("--tables").split(","), indirect=True
        )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: "undisturbed" in item.fixturenames)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default limits, then with low limits that force the plans for large and skewed data."""
    with settings(spark, LOW_LIMITS_CONF if request.param == "cramped" else {}):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
