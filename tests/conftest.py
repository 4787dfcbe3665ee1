"""Shared fixtures for the Spark session and test data directories."""

import os
import time
from pathlib import Path

import pytest

from tests.odd_shop import EdgeCaseShop
from tests.support import write_tables
from tillhouse.session import get_spark
from tillhouse.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_spark("tillhouse tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of exported tables containing two years of data for a small shop."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list]:
    """Return edge-case records for a tiny shop, keyed by table name."""
    return EdgeCaseShop(seed=3).tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create an empty data lake at a path that requires URI escaping."""
    lake_dir = tmp_path / "the lake+1"
    lake_dir.mkdir()
    return Lake(spark, str(lake_dir))
