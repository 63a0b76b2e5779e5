"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartwake.session import get_session, settings
from cartwake.sources.lake import Lake
from tests import odd_shop
from tests.shop import LARGE_DATA_CONF, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    overrides = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = get_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample data sets")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with ties, nulls, duplicates and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_shop.tables(seed=1))


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    """Return an empty data lake whose path contains characters that need URI escaping."""
    return Lake(str(tmp_path / "the lake+1"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield
