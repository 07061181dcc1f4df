"""Shared fixtures for the Spark session and source table directories."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.helpers import write_sources
from tests.messy import generate_messy_tables
from tillhouse.session import local_session
from tillhouse.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with a large UTC offset and DST.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = local_session(min(8, os.cpu_count()), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def sample() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as '0.01', to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"], f"sf{scale_factor}")
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources(tmp_path) -> Callable[..., str]:
    """Return a function that writes the given tables to a new directory and returns its path."""
    counter = count()
    return lambda **tables: write_sources(
        tmp_path / f"sources_{next(counter)}", **tables
    )
