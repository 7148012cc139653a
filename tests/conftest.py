"""Shared fixtures. `TEST_DATA_DIR` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carelens.session import get_local_session
from carelens.sources.files import Location
from carelens.sources.store import Store, set_up_store
from tests import made_up

# Disable automatic broadcast joins and AQE partition coalescing.
LARGE_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    dir_config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_local_session(8, dir_config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_plans(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to plan queries as it would for large tables."""
    for name, value in LARGE_PLAN_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_PLAN_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def usual_data() -> str:
    """Return a data directory with about 800 hospitals and 1,000 documents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test data")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a small data directory of edge cases: collisions, ties, nulls and malformed text."""
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return set_up_store(spark, str(tmp_path / "store"))
