"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from chargelake.session import build_session
from chargelake.sources.warehouse import Warehouse
from tests.rough_data import DirtyExtractGenerator, write_extracts
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample extracts."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory) -> str:
    """Write small extracts with many data quality issues and return their directory."""
    return write_extracts(
        tmp_path_factory.mktemp("rough"), DirtyExtractGenerator(1).tables()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
