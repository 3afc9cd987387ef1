"""Shared fixtures: a Spark session and the shop, edge-case and empty datasets."""

from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from cartlake.session import build_session
from cartlake.sources.tables import literal_table
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST; results must not depend on the zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    yield build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """`configure(settings)` overrides the Spark session config until the test ends."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def table(spark):
    """`table(rows, schema)` builds a small DataFrame."""
    return partial(literal_table, spark)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["shop", "awkward", "empty"])
def any_dir(request) -> str:
    """Parametrize a test over all three dataset directories."""
    return request.getfixturevalue(f"{request.param}_dir")
