import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lumagrade.runtime import session_builder
from tests.support.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry a failed task once.
    session = (
        session_builder().master("local[4,2]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate small input tables of edge cases and malformed rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))


def get_sample_tables_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def learnable_tables() -> str:
    """Sample tables with enough images and token sequences to train a model."""
    return get_sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Sample tables large enough for stable held-out metrics."""
    return get_sample_tables_path("sf0.1")


@pytest.fixture(params=["odd_tables", "small_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
