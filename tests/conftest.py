"""Shared fixtures for the Spark session and the export folders."""

import os

import pytest

from stallwise import build_session
from stallwise.session import overriding
from tests.samples import generate_dirty_exports, six_orders, write_parquet_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with partition coalescing disabled, so even tiny tables exercise multi-partition code."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "stallwise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_folder():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return _get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_parquet_exports(
        tmp_path_factory.mktemp("odd"), generate_dirty_exports()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_parquet_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def six_orders_folder(tmp_path_factory):
    return write_parquet_exports(tmp_path_factory.mktemp("six_orders"), six_orders())


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that tiny tables use the same join strategies as large ones."""
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
