"""Shared fixtures: a local Spark session with cross joins disabled, sample data and an empty warehouse."""

import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session, settings_applied
from ledgerloom.sources.inputs import InputTables
from ledgerloom.sources.warehouse import Warehouse
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session", autouse=True)
def spark():
    # The tests run thousands of tiny jobs, which are faster with only the JVM's C1 JIT compiler enabled.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def inputs(spark, data_dir) -> InputTables:
    return InputTables(spark, data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with settings_applied(spark, LARGE_DATA_SETTINGS):
        yield
