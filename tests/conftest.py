"""Fixtures shared by all tests. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from rowfold.plans.slicing import SLICE_ROWS_SETTING
from rowfold.session import build_session, temporary_settings
from tests.awkward_data import generate_edge_case_tables, write_tables

# The suite runs thousands of tiny queries, so runtime is dominated by query startup overhead.
TEST_SPARK_CONFIG = {
    "spark.default.parallelism": "3",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **TEST_SPARK_CONFIG,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {JVM_OPTIONS}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that small inputs are split like a hot key in a large table."""
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "2"}):
        yield
