"""Shared fixtures.

Jobs are tested on hand-built edge-case tables and on the datasets in ``$TEST_DATA_DIR``. Set
``TEST_SCALES`` to a comma-separated list of its subdirectories to test scales other than sf0.01.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.support.by_hand import Tables
from tests.support.compare import get_physical_plan
from tests.support.odd_tables import write_edge_case_tables

SCALES = os.environ.get("TEST_SCALES", "sf0.01").split(",")


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session without UTC or the recommended settings; results must not depend on them."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the rest of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def written(spark, monkeypatch):
    """Capture every DataFrame written during a test, along with its physical plan."""
    captured_writes = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_write(df):
        captured_writes.append((df, get_physical_plan(df)))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write))
    return captured_writes


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return the hand-built edge-case tables."""
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def supplied():
    """Return a function that loads the supplied tables for a given scale factor."""
    tables_by_scale = {}
    return lambda scale: tables_by_scale.setdefault(scale, Tables(get_data_dir(scale)))


@pytest.fixture(params=["built", *SCALES])
def tables(request, odd, supplied):
    """Parametrize a test over the edge-case tables and each configured scale factor."""
    return odd if request.param == "built" else supplied(request.param)


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a job on the current tables."""
    return lambda job, *args: job(spark, tables.folder, *map(str, args))
