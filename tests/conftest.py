"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfline.session import build_session
from shelfline.sinks import jdbc
from shelfline.sinks.batches import BatchStore
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a time zone with daylight saving time, which must not shift any capture timestamp.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("shelfline-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(directory)
    return str(directory)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(request, spark):
    original_mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", original_mode)


@pytest.fixture
def journal(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "journal"))
