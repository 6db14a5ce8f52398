"""Shared fixtures for the local Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tests.messy_shop import generate_dirty_tables
from tests.support import CLUSTER_SETTINGS, write_dataset
from tillworks.session import start_session
from tillworks.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "tillworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms3g",
            "spark.ui.enabled": "false",
            "spark.ui.liveUpdate.period": "0ms",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "2",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory for Spark sessions whose configuration is isolated from other tests."""

    def create_session(settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture
def cluster(session_with):
    return session_with(CLUSTER_SETTINGS)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new dataset directory."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(samples_dir / "sf0.001"),
        "large_sample": str(samples_dir / "sf0.01"),
        "messy": write_dataset(
            tmp_path_factory.mktemp("messy"), generate_dirty_tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }
