"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from clickmill.operators.sizing import MAX_BROADCAST_ROWS, ROWS_PER_TASK
from clickmill.session import build_session
from tests.made_up_tables import write_synthetic_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for a single test."""
    overridden_keys = set()

    def apply_overrides(settings):
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session where a few hundred rows trigger the large-data code paths: blocks, skewed keys and shuffle joins."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, 150)
    session.conf.set(MAX_BROADCAST_ROWS, 10)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path of a dataset large enough to have a few dozen conversions in its validation set."""
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_synthetic_tables(tmp_path_factory.mktemp("odd"))
