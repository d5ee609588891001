"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from starmart.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    yield session
    session.stop()


@contextmanager
def _override_settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def scattered_spark(spark):
    """Spark session configured to differ from the defaults as much as possible.

    Small inputs span several partitions and joins shuffle, as they would at scale. ANSI mode is
    disabled and the session time zone is far from UTC.
    """
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with _override_settings(spark, overrides):
        yield spark


@pytest.fixture
def skew_splitting_spark(scattered_spark):
    """``scattered_spark`` with the AQE skewed partition threshold lowered to a few kilobytes."""
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with _override_settings(scattered_spark, overrides):
        yield scattered_spark


@pytest.fixture
def small_splits_spark(spark):
    """Spark session with 8 KB input splits, so even small files are scanned by several tasks."""
    with _override_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        yield spark


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode_spark(spark, request):
    """Spark session parametrized with ANSI mode enabled and disabled."""
    with _override_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic source tables with 20,000 install reports."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.01", 4
        )
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Directory of small source tables with many nulls, duplicates, ties and edge-case strings."""
    return builders.write_sources(
        tmp_path_factory.mktemp("messy"), builders.generate_messy_sources()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every source table is empty."""
    return builders.write_sources(tmp_path_factory.mktemp("empty"), {})
