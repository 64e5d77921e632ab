"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from changeyard.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="changeyard-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


@pytest.fixture(scope="session")
def spark_for_properties(spark, small_dir):
    """Settled messages of the small tables, held in memory for repeated merges."""
    from changeyard.jobs.common import classified_orders
    from changeyard.plans.warehouse import settle

    settled = settle(classified_orders(spark, small_dir)).cache()
    settled.count()
    return spark, settled
