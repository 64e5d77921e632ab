"""Shared pieces of the runnable jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from changeyard.functions.conversions import clock
from changeyard.plans.warehouse import ORDERS_TOPIC, classify_messages
from changeyard.sources.tables import read_collection, read_topic

# Jobs stamp processed_at and capture times from a logical clock, not the
# wall clock, so that a rerun of a backfill writes identical rows. This is
# the clock used when a caller passes none.
DEFAULT_CLOCK = "2025-01-01 00:00:00"


def clock_column(now: str | datetime | None) -> Column:
    return clock(DEFAULT_CLOCK if now is None else now)


def order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders topic of the exported log (the key is never read)."""
    return read_topic(spark, source_dir, [ORDERS_TOPIC]).select("seq", "value")


def classified_orders(
    spark: SparkSession, source_dir: str, now: str | datetime | None = None
) -> DataFrame:
    """Every orders-topic message classified against the current customers."""
    return classify_messages(
        order_messages(spark, source_dir),
        read_collection(spark, source_dir, "customer_docs"),
        clock_column(now),
    )
