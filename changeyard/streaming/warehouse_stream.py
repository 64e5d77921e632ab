"""Structured Streaming job that keeps the warehouse current from a topic.

Each micro-batch is decoded, checked against customers re-read for that
batch, compacted, and merged into the warehouse with the seq guards of
``merge_orders``. The stream checkpoint records read positions; the merge
is idempotent, so a batch replayed after a crash between the table write
and the position commit changes nothing. No watermark is used: late changes
are always applied.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.jobs.warehouse import apply_messages
from changeyard.plans.warehouse import ORDERS_TOPIC
from changeyard.sinks.warehouse import Warehouse
from changeyard.sources.tables import read_collection, stream_folder, stream_topic


def merge_batch_function(
    warehouse: Warehouse,
    customers: Callable[[SparkSession], DataFrame],
    now: str | datetime | None = None,
    backlog: bool = False,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: classify, quarantine, compact, merge.

    The batches of a ``backlog`` may hold a large part of the log. Their
    checked messages are written once, as a backfill does. In memory they
    take about ten times the size of the files that a task reads.
    """

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{warehouse.location}/_staging/batch-{uuid.uuid4().hex}" if backlog else None
        apply_messages(spark, warehouse, batch.select("seq", "value", "ts"), customers(spark), now, staging)

    return merge_batch


def start_warehouse_stream(
    messages: DataFrame,
    warehouse: Warehouse,
    customers: Callable[[SparkSession], DataFrame],
    checkpoint: str,
    now: str | datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    merge_batch: Callable[[DataFrame, int], None] | None = None,
):
    """Start the streaming merge of ``messages`` into ``warehouse``.

    With ``available_now`` the query processes what is there, as a backlog, and
    stops; otherwise it runs on a ``processing_time`` trigger. ``now`` fixes the
    processing time of all rows; by default it is when their batch runs.
    """
    warehouse.create()
    fn = merge_batch or merge_batch_function(warehouse, customers, now, backlog=available_now)
    writer = messages.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def topic_stream(
    spark: SparkSession,
    source_dir: str,
    topics: Sequence[str] = (ORDERS_TOPIC,),
    max_files_per_trigger: int | None = None,
    after_seq: int | None = None,
    folder_layout: bool = False,
) -> DataFrame:
    """Subscribed topics of an exported topic log as a stream.

    ``folder_layout`` reads a topic folder (part files under ``topic=``
    partitions) instead of a ``topic_messages`` table. ``after_seq`` skips
    positions already applied, for a stream continuing a backfill.
    """
    if folder_layout:
        stream = stream_folder(spark, source_dir, "topic_messages", max_files_per_trigger).where(
            F.col("topic").isin(list(topics))
        )
    else:
        stream = stream_topic(spark, source_dir, topics, max_files_per_trigger=max_files_per_trigger)
    if after_seq is not None:
        stream = stream.where(F.col("seq") > F.lit(after_seq))
    return stream


def customers_from(source_dir: str) -> Callable[[SparkSession], DataFrame]:
    """A loader that reads the current customer documents when called."""

    def load(spark: SparkSession) -> DataFrame:
        return read_collection(spark, source_dir, "customer_docs")

    return load


def run_until_done(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
