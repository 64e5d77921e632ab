"""Streaming and bounded-run jobs over the exported logs.

Streams run with an available-now trigger: they process everything present,
commit their positions in the checkpoint, and stop. Run again, they resume
after the last committed position.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.order_ids import buckets_for
from changeyard.jobs.common import DEFAULT_CLOCK, clock_column
from changeyard.jobs.warehouse import apply_messages
from changeyard.operators.bounded import bounded_read as take_bounded
from changeyard.operators.customers import customer_changes
from changeyard.plans.warehouse import CUSTOMERS_TOPIC, ORDERS_TOPIC, classify_messages
from changeyard.session import new_work_dir
from changeyard.sinks.customer_rows import CustomerRows
from changeyard.sinks.versioned_table import VersionedTable
from changeyard.sinks.warehouse import Warehouse
from changeyard.sources import tables as src
from changeyard.sources.tables import read_collection, read_table, stream_table
from changeyard.streaming.warehouse_stream import (
    customers_from,
    run_until_done,
    start_warehouse_stream,
    topic_stream,
)

Clock = str | datetime

# Files of an exported log that a micro-batch reads at most, so that the first one isn't the whole backlog.
FILES_PER_BATCH = 200


def _copy_stream(stream: DataFrame, folder: str, checkpoint: str) -> None:
    query = (
        stream.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)


def read_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported change events read as a stream, rows as exported."""
    work = new_work_dir(spark, "change-feed")
    stream = stream_table(spark, source_dir, "change_events")
    _copy_stream(stream, f"{work}/rows", f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/rows")


def read_topic(
    spark: SparkSession, source_dir: str, topics: tuple[str, ...] = (ORDERS_TOPIC,)
) -> DataFrame:
    """Subscribed topics of the exported topic log read as a stream."""
    work = new_work_dir(spark, "topic-read")
    stream = topic_stream(spark, source_dir, topics)
    _copy_stream(stream, f"{work}/rows", f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/rows")


def run_warehouse_stream(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The warehouse kept current by a stream over the orders topic."""
    work = new_work_dir(spark, "warehouse-stream")
    warehouse = Warehouse(spark, f"{work}/warehouse", buckets_for(read_topic_table(spark, source_dir).count()))
    query = start_warehouse_stream(
        topic_stream(spark, source_dir, max_files_per_trigger=FILES_PER_BATCH),
        warehouse,
        customers_from(source_dir),
        f"{work}/checkpoint",
        now,
    )
    run_until_done(query)
    return warehouse.visible()


def stream_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored warehouse with customer changes carried into their orders as they arrive.

    A row takes the name and tier of its customer's latest change, unless the
    order itself changed later. Everything else stays as it is.
    """
    work, stored = new_work_dir(spark, "customer-stream"), read_table(spark, source_dir, "warehouse_orders")
    warehouse = Warehouse(spark, f"{work}/warehouse", buckets_for(stored.count()))
    warehouse.load(stored)
    rows = CustomerRows(warehouse)
    changes = topic_stream(spark, source_dir, (CUSTOMERS_TOPIC,), FILES_PER_BATCH)
    query = (
        changes.writeStream.foreachBatch(lambda batch, _: rows.apply(customer_changes(batch.select("seq", "value"))))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)
    return warehouse.visible()


def stream_outcome_counts(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Running message counts per outcome, kept in the stream's checkpoint.

    The counts are a stateful streaming aggregation in complete mode; each
    micro-batch publishes the full counts as a new table version. The stream
    is started twice: the restart resumes from the checkpoint and counts
    nothing again.
    """
    work = new_work_dir(spark, "outcome-counts")
    table = VersionedTable(
        spark,
        f"{work}/counts",
        spark.createDataFrame([], "outcome string, messages long").schema,
        "outcome",
    )
    for _ in range(2):
        stream = topic_stream(spark, source_dir)
        classified = classify_messages(
            stream.select("seq", "value"),
            read_collection(spark, source_dir, "customer_docs"),
            clock_column(now),
        )
        counts = classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(lambda df, _epoch: table.commit(df))
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        run_until_done(query)
    return table.read()


def median_seq(spark: SparkSession, source_dir: str) -> int:
    """Approximate median position of the orders topic.

    A percentile sketch, so finding the cut costs one pass with bounded
    memory; any cut gives the same final table.
    """
    row = read_topic_table(spark, source_dir).agg(
        F.percentile_approx(F.col("seq"), 0.5, 10000).alias("m")
    ).first()
    return int(row["m"]) if row["m"] is not None else 0


def read_topic_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch read of the orders topic."""
    return src.read_topic(spark, source_dir, [ORDERS_TOPIC])


def backfill_then_stream(
    spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK, cut: int | None = None
) -> DataFrame:
    """Backfill positions up to ``cut`` in batch, then stream the rest.

    The backfill records ``cut`` as the warehouse's position; the stream
    starts right after the recorded position and merges into the same
    table, so nothing is applied twice or skipped. ``cut`` defaults to the
    median seq of the orders topic.
    """
    if cut is None:
        cut = median_seq(spark, source_dir)
    work = new_work_dir(spark, "backfill-stream")
    warehouse = Warehouse(spark, f"{work}/warehouse", buckets_for(read_topic_table(spark, source_dir).count()))
    warehouse.create()
    messages = read_topic_table(spark, source_dir).where(F.col("seq") <= F.lit(cut))
    apply_messages(
        spark,
        warehouse,
        messages.select("seq", "value"),
        read_collection(spark, source_dir, "customer_docs"),
        now,
        f"{work}/warehouse/_staging/backfill",
    )
    warehouse.record_position(cut)
    start = warehouse.last_position()
    query = start_warehouse_stream(
        topic_stream(spark, source_dir, max_files_per_trigger=FILES_PER_BATCH, after_seq=start),
        warehouse,
        customers_from(source_dir),
        f"{work}/checkpoint",
        now,
    )
    run_until_done(query)
    return warehouse.visible()


def bounded_read(
    spark: SparkSession, source_dir: str, start: int | None = None, n: int = 20
) -> DataFrame:
    """At most ``n`` raw orders messages after position ``start``."""
    rows, _next_start = take_bounded(read_topic_table(spark, source_dir), start, n)
    return rows.select("seq", "topic", "key", "value")


def bounded_warehouse_runs(
    spark: SparkSession,
    source_dir: str,
    now: Clock = DEFAULT_CLOCK,
    n: int = 20,
    runs: int = 3,
) -> DataFrame:
    """Warehouse runs that each read at most ``n`` raw messages and stop.

    Each run starts after the position the previous run committed, takes the
    next ``n`` orders messages (junk and filtered ones count), merges them,
    and commits its last position.
    """
    work = new_work_dir(spark, "bounded-runs")
    warehouse = Warehouse(spark, f"{work}/warehouse")
    warehouse.create()
    customers = read_collection(spark, source_dir, "customer_docs")
    for run in range(1, runs + 1):
        rows, next_start = take_bounded(
            read_topic_table(spark, source_dir), warehouse.last_position(), n
        )
        if next_start is None:
            break
        apply_messages(
            spark,
            warehouse,
            rows.select("seq", "value"),
            customers,
            now,
            f"{work}/warehouse/_staging/run-{run}",
        )
        warehouse.record_position(next_start)
    return warehouse.visible()

