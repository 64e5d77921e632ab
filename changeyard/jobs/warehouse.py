"""Batch jobs of the topic-to-warehouse path.

Each job reads whole source tables from ``source_dir`` and returns a
DataFrame. Jobs that keep state write it under a fresh folder of the
session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.conversions import clock
from changeyard.functions.order_ids import buckets_for
from changeyard.functions.ranking import global_rank
from changeyard.jobs.common import DEFAULT_CLOCK, classified_orders, clock_column, order_messages
from changeyard.operators import decode as dec
from changeyard.operators import enrich as enrich_ops
from changeyard.operators import project as project_ops
from changeyard.operators.compact import compact_changes
from changeyard.operators.capture_order import capture_position
from changeyard.operators.merge import merge_orders, stale_batch_keys
from changeyard.operators.validate import split_rejects
from changeyard.plans.warehouse import (
    ORDERS_TOPIC,
    applied_changes,
    check_messages,
    project_messages,
    rejects,
    settle,
)
from changeyard.schemas import WAREHOUSE_ORDERS, WAREHOUSE_VISIBLE
from changeyard.session import new_work_dir
from changeyard.sinks.warehouse import Warehouse
from changeyard.sources.tables import read_collection, read_table, read_topic

Clock = str | datetime


# --- per-message views -------------------------------------------------------


def decode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope fields and payload map of every decodable orders message."""
    return dec.decode_messages(order_messages(spark, source_dir))


def filter_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decodable orders messages whose operation is exactly insert or update."""
    decoded = dec.with_decoded(order_messages(spark, source_dir))
    return dec.filter_operations(decoded).select("seq", "operation")


def drop_empty_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept insert and update messages with a non-empty payload."""
    decoded = dec.with_decoded(order_messages(spark, source_dir))
    kept = dec.drop_empty_payloads(dec.filter_operations(decoded))
    return kept.select("seq", "operation", "data_kind")


def _object_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    decoded = dec.with_decoded(order_messages(spark, source_dir))
    return dec.drop_empty_payloads(dec.filter_operations(decoded)).where(
        F.col("data_kind") == "object"
    )


def project_orders(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Order fields picked from each kept object payload, with defaults."""
    return project_ops.project_orders(_object_payloads(spark, source_dir), clock_column(now)).select(
        "seq",
        "order_id",
        "customer_id",
        "amount",
        "status",
        "order_created_at",
        "order_updated_at",
        "cdc_operation",
        "processed_at",
    )


def conform_types(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Projected amount and time texts converted to warehouse types."""
    projected = project_ops.project_orders(_object_payloads(spark, source_dir), clock_column(now))
    return project_ops.conform_types(projected).select(
        "seq",
        F.col("amount_value").alias("amount"),
        F.col("created_value").alias("order_created_at"),
        F.col("updated_value").alias("order_updated_at"),
    )


def enrich_orders(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Customer name and tier attached to every projected order change."""
    projected = project_ops.project_orders(_object_payloads(spark, source_dir), clock_column(now))
    enriched = enrich_ops.enrich_orders(projected, read_collection(spark, source_dir, "customer_docs"))
    return enriched.select("seq", "customer_id", "customer_name", "customer_tier")


def check_constraints(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Validity of every projected, enriched change against the table constraints."""
    classified = classified_orders(spark, source_dir, now)
    projected = classified.where(
        F.col("decodable")
        & dec.is_kept_operation()
        & ~F.col("data_empty")
        & (F.col("data_kind") == "object")
    )
    return projected.select("seq", "valid", "reason")


def message_outcomes(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The one outcome of every orders message."""
    return classified_orders(spark, source_dir, now).select("seq", "outcome")


def outcome_counts(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Number of orders messages per outcome; the counts add up to the topic."""
    return (
        classified_orders(spark, source_dir, now)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def split_rejects_job(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Malformed and rejected messages with stage, reason and original bytes."""
    _, set_aside = split_rejects(classified_orders(spark, source_dir, now))
    return set_aside


def compact_changes_job(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """All applied changes of each order reduced to one row."""
    return compact_changes(applied_changes(settle(classified_orders(spark, source_dir, now))))


# --- jobs that write the warehouse ------------------------------------------


def stage_settled(spark: SparkSession, classified: DataFrame, folder: str) -> DataFrame:
    """Write settled messages once and read them back.

    Decoding runs once per message, and the merge and the quarantine are both
    derived from the written copy instead of recomputing the decode. The
    written copy also cuts the lineage, so a lost executor recomputes from
    it, not from the raw log.
    """
    settle(classified).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def apply_messages(
    spark: SparkSession,
    warehouse: Warehouse,
    messages: DataFrame,
    customers: DataFrame,
    now: Clock | None,
    staging: str | None,
) -> None:
    """Classify, quarantine, compact and merge one batch of orders messages.

    With a ``staging`` folder the settled messages are written once and read
    back (backfills and backlogs: the copy cuts the lineage of a large job,
    whose messages would fill the memory). Without it they are persisted for the duration of the call (micro-batches: no extra
    write; a lost executor recomputes from the batch's source files), and
    only the customers named in the batch are looked up, so a micro-batch
    does not aggregate the whole customer collection.

    ``messages`` are ``(seq, value)``, with ``ts`` for a warehouse in capture order.
    """
    projected = project_messages(messages, clock(now))
    # Later steps read only the document's id from the payload, so only that is shuffled and held in memory.
    projected = projected.withColumn("data", F.create_map(F.lit("_id"), F.element_at("data", F.lit("_id"))))
    if warehouse.by_capture:
        projected = projected.withColumn("seq", capture_position("seq"))
    if staging is not None:
        settled = stage_settled(spark, check_messages(projected, customers), staging)
        warehouse.set_aside(rejects(settled), stable=True)
        applied = applied_changes(settled)
        warehouse.merge(compact_changes(applied), warehouse.touched_buckets(applied))
        return
    projected = projected.persist()
    needed = customers_named_in(projected, customers)
    settled = settle(check_messages(projected, needed)).persist()
    try:
        warehouse.set_aside(rejects(settled), stable=True)
        applied = applied_changes(settled)
        warehouse.merge(compact_changes(applied), warehouse.touched_buckets(applied))
    finally:
        settled.unpersist()
        projected.unpersist()


def customers_named_in(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer documents whose customer_id occurs in ``changes``."""
    ids = changes.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return customers.join(ids, "customer_id", "left_semi").select(*customers.columns)


def warehouse_backfill_into(
    spark: SparkSession, source_dir: str, location: str, now: Clock = DEFAULT_CLOCK
) -> Warehouse:
    """Build the warehouse at ``location`` from the whole orders topic."""
    warehouse = Warehouse(spark, location, buckets_for(order_messages(spark, source_dir).count()))
    warehouse.create()
    apply_messages(
        spark,
        warehouse,
        order_messages(spark, source_dir),
        read_collection(spark, source_dir, "customer_docs"),
        now,
        f"{location}/_staging/backfill-{uuid.uuid4().hex}",
    )
    return warehouse


def warehouse_backfill(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Current warehouse row of every order, built from the orders topic."""
    location = new_work_dir(spark, "warehouse")
    return warehouse_backfill_into(spark, source_dir, location, now).visible()


def backfill_from_partitions(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The warehouse built from a topic log spread over several partitions.

    Neither log positions nor keys keep an order's changes in sequence there,
    so changes count in the order they were captured in. How messages are
    spread over partitions and how often they are delivered makes no
    difference, unless different messages share a capture time.
    """
    log = read_topic(spark, source_dir, [ORDERS_TOPIC], "partition_log").select(F.col("pos").alias("seq"), "value", "ts")
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"), buckets_for(log.count()), by_capture=True)
    warehouse.create()
    customers = read_collection(spark, source_dir, "customer_docs")
    apply_messages(spark, warehouse, log, customers, now, f"{warehouse.location}/_staging/backfill")
    return warehouse.visible()


def order_status_counts(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Orders and exact amount per status over the backfilled warehouse."""
    rows = warehouse_backfill(spark, source_dir, now)
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )


def _stored_and_batch(spark: SparkSession, source_dir: str, now: Clock) -> tuple[DataFrame, DataFrame]:
    stored = read_table(spark, source_dir, "warehouse_orders")
    batch = compact_changes(applied_changes(settle(classified_orders(spark, source_dir, now))))
    return stored, batch


def merge_orders_job(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The stored warehouse table with the compacted topic merged in."""
    stored, batch = _stored_and_batch(spark, source_dir, now)
    return merge_orders(stored, batch)


def upsert_sink(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Merge the compacted topic into a stored copy of the warehouse and persist it.

    The stored table is loaded as the first version; the merge is written as
    the next version and published when complete. Returns the written rows.
    """
    stored, batch = _stored_and_batch(spark, source_dir, now)
    changes = stored.count() + order_messages(spark, source_dir).count()
    warehouse = Warehouse(spark, new_work_dir(spark, "upsert"), buckets_for(changes))
    warehouse.load(stored)
    return warehouse.merge(batch)


def stale_batch_keys_job(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Orders where the stored table has already passed the batch's changes."""
    stored, batch = _stored_and_batch(spark, source_dir, now)
    return stale_batch_keys(stored, batch)


def incremental_merge_batches(
    spark: SparkSession,
    source_dir: str,
    now: Clock = DEFAULT_CLOCK,
    batches: int = 5,
    latest_first: bool = True,
) -> DataFrame:
    """Merge the topic in consecutive seq ranges, in any order, into one table.

    The orders messages are cut into ``batches`` ranges of consecutive seq
    with counts as equal as possible (by rank, computed with a range-
    partitioned sort, not a single-task window). Each range is compacted and
    merged in turn, latest range first by default; the result equals
    compacting the whole topic at once.
    """
    location = new_work_dir(spark, "incremental")
    warehouse = Warehouse(spark, location, buckets_for(order_messages(spark, source_dir).count()))
    warehouse.create()
    settled = stage_settled(
        spark,
        classified_orders(spark, source_dir, now),
        f"{location}/_staging/settled",
    )
    ranked = with_batch_number(settled, batches, f"{location}/_staging/ranked")
    order = range(batches - 1, -1, -1) if latest_first else range(batches)
    for number in order:
        part = ranked.where(F.col("batch") == number).drop("batch")
        applied = applied_changes(part)
        warehouse.merge(compact_changes(applied), warehouse.touched_buckets(applied))
    return warehouse.rows()


def with_batch_number(rows: DataFrame, batches: int, staging: str) -> DataFrame:
    """Number rows 0..batches-1 by consecutive seq ranges of near-equal counts."""
    ranked, total = global_rank(rows, ["seq"], staging)
    return ranked.withColumn(
        "batch",
        F.floor((F.col("_rank") - 1) * F.lit(batches) / F.lit(max(total, 1))).cast("int"),
    ).drop("_rank")


def create_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up the warehouse over a location that already holds rows.

    The location is first loaded with ``warehouse_orders``; setup then runs
    twice and must neither fail nor change a row. Returns what SQL reads from
    the catalog table.
    """
    location, stored = new_work_dir(spark, "created"), read_table(spark, source_dir, "warehouse_orders")
    warehouse = Warehouse(spark, location, buckets_for(stored.count()))
    warehouse.load(stored)
    database = "warehouse_" + location.rsplit("-", 1)[-1]
    warehouse.create(database, "orders")
    warehouse.create(database, "orders")
    return spark.table(f"{database}.orders").select(*[F.col(c).cast(WAREHOUSE_ORDERS[c].dataType).alias(c) for c in WAREHOUSE_VISIBLE])

