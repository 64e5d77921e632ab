"""Jobs over the source collections: loading, order ids, status and tier updates."""

from __future__ import annotations

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.conversions import money_from_double, timestamp_text
from changeyard.functions.ranking import global_rank
from changeyard.jobs.common import DEFAULT_CLOCK, clock_column
from changeyard.operators import collections as coll
from changeyard.operators.compact import compact_changes
from changeyard.operators.decode import is_kept_operation, with_decoded
from changeyard.operators.enrich import enrich_orders, first_match
from changeyard.operators.validate import check_constraints
from changeyard.plans.warehouse import CUSTOMERS_TOPIC
from changeyard.schemas import CUSTOMER_DOCS, DOCUMENT_REJECTS, WAREHOUSE_VISIBLE
from changeyard.session import new_work_dir
from changeyard.sinks.collections import CollectionStore
from changeyard.sinks.versioned_table import AppendOnceTable
from changeyard.sources.tables import read_collection as read_docs
from changeyard.sources.tables import read_table, read_topic

Clock = str | datetime


def read_collection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customer documents, read with an explicit schema."""
    return read_docs(spark, source_dir, "customer_docs")


def seed_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the customers and orders collections with the given documents."""
    store = CollectionStore(spark, new_work_dir(spark, "collections"))
    store.overwrite("customers", read_table(spark, source_dir, "customer_docs"))
    store.overwrite("orders", read_table(spark, source_dir, "order_docs"))
    counts = [(name, store.read(name).count()) for name in ("customers", "orders")]
    return spark.createDataFrame(counts, "collection string, documents long")


def next_order_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next free order number of the order collection."""
    return coll.next_order_number(read_table(spark, source_dir, "order_docs"))


def _numbered_intake(spark: SparkSession, source_dir: str, staging: str) -> DataFrame:
    """Distinct intake rows with consecutive order numbers after the highest."""
    start = next_order_number(spark, source_dir).first()["next_number"]
    intake = read_table(spark, source_dir, "order_intake").dropDuplicates(["intake_id"])
    ranked, _ = global_rank(intake, ["created_at", "intake_id"], staging)
    number = F.lit(int(start)) + F.col("_rank") - 1
    return ranked.withColumn("order_id", F.concat(F.lit(coll.ORDER_ID_PREFIX), number.cast("string"))).drop("_rank")


def assign_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive ORDER-<n> keys for queued orders, ordered by created_at, intake_id."""
    staging = new_work_dir(spark, "order-ids")
    return _numbered_intake(spark, source_dir, staging).select("intake_id", "order_id")


def generate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn queued orders into new order documents and append them.

    Each document gets consecutive ``ORDER-<n>`` ids and a new 24-hex-digit
    ``_id`` derived from its intake id; a derived id that an existing
    document, or another new document, already holds is derived again with
    another salt.
    """
    work = new_work_dir(spark, "generate-orders")
    store = CollectionStore(spark, f"{work}/collections")
    store.overwrite("orders", read_table(spark, source_dir, "order_docs"))
    existing = store.read("orders").select("_id")
    numbered = _numbered_intake(spark, source_dir, f"{work}/_staging/ranked")
    numbered.write.parquet(f"{work}/_staging/numbered")
    pending = spark.read.parquet(f"{work}/_staging/numbered")
    assigned = None
    for salt in count():
        candidates = pending.withColumn(
            "_id",
            F.substring(
                F.sha2(F.concat(F.lit(f"intake:{salt}:"), F.col("intake_id").cast("string")), 256), 1, 24
            ),
        )
        shared = candidates.groupBy("_id").count().where(F.col("count") > 1).select("_id")
        blocked = existing.unionByName(shared)
        taken = candidates.join(blocked, "_id", "left_semi")
        fresh = candidates.join(blocked, "_id", "left_anti")
        assigned = fresh if assigned is None else assigned.unionByName(fresh)
        if taken.limit(1).count() == 0:
            break
        pending = taken.drop("_id")
        existing = existing.unionByName(fresh.select("_id"))
    assigned.write.parquet(f"{work}/_staging/assigned")
    assigned = spark.read.parquet(f"{work}/_staging/assigned")
    store.append(
        "orders",
        assigned.select(
            "_id",
            "order_id",
            "customer_id",
            "amount",
            "status",
            "created_at",
            F.lit(None).cast("timestamp_ntz").alias("updated_at"),
            F.lit(None).cast("string").alias("notes"),
        ),
    )
    return assigned.select("intake_id", "order_id", "customer_id", "amount", "status", "created_at")


def advance_status(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK, rounds: int = 1) -> DataFrame:
    """Every open order moved ``rounds`` status steps; the collection is rewritten."""
    store = CollectionStore(spark, new_work_dir(spark, "collections"))
    store.overwrite("orders", read_table(spark, source_dir, "order_docs"))
    updated = coll.advance_status(store.read("orders"), clock_column(now), rounds)
    store.overwrite("orders", updated)
    return store.read("orders")


def advance_status_rounds(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK, rounds: int = 2) -> DataFrame:
    """Open orders advanced for several rounds in a row."""
    return advance_status(spark, source_dir, now, rounds)


def update_tiers(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Requested tier changes applied to the customers collection."""
    store = CollectionStore(spark, new_work_dir(spark, "collections"))
    store.overwrite("customers", read_table(spark, source_dir, "customer_docs"))
    updated = coll.update_tiers(
        store.read("customers"), read_table(spark, source_dir, "tier_changes"), clock_column(now)
    )
    store.overwrite("customers", updated)
    return store.read("customers")


def duplicate_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids held by more than one order document."""
    return coll.duplicate_keys(read_table(spark, source_dir, "order_docs"), "order_id")


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids held by more than one customer document."""
    return coll.duplicate_keys(read_table(spark, source_dir, "customer_docs"), "customer_id")


def snapshot_bootstrap(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Warehouse rows loaded straight from the order collection snapshot.

    Every document is one insert change, ordered by created_at (nulls first)
    then _id; it is enriched and checked like a topic change, invalid ones
    are quarantined with a reason, and the valid ones are compacted.
    """
    work = new_work_dir(spark, "snapshot")
    docs = read_table(spark, source_dir, "order_docs")
    changes = docs.select(
        F.col("order_id"),
        F.col("customer_id"),
        F.col("status"),
        F.col("amount").cast("string").alias("amount"),
        money_from_double(F.col("amount")).alias("amount_value"),
        F.lit(None).cast("string").alias("order_created_at"),
        F.lit(None).cast("string").alias("order_updated_at"),
        F.col("created_at").alias("created_value"),
        F.col("updated_at").alias("updated_value"),
        F.lit("insert").alias("cdc_operation"),
        clock_column(now).alias("processed_at"),
        F.struct(F.col("created_at").isNotNull(), F.col("created_at"), F.col("_id")).alias("seq"),
        F.col("_id"),
    )
    checked = check_constraints(enrich_orders(changes, read_docs(spark, source_dir, "customer_docs")))
    AppendOnceTable(spark, f"{work}/quarantine", DOCUMENT_REJECTS, "_id").append(
        checked.where(~F.col("valid")).select("_id", "reason")
    )
    valid = checked.where("valid").select(
        "seq",
        "order_id",
        "customer_id",
        "customer_name",
        "customer_tier",
        F.col("amount_value").alias("amount"),
        "status",
        F.col("created_value").alias("order_created_at"),
        F.col("updated_value").alias("order_updated_at"),
        "processed_at",
        "cdc_operation",
    )
    return compact_changes(valid).select(*WAREHOUSE_VISIBLE)


def reconcile_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders missing on one side or differing between warehouse and source."""
    return coll.reconcile(
        read_table(spark, source_dir, "warehouse_orders"), read_table(spark, source_dir, "order_docs")
    )


def customer_dimension_from_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer documents brought up to date from the customers topic.

    The last change per customer ``_id`` (highest seq) is found with an
    aggregation that combines map-side, then joined one-to-one with the
    current documents.
    """
    messages = read_topic(spark, source_dir, [CUSTOMERS_TOPIC]).select("seq", "value")
    decoded = with_decoded(messages)
    payload_id = F.element_at(F.col("data"), F.lit("_id"))
    changes = decoded.where(
        F.col("decodable") & is_kept_operation() & (F.col("data_kind") == "object") & payload_id.isNotNull()
    ).select(
        payload_id.alias("_id"),
        "seq",
        F.struct(
            F.element_at(F.col("data"), F.lit("customer_id")).alias("customer_id"),
            F.element_at(F.col("data"), F.lit("name")).alias("name"),
            F.element_at(F.col("data"), F.lit("tier")).alias("tier"),
            timestamp_text(F.element_at(F.col("data"), F.lit("created_at"))).alias("created_at"),
            timestamp_text(F.element_at(F.col("data"), F.lit("updated_at"))).alias("updated_at"),
        ).alias("doc"),
    )
    latest = changes.groupBy("_id").agg(F.max_by("doc", "seq").alias("doc"))
    current = read_docs(spark, source_dir, "customer_docs")
    joined = current.alias("c").join(latest.alias("l"), F.col("c._id") == F.col("l._id"), "full_outer")
    changed = F.col("l._id").isNotNull()
    return joined.select(
        F.coalesce(F.col("l._id"), F.col("c._id")).alias("_id"),
        *[
            F.when(changed, F.col(f"l.doc.{name}")).otherwise(F.col(f"c.{name}")).alias(name)
            for name in CUSTOMER_DOCS.fieldNames()
            if name != "_id"
        ],
    )


def first_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer document per customer_id, the lowest _id."""
    return first_match(read_docs(spark, source_dir, "customer_docs"))
