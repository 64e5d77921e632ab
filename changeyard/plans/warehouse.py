"""The topic-to-warehouse plan: classify every message, compact, merge.

``classify_messages`` gives each message exactly one outcome and carries the
projected, enriched and converted order values next to it. It is narrow
work plus one join to the customer lookup, so it runs as a single pass over
the log. ``settle`` narrows that to what later steps need, with warehouse
types, so a job can write it once and derive both the warehouse merge and
the quarantine from the written copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.operators.compact import compact_changes
from changeyard.operators.decode import with_decoded
from changeyard.operators.enrich import enrich_orders
from changeyard.operators.project import conform_types, project_orders
from changeyard.operators.validate import check_constraints, outcome, reject_reason, reject_stage

ORDERS_TOPIC = "orders-cdc"
CUSTOMERS_TOPIC = "customers-cdc"

CHANGE_COLUMNS = [
    "seq",
    "order_id",
    "customer_id",
    "customer_name",
    "customer_tier",
    "amount",
    "status",
    "order_created_at",
    "order_updated_at",
    "processed_at",
    "cdc_operation",
    "document_id",
    "payload_id",
    "capture_timestamp",
]


def project_messages(messages: DataFrame, now: Column) -> DataFrame:
    """Every message decoded, with order fields projected and converted."""
    return conform_types(project_orders(with_decoded(messages), now))


def check_messages(projected: DataFrame, customers: DataFrame) -> DataFrame:
    """Projected messages enriched, checked and given their ``outcome``."""
    checked = check_constraints(enrich_orders(projected, customers))
    return checked.withColumn("outcome", outcome())


def classify_messages(messages: DataFrame, customers: DataFrame, now: Column) -> DataFrame:
    """Every message with its decoded, projected, enriched and checked values.

    ``messages`` are rows of one topic (``seq``, ``value`` at least);
    ``customers`` are customer documents as they are now. Adds ``outcome``:
    applied, filtered, empty, malformed or rejected.
    """
    return check_messages(project_messages(messages, now), customers)


def settle(classified: DataFrame) -> DataFrame:
    """One row per message: outcome, reject details, and typed change values.

    ``value`` is kept only for messages set aside (malformed or rejected);
    the change columns carry warehouse types and matter only when applied.
    """
    set_aside = F.col("outcome").isin("malformed", "rejected")
    return classified.select(
        "seq",
        "outcome",
        "decodable",
        "operation",
        F.when(set_aside, reject_stage()).alias("stage"),
        F.when(set_aside, reject_reason()).alias("reason"),
        F.when(set_aside, F.col("value")).alias("value"),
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
        "document_id",
        F.element_at(F.col("data"), F.lit("_id")).alias("payload_id"),
        F.col("timestamp").alias("capture_timestamp"),
    )


def applied_changes(settled: DataFrame) -> DataFrame:
    """Applied changes with warehouse types, one row per message."""
    return settled.where(F.col("outcome") == "applied").select(*CHANGE_COLUMNS)


def rejects(settled: DataFrame) -> DataFrame:
    """Malformed and rejected messages with stage, reason and original bytes."""
    return settled.where(F.col("outcome").isin("malformed", "rejected")).select(
        "seq", "stage", "reason", "value"
    )


def compacted_batch(settled: DataFrame) -> DataFrame:
    """compact_changes over the applied changes of settled messages."""
    return compact_changes(applied_changes(settled))
