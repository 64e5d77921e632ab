"""Table-wide updates of the source collections and checks on them.

The source application changes one document per call; here every update
is a DataFrame transformation over the whole collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.conversions import money_from_double
from changeyard.functions.order_ids import order_number

# Order status flow: each open status and the one that follows it.
NEXT_STATUS = {"pending": "processing", "processing": "shipped", "shipped": "delivered"}
# Order number used when the collection has no order id that parses.
FIRST_ORDER_NUMBER = 100000
ORDER_ID_PREFIX = "ORDER-"


def next_order_number(orders: DataFrame) -> DataFrame:
    """One row: the highest numeric order id suffix plus one, or 100000.

    Compared as numbers, so ORDER-150 beats ORDER-99. A plain aggregate:
    each task keeps one running maximum.
    """
    return orders.agg(
        F.coalesce(F.max(order_number(F.col("order_id"))) + 1, F.lit(FIRST_ORDER_NUMBER))
        .cast("long")
        .alias("next_number")
    )


def advance_status(orders: DataFrame, now: Column, rounds: int = 1) -> DataFrame:
    """Move every open order ``rounds`` steps along the status flow.

    Only exact open statuses move; delivered, null and unknown texts stay,
    updated_at included. A row that moved gets ``updated_at = now``.
    """
    flow = F.create_map(*[F.lit(x) for pair in NEXT_STATUS.items() for x in pair])
    moved = F.lit(False)
    status = F.col("status")
    for _ in range(rounds):
        is_open = F.coalesce(status.isin(*NEXT_STATUS), F.lit(False))
        moved = moved | is_open
        status = F.when(is_open, flow[status]).otherwise(status)
    return orders.withColumns(
        {
            "status": status,
            "updated_at": F.when(moved, now).otherwise(F.col("updated_at")),
        }
    )


def update_tiers(customers: DataFrame, requests: DataFrame, now: Column) -> DataFrame:
    """Apply tier change requests to customer documents by ``_id``.

    Requests apply in order of requested_at then change_id; a customer's
    tier becomes that of its last request, and updated_at becomes ``now``
    when any request names a tier other than the one held before the
    requests. Requests for unknown ``_id`` are ignored. The requests are
    aggregated per customer first (combining map-side, so a customer with
    very many requests costs one row per task), then joined one-to-one.
    """
    before = customers.select(F.col("_id").alias("customer_doc_id"), F.col("tier").alias("_old"))
    per_customer = (
        requests.join(before, "customer_doc_id", "inner")
        .groupBy("customer_doc_id")
        .agg(
            F.max_by("new_tier", F.struct("requested_at", "change_id")).alias("_last_tier"),
            F.max((~F.col("new_tier").eqNullSafe(F.col("_old"))).cast("int")).alias("_changed"),
        )
    )
    joined = customers.join(
        per_customer, customers["_id"] == per_customer["customer_doc_id"], "left"
    )
    has_requests = F.col("customer_doc_id").isNotNull()
    changed = F.coalesce(F.col("_changed") == 1, F.lit(False))
    return joined.select(
        "_id",
        "customer_id",
        "name",
        F.when(has_requests, F.col("_last_tier")).otherwise(F.col("tier")).alias("tier"),
        "created_at",
        F.when(changed, now).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def duplicate_keys(docs: DataFrame, key: str) -> DataFrame:
    """Non-null keys held by two or more documents, with lowest and highest ``_id``."""
    return (
        docs.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("_id").alias("first_id"),
            F.max("_id").alias("last_id"),
        )
        .where(F.col("documents") >= 2)
    )


def reconcile(warehouse: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders missing on one side, held twice at the source, or differing.

    Issues: missing_in_warehouse, missing_in_source, duplicate_in_source,
    status_differs, amount_differs (the document's amount rounded to cents
    against the warehouse amount; null or NaN always differs).
    """
    docs = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_docs"),
            F.first("status").alias("_doc_status"),
            F.first("amount").alias("_doc_amount"),
        )
    )
    wh = warehouse.select(
        F.col("order_id").alias("_wh_id"), F.col("status").alias("_wh_status"), F.col("amount").alias("_wh_amount")
    )
    joined = docs.join(wh, docs["order_id"] == wh["_wh_id"], "full_outer")
    in_docs = F.col("order_id").isNotNull()
    in_wh = F.col("_wh_id").isNotNull()
    single = in_docs & in_wh & (F.col("_docs") == 1)
    doc_cents = money_from_double(F.col("_doc_amount"))
    issues = F.array(
        F.when(in_docs & ~in_wh, F.lit("missing_in_warehouse")),
        F.when(in_wh & ~in_docs, F.lit("missing_in_source")),
        F.when(in_docs & in_wh & (F.col("_docs") >= 2), F.lit("duplicate_in_source")),
        F.when(single & ~F.col("_doc_status").eqNullSafe(F.col("_wh_status")), F.lit("status_differs")),
        F.when(
            single & (doc_cents.isNull() | ~doc_cents.eqNullSafe(F.col("_wh_amount"))),
            F.lit("amount_differs"),
        ),
    )
    return (
        joined.select(
            F.coalesce(F.col("order_id"), F.col("_wh_id")).alias("order_id"),
            F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
        )
    )
