"""Explicit schemas of every table the library reads or writes.

Nothing is inferred from data: sources are read with these types, and the
warehouse table is created and checked against them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
LONG = T.LongType()
MONEY = T.DecimalType(10, 2)

# Current customer documents of the source collection `customers`.
CUSTOMER_DOCS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("customer_id", S),
        T.StructField("name", S),
        T.StructField("tier", S),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]
)

# Current order documents of the source collection `orders`.
ORDER_DOCS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("order_id", S),
        T.StructField("customer_id", S),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", S),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
        T.StructField("notes", S),
    ]
)

# A topic log: one row per message, `seq` is the position in the log.
TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("seq", LONG),
        T.StructField("topic", S),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", TS),
    ]
)

# A topic log kept by a broker with several partitions: `pos` increases with
# arrival inside one partition and says nothing about order across them.
PARTITION_LOG = T.StructType(
    [
        T.StructField("pos", LONG),
        T.StructField("topic", S),
        T.StructField("partition", LONG),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", TS),
    ]
)

# Raw change-stream export of the document database.
CHANGE_EVENTS = T.StructType(
    [
        T.StructField("seq", LONG),
        T.StructField("operationType", S),
        T.StructField("documentKey", T.StructType([T.StructField("_id", S)])),
        T.StructField("ns", T.StructType([T.StructField("db", S), T.StructField("coll", S)])),
        T.StructField("fullDocument", S),
        T.StructField(
            "updateDescription",
            T.StructType(
                [
                    T.StructField("updatedFields", S),
                    T.StructField("removedFields", T.ArrayType(S)),
                ]
            ),
        ),
        T.StructField("wallTime", TS),
    ]
)

TIER_CHANGES = T.StructType(
    [
        T.StructField("change_id", LONG),
        T.StructField("customer_doc_id", S),
        T.StructField("new_tier", S),
        T.StructField("requested_at", TS),
    ]
)

ORDER_INTAKE = T.StructType(
    [
        T.StructField("intake_id", LONG),
        T.StructField("customer_id", S),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", S),
        T.StructField("created_at", TS),
    ]
)

# The ten visible warehouse columns, in table order.
WAREHOUSE_VISIBLE = [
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
]

# Hidden bookkeeping columns: log positions of the first and last change applied.
HIDDEN_SEQ = ["_first_seq", "_last_seq"]

WAREHOUSE_ORDERS = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("customer_id", S),
        T.StructField("customer_name", S),
        T.StructField("customer_tier", S),
        T.StructField("amount", MONEY),
        T.StructField("status", S),
        T.StructField("order_created_at", TS),
        T.StructField("order_updated_at", TS),
        T.StructField("processed_at", TS),
        T.StructField("cdc_operation", S),
        T.StructField("_first_seq", LONG),
        T.StructField("_last_seq", LONG),
    ]
)

# A place in capture order, compared field by field, nulls first: the capture
# time in the message, its arrival at the broker, and its number in the log.
CAPTURE_POSITION = T.StructType([T.StructField("captured", TS), T.StructField("ts", TS), T.StructField("pos", LONG)])


def warehouse_schema(by_capture: bool = False) -> T.StructType:
    """The warehouse table, whose rows remember their first and last change by ``seq`` or by capture order."""
    position = CAPTURE_POSITION if by_capture else LONG
    return T.StructType([T.StructField(f.name, position) if f.name in HIDDEN_SEQ else f for f in WAREHOUSE_ORDERS])


# Columns a new key inserts but a known key never overwrites.
INSERT_ONLY = ["customer_id", "order_created_at"]
# Columns every later change overwrites, nulls included.
MUTABLE = [
    "customer_name",
    "customer_tier",
    "amount",
    "status",
    "order_updated_at",
    "cdc_operation",
    "processed_at",
]

# Character limits of the warehouse's VARCHAR columns.
TEXT_LIMITS = {
    "order_id": 50,
    "customer_id": 50,
    "customer_name": 255,
    "customer_tier": 20,
    "status": 20,
    "cdc_operation": 20,
}

# Rejected and malformed messages set aside by the warehouse job.
QUARANTINE = T.StructType(
    [
        T.StructField("seq", LONG),
        T.StructField("stage", S),
        T.StructField("reason", S),
        T.StructField("value", T.BinaryType()),
    ]
)

# Source documents refused when loading the warehouse from a snapshot.
DOCUMENT_REJECTS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("reason", S),
    ]
)

TABLE_SCHEMAS = {
    "customer_docs": CUSTOMER_DOCS,
    "order_docs": ORDER_DOCS,
    "topic_messages": TOPIC_MESSAGES,
    "partition_log": PARTITION_LOG,
    "change_events": CHANGE_EVENTS,
    "warehouse_orders": WAREHOUSE_ORDERS,
    "tier_changes": TIER_CHANGES,
    "order_intake": ORDER_INTAKE,
}
