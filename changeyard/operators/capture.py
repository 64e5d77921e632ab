"""Change-stream capture: raw change events to topic messages.

A change event becomes an envelope of operation, capture time, document id
and collection, plus the document as ``data`` for inserts, updates and
replaces, ``null`` for deletes, and no ``data`` member for other operations.
The envelope is encoded as UTF-8 JSON and routed to a topic by collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.conversions import capture_text
from changeyard.functions.json_text import normalise_document_column

# Topic of each watched collection.
TOPIC_BY_COLLECTION = {"orders": "orders-cdc", "customers": "customers-cdc"}
DOCUMENT_OPERATIONS = ("insert", "update", "replace")


def dedupe_change_events(events: DataFrame) -> DataFrame:
    """Keep each event once; rows with equal ``seq`` are copies of one event."""
    return events.dropDuplicates(["seq"])


def envelope_header(events: DataFrame, now: Column) -> DataFrame:
    """Operation, capture time text, document id and collection ('' if missing)."""
    return events.select(
        "seq",
        F.col("operationType").alias("operation"),
        capture_text(now).alias("timestamp"),
        F.coalesce(F.col("documentKey._id"), F.lit("")).alias("document_id"),
        F.coalesce(F.col("ns.coll"), F.lit("")).alias("collection"),
    )


def _payload_columns(events: DataFrame) -> DataFrame:
    """Add ``data_kind``, ``data`` (member texts) and ``data_json`` per event."""
    op = F.col("operationType")
    doc = normalise_document_column(F.col("fullDocument"))
    with_doc = events.withColumn("_doc", doc)
    has_doc = F.col("fullDocument").isNotNull() & F.col("_doc.parsed")
    kind = (
        F.when(op.isin(*DOCUMENT_OPERATIONS) & has_doc, F.lit("object"))
        .when(op.isin("insert", "replace") & F.col("fullDocument").isNull(), F.lit("object"))
        .when(op.isin(*DOCUMENT_OPERATIONS) | (op == "delete"), F.lit("null"))
        .otherwise(F.lit("absent"))
    )
    empty_map = F.create_map().cast("map<string,string>")
    return with_doc.withColumn("data_kind", kind).withColumns(
        {
            "data": F.when(
                F.col("data_kind") == "object",
                F.when(has_doc, F.map_from_arrays("_doc.keys", "_doc.values")).otherwise(empty_map),
            ),
            "data_json": F.when(
                F.col("data_kind") == "object",
                F.when(has_doc, F.col("_doc.json")).otherwise(F.lit("{}")),
            ).when(F.col("data_kind") == "null", F.lit("null")),
        }
    ).drop("_doc")


def envelope_payload(events: DataFrame) -> DataFrame:
    """Payload kind and member texts, ids and dates converted to text."""
    return _payload_columns(events).select("seq", "data_kind", "data")


def route_changes(events: DataFrame) -> DataFrame:
    """Topic of each event by exact collection name; null when not watched."""
    return events.select("seq", topic_of(F.col("ns.coll")).alias("topic"))


def topic_of(collection: Column) -> Column:
    topic = F.lit(None).cast("string")
    for coll, name in reversed(list(TOPIC_BY_COLLECTION.items())):
        topic = F.when(collection == coll, F.lit(name)).otherwise(topic)
    return topic


def encode_messages(events: DataFrame, now: Column) -> DataFrame:
    """UTF-8 JSON bytes of each event's envelope."""
    payload = _payload_columns(events)
    header = F.to_json(
        F.struct(
            F.col("operationType").alias("operation"),
            capture_text(now).alias("timestamp"),
            F.coalesce(F.col("documentKey._id"), F.lit("")).alias("document_id"),
            F.coalesce(F.col("ns.coll"), F.lit("")).alias("collection"),
        ),
        {"ignoreNullFields": "false"},
    )
    body = F.when(
        F.col("data_json").isNull(),
        header,
    ).otherwise(
        F.concat(
            F.expr("substring(_header, 1, length(_header) - 1)"),
            F.lit(',"data":'),
            F.col("data_json"),
            F.lit("}"),
        )
    )
    return (
        payload.withColumn("_header", header)
        .withColumn("value", F.encode(body, "UTF-8"))
        .select("seq", "value", "ns", "documentKey")
    )


def capture_messages(events: DataFrame, now: Column, live: bool = False) -> DataFrame:
    """Topic messages of distinct events of watched collections.

    Exported events are told apart by ``seq`` and published without a key. A
    ``live`` change stream has no ``seq`` and delivers an event again only
    after a restart, so none is dropped; its messages carry the document id as
    key, so that one partition keeps all changes of a document in order.
    """
    watched = events.where(topic_of(F.col("ns.coll")).isNotNull())
    encoded = encode_messages(watched if live else dedupe_change_events(watched), now)
    key = F.col("documentKey._id") if live else F.lit(None)
    return encoded.select(
        "seq", topic_of(F.col("ns.coll")).alias("topic"), key.cast("binary").alias("key"), "value", now.alias("ts")
    )


def lookup_post_images(events: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Current order document for each order update event, or not found.

    The post-image is the document as it is now, which may be newer than the
    event; a document deleted since gives ``found`` false. order_docs has
    one row per ``_id``, so the left join keeps one row per event.
    """
    updates = dedupe_change_events(events).where(
        (F.col("operationType") == "update") & (F.col("ns.coll") == "orders")
    )
    docs = order_docs.select(
        F.col("_id").alias("_doc_id"),
        "order_id",
        "customer_id",
        "amount",
        "status",
        "created_at",
        "updated_at",
    )
    joined = updates.select("seq", F.col("documentKey._id").alias("_key")).join(
        docs, F.col("_key") == F.col("_doc_id"), "left"
    )
    return joined.select(
        "seq",
        F.col("_doc_id").isNotNull().alias("found"),
        "order_id",
        "customer_id",
        "amount",
        "status",
        "created_at",
        "updated_at",
    )


def documents_as_extended_json(docs: DataFrame) -> Column:
    """A document row as Extended JSON text: ``_id`` as ``$oid``, times as ``$date``.

    Null fields are left out, as a document store omits them.
    """
    fields = []
    for field in docs.schema.fields:
        col = F.col(field.name)
        if field.name == "_id":
            col = F.struct(col.alias("$oid"))
        elif field.dataType.typeName() == "timestamp_ntz":
            col = F.when(
                col.isNotNull(),
                F.struct(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("$date")),
            )
        fields.append(col.alias(field.name))
    return F.to_json(F.struct(*fields))


def with_post_images(events: DataFrame, documents: DataFrame, collection: str = "orders") -> DataFrame:
    """Give update events of ``collection`` the current document as fullDocument.

    For a feed captured without post-images: each update takes the document
    as it is now in the collection snapshot (possibly newer than the event),
    or null when the document has since been deleted. Other events are left
    as they are. The snapshot has one row per ``_id``, so the left join keeps
    one row per event.
    """
    snapshot = documents.select(
        F.col("_id").alias("_post_id"), documents_as_extended_json(documents).alias("_post_doc")
    )
    is_update = (F.col("operationType") == "update") & (F.col("ns.coll") == collection)
    joined = events.join(snapshot, F.col("documentKey._id") == F.col("_post_id"), "left")
    return joined.withColumn(
        "fullDocument", F.when(is_update, F.col("_post_doc")).otherwise(F.col("fullDocument"))
    ).drop("_post_id", "_post_doc")
