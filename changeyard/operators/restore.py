"""Order documents rebuilt from the changes that were captured of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.functions.json_text import normalise_document_column, payload_json_column
from changeyard.operators.capture import DOCUMENT_OPERATIONS, dedupe_change_events
from changeyard.operators.capture_order import capture_position
from changeyard.operators.decode import with_decoded

ORDER_MEMBERS = ("order_id", "customer_id", "amount", "status", "created_at", "updated_at")


def document_states(messages: DataFrame) -> DataFrame:
    """Decoded messages that tell a document's state: deletes, and other changes that carry the document."""
    carries = F.col("operation").isin(*DOCUMENT_OPERATIONS) & (F.col("data_kind") == "object") & ~F.col("data_empty")
    return with_decoded(messages).where("decodable and document_id <> ''").where((F.col("operation") == "delete") | carries)


def surviving_documents(states: DataFrame, *order: str) -> DataFrame:
    """``(document_id, document)``: the JSON text of each document whose last state is no delete.

    ``states`` come from ``document_states``. They count by the columns in
    ``order``, then in the order they were captured in. The document is taken
    whole, with members that no reader knows; nothing comes from older messages.
    """
    place = F.struct(*order, capture_position("seq"))
    last = states.groupBy("document_id").agg(F.max_by(F.struct("operation", "value"), place).alias("last"))
    return last.where("last.operation <> 'delete'").select("document_id", payload_json_column(F.col("last.value")).alias("document"))


def order_events(events: DataFrame) -> DataFrame:
    """Each event that changes an order document once, with ``document_id`` and whether it is a ``lost`` update, one without a document."""
    changes = events.where(F.col("operationType").isin(*DOCUMENT_OPERATIONS, "delete") & (F.col("ns.coll") == "orders"))
    named = changes.withColumn("document_id", F.col("documentKey._id")).where("document_id is not null")
    return dedupe_change_events(named).withColumn("lost", (F.col("operationType") == "update") & F.col("fullDocument").isNull())


def member_changes(events: DataFrame) -> DataFrame:
    """``(member_of, seq, lost, set)``: what each event does to each member of its order document.

    ``member_of`` names document and member. ``set`` holds ``seq`` and the
    member's new text, or is null if the event leaves the member alone, which
    only a lost update can. A document that is missing or can't be read leaves
    all members without text.
    """
    read = events.withColumn("_read", normalise_document_column(F.when(F.col("lost"), F.col("updateDescription.updatedFields")).otherwise(F.col("fullDocument"))))
    known = read.withColumn("_texts", F.when(F.col("_read.parsed"), F.map_from_arrays("_read.keys", "_read.values")))

    def change(name: str):
        removed = F.coalesce(F.array_contains("updateDescription.removedFields", name), F.lit(False)) & F.col("lost")
        touched = ~F.col("lost") | removed | F.coalesce(F.map_contains_key("_texts", F.lit(name)), F.lit(False))
        text = F.when(~removed, F.element_at("_texts", F.lit(name)))
        return F.struct(F.struct("document_id", F.lit(name).alias("member")).alias("member_of"), F.when(touched, F.struct("seq", text.alias("text"))).alias("set"))

    return known.select("seq", "lost", F.explode(F.array(*map(change, ORDER_MEMBERS))).alias("_change")).select("_change.member_of", "seq", "lost", "_change.set")
