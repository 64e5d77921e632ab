"""Order documents whose latest state the topic never carried."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.conversions import capture_text, money, money_from_double, payload_time_text, timestamp_text
from changeyard.operators.capture import DOCUMENT_OPERATIONS
from changeyard.operators.decode import with_decoded
from changeyard.operators.project import member

# Document members that tell whether readers of the topic are up to date.
TEXTS = ("order_id", "customer_id", "status")


def published_states(messages: DataFrame) -> DataFrame:
    """The last published state of each document: ``document_id``, ``operation``, whether it has data, and the members compared."""
    decoded = with_decoded(messages).where("decodable and document_id <> ''").where(F.col("operation").isin(*DOCUMENT_OPERATIONS, "delete"))
    state = F.struct(
        "operation",
        (F.col("data_kind") == "object").alias("has_data"),
        *[member(name).alias(name) for name in TEXTS],
        money(member("amount")).alias("amount"),
        timestamp_text(member("updated_at")).alias("updated_at"),
    )
    return decoded.groupBy("document_id").agg(F.max_by(state, "seq").alias("published"))


def document_json(docs: DataFrame) -> Column:
    """Every column of a document as JSON text: nulls as null, times as text, NaN as NaN."""
    numbers = [f.name for f in docs.schema if f.dataType.typeName() == "double"]
    texts = [
        (payload_time_text(F.col(f.name)) if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name)).alias(f.name)
        for f in docs.schema if f.name not in numbers
    ]
    body = F.to_json(F.struct(*texts), {"ignoreNullFields": "false"})
    members = [F.concat(F.lit(f',"{name}":'), F.coalesce(F.col(name).cast("string"), F.lit("null"))) for name in numbers]
    return F.concat(F.substring(body, F.lit(1), F.length(body) - 1), *members, F.lit("}"))


def missed_changes(docs: DataFrame, messages: DataFrame, now: Column) -> DataFrame:
    """``(document_id, operation, value)``: the messages that bring readers of the topic up to date.

    A document that the topic lacks or last saw deleted is inserted, one that
    is gone is deleted, and one whose published data differs is updated.
    Amounts and times are compared by value, texts exactly, and an absent
    member counts as null. Null and empty ids are ignored.
    """
    current = docs.where("_id <> ''").select(
        F.col("_id").alias("document_id"),
        F.struct(*TEXTS, money_from_double(F.col("amount")).alias("amount"), "updated_at").alias("current"),
        document_json(docs).alias("data"),
    )
    both = current.join(published_states(messages), "document_id", "full_outer")
    deleted = F.col("published").isNull() | (F.col("published.operation") == "delete")
    same = F.col("published.has_data")
    for name in (*TEXTS, "amount", "updated_at"):
        same = same & F.col(f"current.{name}").eqNullSafe(F.col(f"published.{name}"))
    gone = F.col("current").isNull()
    operation = F.when(~gone & deleted, "insert").when(gone & ~deleted, "delete").when(~gone & ~same, "update")
    missed = both.withColumn("operation", operation).where("operation is not null")
    header = F.to_json(F.struct("operation", capture_text(now).alias("timestamp"), "document_id", F.lit("orders").alias("collection")))
    value = F.concat(F.substring(header, F.lit(1), F.length(header) - 1), F.lit(',"data":'), F.coalesce("data", F.lit("null")), F.lit("}"))
    return missed.select("document_id", "operation", F.encode(value, "UTF-8").alias("value"))
