"""Decoding topic messages into envelope fields and a payload map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.functions.json_text import decode_message_column

KEPT_OPERATIONS = ("insert", "update")


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded envelope to every message; nothing is dropped.

    Added columns: ``decodable`` (false for null values, bad UTF-8, anything
    but exactly one JSON object, or no ``operation`` member), ``decode_reason``,
    ``operation``, ``timestamp``, ``document_id``, ``collection`` (member texts),
    ``data_kind`` (absent, null, object or other), ``data_empty`` and ``data``
    (a map of member texts, only for object payloads).
    """
    d = decode_message_column(F.col(value_col))
    return messages.withColumn("_d", d).select(
        *messages.columns,
        F.col("_d.decodable").alias("decodable"),
        F.col("_d.reason").alias("decode_reason"),
        F.col("_d.operation").alias("operation"),
        F.col("_d.timestamp").alias("timestamp"),
        F.col("_d.document_id").alias("document_id"),
        F.col("_d.collection").alias("collection"),
        F.col("_d.data_kind").alias("data_kind"),
        F.col("_d.data_empty").alias("data_empty"),
        F.when(
            F.col("_d.data_kind") == "object",
            F.map_from_arrays(F.col("_d.data_keys"), F.col("_d.data_values")),
        ).alias("data"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decodable messages with their envelope fields and payload map."""
    return with_decoded(messages).where("decodable").select(
        "seq", "operation", "timestamp", "document_id", "collection", "data_kind", "data"
    )


def is_kept_operation(operation=None):
    """Operation is exactly insert or update (case, blanks and null matter)."""
    op = F.col("operation") if operation is None else operation
    return F.coalesce(op.isin(*KEPT_OPERATIONS), F.lit(False))


def filter_operations(decoded: DataFrame) -> DataFrame:
    """Keep decodable insert and update messages."""
    return decoded.where(F.col("decodable") & is_kept_operation())


def drop_empty_payloads(kept: DataFrame) -> DataFrame:
    """Drop messages whose payload is absent, null, or falsy ({}, [], "", 0, false)."""
    return kept.where(~F.col("data_empty"))
