"""Projection of order payloads and conversion to warehouse types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.conversions import money, timestamp_text

# Defaults for payload members that are absent (a JSON null stays null).
ABSENT_DEFAULTS = {"amount": "0.0", "status": "unknown"}


def member(name: str) -> Column:
    """Text of a payload member, null when null or absent."""
    return F.element_at(F.col("data"), F.lit(name))


def member_or_default(name: str, default: str) -> Column:
    return F.when(F.map_contains_key(F.col("data"), F.lit(name)), member(name)).otherwise(
        F.lit(default)
    )


def project_orders(payloads: DataFrame, now: Column) -> DataFrame:
    """Pick and rename order fields from object payloads; nothing is converted.

    Adds ``order_id``, ``customer_id``, ``amount`` (text), ``status``,
    ``order_created_at`` and ``order_updated_at`` (texts), ``cdc_operation``
    and ``processed_at``. Absent amount and status take their defaults.
    """
    return payloads.withColumns(
        {
            "order_id": member("order_id"),
            "customer_id": member("customer_id"),
            "amount": member_or_default("amount", ABSENT_DEFAULTS["amount"]),
            "status": member_or_default("status", ABSENT_DEFAULTS["status"]),
            "order_created_at": member("created_at"),
            "order_updated_at": member("updated_at"),
            "cdc_operation": F.col("operation"),
            "processed_at": now,
        }
    )


def conform_types(projected: DataFrame) -> DataFrame:
    """Add the converted amount and times next to their texts.

    ``amount_value`` is DECIMAL(10,2) rounded half away from zero;
    ``created_value`` and ``updated_value`` are TIMESTAMP_NTZ. Each is null
    when its text is null or does not convert.
    """
    return projected.withColumns(
        {
            "amount_value": money(F.col("amount")),
            "created_value": timestamp_text(F.col("order_created_at")),
            "updated_value": timestamp_text(F.col("order_updated_at")),
        }
    )
