"""Warehouse constraints, message outcomes and the split into good rows and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.conversions import fit_text, fits
from changeyard.operators.decode import is_kept_operation
from changeyard.schemas import TEXT_LIMITS

OUTCOMES = ("applied", "filtered", "empty", "malformed", "rejected")


def check_constraints(enriched: DataFrame) -> DataFrame:
    """Fit texts to their limits and add ``valid`` and ``reason``.

    Expects the columns of project_orders, conform_types and enrich_orders.
    A text longer than its limit is cut when only spaces lie beyond the
    limit (and stays valid); otherwise it makes the change invalid, as do a
    null key, customer, amount or status, an amount that does not convert,
    and a non-null time text that does not convert. ``reason`` names the
    first fault and is null exactly when the change is valid.
    """
    fitted = enriched.withColumns(
        {name: fit_text(F.col(name), limit) for name, limit in TEXT_LIMITS.items()}
    )
    faults: list[tuple[Column, str]] = [
        (F.col("order_id").isNull(), "order_id is null"),
        (F.col("customer_id").isNull(), "customer_id is null"),
        (F.col("amount").isNull(), "amount is null"),
        (F.col("amount_value").isNull(), "amount is not a DECIMAL(10,2) number"),
        (F.col("status").isNull(), "status is null"),
        (
            F.col("order_created_at").isNotNull() & F.col("created_value").isNull(),
            "created_at is not a timestamp",
        ),
        (
            F.col("order_updated_at").isNotNull() & F.col("updated_value").isNull(),
            "updated_at is not a timestamp",
        ),
    ]
    faults += [
        (~fits(F.col(name), limit), f"{name} is longer than {limit} characters")
        for name, limit in TEXT_LIMITS.items()
    ]
    reason = F.lit(None).cast("string")
    for condition, text in reversed(faults):
        reason = F.when(condition, F.lit(text)).otherwise(reason)
    return fitted.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def outcome() -> Column:
    """The one outcome of a classified message, first that holds.

    malformed (undecodable), filtered (not exactly insert or update), empty
    (falsy payload), malformed (payload not an object), rejected (fails a
    constraint), applied.
    """
    return (
        F.when(~F.col("decodable"), F.lit("malformed"))
        .when(~is_kept_operation(), F.lit("filtered"))
        .when(F.col("data_empty"), F.lit("empty"))
        .when(F.col("data_kind") != "object", F.lit("malformed"))
        .when(~F.col("valid"), F.lit("rejected"))
        .otherwise(F.lit("applied"))
    )


def reject_stage() -> Column:
    """Stage at which a malformed or rejected message was set aside."""
    return (
        F.when(F.col("outcome") == "malformed", F.when(~F.col("decodable"), "decode").otherwise("enrich"))
        .when(F.col("outcome") == "rejected", F.lit("write"))
    )


def reject_reason() -> Column:
    return (
        F.when(~F.col("decodable"), F.col("decode_reason"))
        .when(F.col("outcome") == "malformed", F.concat(F.lit("payload is "), F.col("data_kind"), F.lit(", not an object")))
        .when(F.col("outcome") == "rejected", F.col("reason"))
    )


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows (applied) and rejects (malformed or rejected) as two outputs.

    Rejects keep ``seq``, ``stage`` (decode, enrich or write), ``reason`` and
    the original bytes. Filtered and empty messages are in neither output;
    good rows pass on unchanged.
    """
    good = classified.where(F.col("outcome") == "applied")
    set_aside = classified.where(F.col("outcome").isin("malformed", "rejected")).select(
        "seq",
        reject_stage().alias("stage"),
        reject_reason().alias("reason"),
        "value",
    )
    return good, set_aside
