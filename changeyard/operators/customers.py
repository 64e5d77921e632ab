"""Customer changes carried by the customers topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.functions.conversions import fit_text, fits
from changeyard.operators.decode import filter_operations, with_decoded
from changeyard.operators.enrich import MISSING_CUSTOMER_NAME, MISSING_CUSTOMER_TIER
from changeyard.operators.project import member, member_or_default
from changeyard.schemas import TEXT_LIMITS


def customer_changes(messages: DataFrame) -> DataFrame:
    """``(seq, customer_id, customer_name, customer_tier)`` of every insert or update of a customer.

    An absent name or tier gives Unknown or Bronze, a null one stays null.
    Changes with a text that the warehouse can't hold are left out, as are
    those without a customer_id.
    """
    changes = filter_operations(with_decoded(messages)).where(F.col("data_kind") == "object").select(
        "seq",
        member("customer_id").alias("customer_id"),
        fit_text(member_or_default("name", MISSING_CUSTOMER_NAME), TEXT_LIMITS["customer_name"]).alias("customer_name"),
        fit_text(member_or_default("tier", MISSING_CUSTOMER_TIER), TEXT_LIMITS["customer_tier"]).alias("customer_tier"),
    )
    whole = [fits(F.col(name), TEXT_LIMITS[name]) for name in ("customer_name", "customer_tier")]
    return changes.where(F.col("customer_id").isNotNull() & whole[0] & whole[1])


def latest_per_customer(changes: DataFrame) -> DataFrame:
    """The change with the highest ``seq`` of each customer."""
    last = F.max_by(F.struct("seq", "customer_name", "customer_tier"), "seq").alias("last")
    return changes.groupBy("customer_id").agg(last).select("customer_id", "last.*")
