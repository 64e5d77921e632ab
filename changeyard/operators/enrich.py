"""Customer lookup: one customer per business key, joined to order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values used when an order names no known customer.
MISSING_CUSTOMER_NAME = "Unknown"
MISSING_CUSTOMER_TIER = "Bronze"

# Parts that each customer's changes are dealt into for the lookup, so that no
# task gets all changes of a customer who places a large share of the orders.
CUSTOMER_PARTS = 8


def first_match(customers: DataFrame) -> DataFrame:
    """One customer document per non-null customer_id: the lowest ``_id``.

    An aggregation, so duplicate documents never multiply the orders joined
    to them. It combines map-side before the shuffle, so a customer_id held
    by many documents costs one row per task, not one per document.
    """
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min_by(F.struct("_id", "name", "tier"), F.col("_id")).alias("m"))
        .select("customer_id", "m._id", "m.name", "m.tier")
    )


def enrich_orders(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach ``customer_name`` and ``customer_tier`` to each change, row for row.

    Left equi-join on customer_id to :func:`first_match`. A match keeps the
    customer's values, nulls included; a miss (or a null customer_id) gives
    Unknown and Bronze. The join has no time term: customers are taken as
    they are when the job runs. Adaptive execution broadcasts the customer
    side when its measured size is under the broadcast threshold. Otherwise
    the changes of one customer, or of none, are shuffled in
    ``CUSTOMER_PARTS`` parts by their ``seq``, each beside a copy of the
    customer.
    """
    lookup = first_match(customers).select(
        F.col("customer_id").alias("_match_customer_id"),
        F.col("_id").alias("_match_id"),
        F.col("name").alias("_match_name"),
        F.col("tier").alias("_match_tier"),
        F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1))).alias("_match_part"),
    )
    part = F.pmod(F.xxhash64(changes["seq"]), F.lit(CUSTOMER_PARTS)).cast("int")
    joined = changes.join(
        lookup,
        (changes["customer_id"] == lookup["_match_customer_id"]) & (part == lookup["_match_part"]),
        "left",
    )
    matched = F.col("_match_id").isNotNull()
    return joined.withColumns(
        {
            "customer_name": F.when(matched, F.col("_match_name")).otherwise(
                F.lit(MISSING_CUSTOMER_NAME)
            ),
            "customer_tier": F.when(matched, F.col("_match_tier")).otherwise(
                F.lit(MISSING_CUSTOMER_TIER)
            ),
        }
    ).drop("_match_customer_id", "_match_id", "_match_name", "_match_tier", "_match_part")
