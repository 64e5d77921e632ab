"""Upsert of a compacted batch into the stored warehouse rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.schemas import INSERT_ONLY, MUTABLE, WAREHOUSE_ORDERS


def merge_orders(stored: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Merge ``batch`` (compact_changes rows) into ``stored`` warehouse rows.

    One row per key of either side. A key only in the table keeps its row; a
    key only in the batch is inserted whole. For a key on both sides each
    side is decided alone: a batch ``_last_seq`` above the stored one
    replaces the mutable columns and ``_last_seq``; a batch ``_first_seq``
    below the stored one replaces the insert-only columns and ``_first_seq``.
    Ties keep the stored values, so merging a batch again changes nothing and
    batches may arrive in any order. Both sides hold one row per key, so the
    full outer join has no skewed keys.
    """
    s = stored.select(*WAREHOUSE_ORDERS.fieldNames()).alias("s")
    b = batch.select(*WAREHOUSE_ORDERS.fieldNames()).alias("b")
    joined = s.join(b, F.col(f"s.{key}") == F.col(f"b.{key}"), "full_outer")
    in_stored = F.col(f"s.{key}").isNotNull()
    in_batch = F.col(f"b.{key}").isNotNull()
    take_last = ~in_stored | (in_batch & (F.col("b._last_seq") > F.col("s._last_seq")))
    take_first = ~in_stored | (in_batch & (F.col("b._first_seq") < F.col("s._first_seq")))

    def pick(column: str):
        if column == key:
            return F.coalesce(F.col(f"s.{key}"), F.col(f"b.{key}")).alias(key)
        rule = take_first if column in INSERT_ONLY or column == "_first_seq" else take_last
        return F.when(rule, F.col(f"b.{column}")).otherwise(F.col(f"s.{column}")).alias(column)

    return joined.select(*[pick(c) for c in WAREHOUSE_ORDERS.fieldNames()])


def merge_orders_clustered(
    stored: DataFrame, batch: DataFrame, cluster: str, key: str = "order_id"
) -> DataFrame:
    """The rule of :func:`merge_orders`, clustered by ``cluster`` in one shuffle.

    Both inputs carry a ``cluster`` column that is a function of the key
    (the storage bucket). The two sides are stacked, hash-partitioned by
    ``cluster`` once, and reduced per key: the mutable side is the row with
    the higher ``(_last_seq, stored)``, the insert-only side the row with the
    lower ``(_first_seq, batch)``, so ties keep the stored values. Each side
    has at most one row per key, and the output stays partitioned by
    ``cluster``, ready for a write partitioned the same way.
    """
    columns = WAREHOUSE_ORDERS.fieldNames()
    stacked = stored.select(*columns, cluster, F.lit(1).alias("_stored")).unionByName(
        batch.select(*columns, cluster, F.lit(0).alias("_stored"))
    )
    last_side = MUTABLE + ["_last_seq"]
    first_side = INSERT_ONLY + ["_first_seq"]
    merged = (
        stacked.repartition(cluster)
        .groupBy(cluster, key)
        .agg(
            F.max_by(F.struct(*last_side), F.struct("_last_seq", "_stored")).alias("_l"),
            F.min_by(F.struct(*first_side), F.struct("_first_seq", (1 - F.col("_stored")))).alias("_f"),
        )
    )
    return merged.select(
        *[
            F.col(key) if c == key else F.col(f"_l.{c}" if c in last_side else f"_f.{c}").alias(c)
            for c in columns
        ],
        cluster,
    )


def stale_batch_keys(stored: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys on both sides where the stored row has already passed the batch.

    The batch ``_last_seq`` is at or below the stored one, so the merge keeps
    the stored mutable columns; ``first_side_applied`` tells whether the
    insert-only side still changes.
    """
    s = stored.select(key, F.col("_first_seq").alias("s_first"), F.col("_last_seq").alias("stored_last_seq"))
    b = batch.select(key, F.col("_first_seq").alias("b_first"), F.col("_last_seq").alias("batch_last_seq"))
    return (
        s.join(b, key, "inner")
        .where(F.col("batch_last_seq") <= F.col("stored_last_seq"))
        .select(
            key,
            "stored_last_seq",
            "batch_last_seq",
            (F.col("b_first") < F.col("s_first")).alias("first_side_applied"),
        )
    )
