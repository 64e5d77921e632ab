"""Compaction of many changes per order into the row consecutive upserts leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.schemas import INSERT_ONLY, MUTABLE


def compact_changes(applied: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per key from its valid changes.

    Insert-only columns come from the change with the lowest ``seq``, the
    others from the change with the highest ``seq``, nulls included and never
    filled from other changes. ``_first_seq``/``_last_seq`` record both
    positions and ``changes`` counts the changes. The aggregation combines
    map-side, so a hot key (one order rewritten millions of times) shrinks to
    one row per task before the shuffle.

    ``applied`` carries converted columns: ``amount`` DECIMAL(10,2) and
    ``order_created_at``/``order_updated_at``/``processed_at`` TIMESTAMP_NTZ.
    """
    return (
        applied.groupBy(key)
        .agg(
            F.min("seq").alias("_first_seq"),
            F.max("seq").alias("_last_seq"),
            F.count(F.lit(1)).alias("changes"),
            F.min_by(F.struct(*INSERT_ONLY), F.col("seq")).alias("_first"),
            F.max_by(F.struct(*MUTABLE), F.col("seq")).alias("_last"),
        )
        .select(
            key,
            "_first_seq",
            "_last_seq",
            "changes",
            "_first.customer_id",
            "_last.customer_name",
            "_last.customer_tier",
            "_last.amount",
            "_last.status",
            "_first.order_created_at",
            "_last.order_updated_at",
            "_last.processed_at",
            "_last.cdc_operation",
        )
    )
