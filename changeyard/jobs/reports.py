"""Reports over the topic log, the warehouse and the source collections.

They only read; none changes a table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.conversions import timestamp_text
from changeyard.functions.prefix import max_before, with_previous
from changeyard.jobs.common import DEFAULT_CLOCK, classified_orders, order_messages
from changeyard.operators.compact import compact_changes
from changeyard.operators.decode import is_kept_operation, with_decoded
from changeyard.operators.enrich import first_match
from changeyard.plans.warehouse import applied_changes, settle
from changeyard.schemas import WAREHOUSE_VISIBLE
from changeyard.session import new_work_dir
from changeyard.sources.tables import read_collection, read_table, table_path

Clock = str | datetime

# Payload members the order projection reads; any other member is dropped.
ORDER_FIELDS = ["_id", "order_id", "customer_id", "amount", "status", "created_at", "updated_at"]


def _applied(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    return applied_changes(settle(classified_orders(spark, source_dir, now)))


def _staged(spark: SparkSession, source_dir: str, now: Clock, name: str) -> DataFrame:
    """Settled orders messages written once, for reports that read them twice.

    Decoding is the costly step; a report that derives two inputs from the
    log reads this written copy instead of decoding twice.
    """
    folder = new_work_dir(spark, name)
    settle(classified_orders(spark, source_dir, now)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def hot_documents(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The documents with the most orders messages and their share of all.

    Counting combines map-side, so a runaway document costs one row per
    task; the top ten are taken per partition and merged, never sorted as a
    whole.
    """
    decoded = with_decoded(order_messages(spark, source_dir))
    counts = (
        decoded.where(F.col("decodable") & F.col("document_id").isNotNull() & (F.col("document_id") != ""))
        .groupBy("document_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    folder = new_work_dir(spark, "hot-documents")
    counts.write.mode("errorifexists").parquet(folder)
    counts = spark.read.parquet(folder)
    total = counts.agg(F.sum("messages").alias("t")).first()["t"] or 0
    return (
        counts.orderBy(F.col("messages").desc(), F.col("document_id").asc())
        .limit(top)
        .withColumn("share", F.col("messages") / F.lit(max(total, 1)).cast("double"))
    )


def change_volume_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per hour, topic and decoded operation, over all topics."""
    messages = read_table(spark, source_dir, "topic_messages").select("topic", "ts", "value")
    decoded = with_decoded(messages)
    return decoded.groupBy(
        F.concat(F.substring(F.col("ts").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz").alias("hour"),
        "topic",
        F.when(F.col("decodable"), F.col("operation")).alias("operation"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def capture_lag_quantiles(
    spark: SparkSession,
    source_dir: str,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    now: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Approximate quantiles of capture lag over applied changes, in seconds.

    A mergeable percentile sketch (relative rank error 1/10000), so memory
    per task is bounded whatever the log size.
    """
    applied = _applied(spark, source_dir, now)
    changed = F.coalesce(F.col("order_updated_at"), F.col("order_created_at"))
    captured = timestamp_text(F.col("capture_timestamp"))
    lags = applied.select(
        (F.timestamp_diff("MICROSECOND", changed, captured).cast("double") / F.lit(1e6)).alias("lag")
    ).where(F.col("lag").isNotNull())
    sketch = lags.agg(F.percentile_approx("lag", list(quantiles), 10000).alias("q"))
    return sketch.select(
        F.posexplode(F.col("q")).alias("i", "lag_seconds")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        "lag_seconds",
    )


def late_changes(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Applied changes older than a change of the same order applied before them."""
    applied = applied_changes(_staged(spark, source_dir, now, "late-changes")).where(
        F.col("order_updated_at").isNotNull()
    )
    with_before = max_before(
        applied.select("seq", "order_id", "order_updated_at"),
        key="order_id",
        order="seq",
        value="order_updated_at",
        out="latest_before",
    )
    return with_before.where(F.col("order_updated_at") < F.col("latest_before")).select(
        "seq", "order_id", "order_updated_at", "latest_before"
    )


def unknown_payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload members outside the order schema, with the messages carrying each."""
    decoded = with_decoded(order_messages(spark, source_dir))
    fields = decoded.where(F.col("decodable") & (F.col("data_kind") == "object")).select(
        F.explode(F.map_keys("data")).alias("field")
    )
    return (
        fields.where(~F.col("field").isin(*ORDER_FIELDS))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def payload_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each order field is absent, null or present in kept payloads."""
    decoded = with_decoded(order_messages(spark, source_dir))
    kept = decoded.where(F.col("decodable") & is_kept_operation() & (F.col("data_kind") == "object"))
    aggs = []
    for name in ORDER_FIELDS:
        has = F.map_contains_key("data", F.lit(name))
        value = F.element_at("data", F.lit(name))
        aggs += [
            F.sum((~has).cast("long")).alias(f"{name}|absent"),
            F.sum((has & value.isNull()).cast("long")).alias(f"{name}|nulls"),
            F.sum((has & value.isNotNull()).cast("long")).alias(f"{name}|present"),
        ]
    wide = kept.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.coalesce(F.col(f"`{name}|absent`"), F.lit(0)).alias("absent"),
                F.coalesce(F.col(f"`{name}|nulls`"), F.lit(0)).alias("nulls"),
                F.coalesce(F.col(f"`{name}|present`"), F.lit(0)).alias("present"),
            )
            for name in ORDER_FIELDS
        ]
    )
    return wide.select(F.inline(rows))


def dedupe_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages whose bytes repeat an earlier message of the same topic.

    A SHA-256 digest stands for the bytes, so shuffles carry a digest per
    message and never the message, and the grouping combines map-side even
    when one value repeats millions of times.
    """
    messages = (
        read_table(spark, source_dir, "topic_messages")
        .where(F.col("value").isNotNull() & (F.length("value") > 0))
        .select("seq", "topic", F.sha2(F.col("value"), 256).alias("digest"))
    )
    repeated = (
        messages.groupBy("topic", "digest")
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") > 1)
        .drop("holders")
    )
    again = messages.join(repeated, ["topic", "digest"]).where(F.col("seq") > F.col("first_seq"))
    return again.select("seq", "topic", "first_seq")


def shared_order_ids(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Order ids whose applied changes come from more than one document."""
    return (
        _applied(spark, source_dir, now)
        .groupBy("order_id")
        .agg(
            F.count_distinct("payload_id").alias("documents"),
            F.count(F.lit(1)).alias("changes"),
        )
        .where(F.col("documents") > 1)
    )


def deleted_orders_in_warehouse(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Documents whose last message is a delete but whose order stays stored."""
    settled = _staged(spark, source_dir, now, "deleted-orders")
    last = (
        settled.where(F.col("decodable") & F.col("document_id").isNotNull())
        .groupBy("document_id")
        .agg(F.max_by(F.struct("operation", "seq"), "seq").alias("_last"))
        .where(F.col("_last.operation") == "delete")
        .select("document_id", F.col("_last.seq").alias("delete_seq"))
    )
    applied = (
        applied_changes(settled)
        .where(F.col("document_id").isNotNull())
        .groupBy("document_id")
        .agg(F.max_by("order_id", "seq").alias("order_id"))
    )
    return last.join(applied, "document_id", "inner").select("document_id", "order_id", "delete_seq")


def customer_switch_orders(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Orders whose last change names another customer than the one kept."""
    applied = applied_changes(_staged(spark, source_dir, now, "customer-switch"))
    last_named = applied.groupBy("order_id").agg(
        F.max_by("customer_id", "seq").alias("last_customer_id")
    )
    compacted = compact_changes(applied)
    return (
        compacted.join(last_named, "order_id")
        .where(~F.col("last_customer_id").eqNullSafe(F.col("customer_id")))
        .select("order_id", "customer_id", "last_customer_id", "customer_name", "customer_tier")
    )


def stale_tier_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse rows whose stored tier differs from the customer's current tier."""
    stored = read_table(spark, source_dir, "warehouse_orders")
    current = first_match(read_collection(spark, source_dir, "customer_docs")).select(
        "customer_id", F.col("tier").alias("current_tier")
    )
    return (
        stored.join(current, "customer_id", "inner")
        .where(~F.col("customer_tier").eqNullSafe(F.col("current_tier")))
        .select("order_id", "customer_id", "customer_tier", "current_tier")
    )


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, exact total amount and latest processing time per customer."""
    return (
        read_table(spark, source_dir, "warehouse_orders")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
            F.max("processed_at").alias("last_processed_at"),
        )
    )


def recently_processed_orders(
    spark: SparkSession, source_dir: str, since: str = "2024-08-01 00:00:00"
) -> DataFrame:
    """Warehouse rows processed at or after ``since`` (pushed down to the scan)."""
    return (
        read_table(spark, source_dir, "warehouse_orders")
        .where(F.col("processed_at") >= F.lit(since).cast("timestamp_ntz"))
        .select(*WAREHOUSE_VISIBLE)
    )


def quarantine_summary(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Set-aside orders messages per stage and reason, with the seq range each spans.

    Watches junk rates: a producer that starts writing bad payloads shows up
    as a new reason or a growing count with a recent last_seq.
    """
    settled = settle(classified_orders(spark, source_dir, now))
    return (
        settled.where(F.col("outcome").isin("malformed", "rejected"))
        .groupBy("stage", "reason")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def warehouse_freshness(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Orders whose stored row lags the newest applied change in the log.

    One row per order_id with applied changes whose stored row is missing
    (``stored_last_seq`` null) or older than its newest applied change;
    ``pending_changes`` counts the applied changes past the stored position.
    The stored side has one row per order, so the join keeps one row per
    change before the count combines map-side.
    """
    applied = applied_changes(_staged(spark, source_dir, now, "freshness")).select("seq", "order_id")
    stored = read_table(spark, source_dir, "warehouse_orders").select(
        "order_id", F.col("_last_seq").alias("stored_last_seq")
    )
    joined = applied.join(stored, "order_id", "left")
    pending = F.col("stored_last_seq").isNull() | (F.col("seq") > F.col("stored_last_seq"))
    return (
        joined.groupBy("order_id")
        .agg(
            F.first("stored_last_seq").alias("stored_last_seq"),
            F.max("seq").alias("log_last_seq"),
            F.sum(pending.cast("long")).alias("pending_changes"),
        )
        .where(F.col("pending_changes") > 0)
    )


def order_status_durations(
    spark: SparkSession,
    source_dir: str,
    now: Clock = DEFAULT_CLOCK,
    quantiles: tuple[float, ...] = (0.5, 0.9),
) -> DataFrame:
    """How long orders stay in each status, from consecutive applied changes.

    An order's applied changes with a change time (converted updated_at,
    else created_at) are ordered by that time, then seq. A stay begins with
    the first of consecutive changes of equal status and ends with the next
    change to another one; the last stay is still open and not counted. One row per status: spans,
    mean seconds, and approximate quantiles of seconds (sketch with relative
    rank error 1/10000). The previous change is found within time-range
    chunks of each order, so a hot order never lands in one task.
    """
    applied = applied_changes(_staged(spark, source_dir, now, "status-durations"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    changes = applied.select(
        "seq",
        "order_id",
        "status",
        F.coalesce("order_updated_at", "order_created_at").alias("changed_at"),
    ).where(F.col("changed_at").isNotNull())
    changes = changes.withColumn("_micros", F.timestamp_diff("MICROSECOND", epoch, F.col("changed_at")))
    before = with_previous(changes, "order_id", "_micros", "seq", ["status"], "before")
    entered = F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))
    folder = new_work_dir(spark, "status-entries")
    before.where(entered).drop("before").write.mode("errorifexists").parquet(folder)
    paired = with_previous(
        spark.read.parquet(folder), "order_id", "_micros", "seq", ["status", "changed_at"], "previous"
    ).where(F.col("previous").isNotNull())
    spans = paired.select(
        F.col("previous.status").alias("status"),
        (
            F.timestamp_diff("MICROSECOND", F.col("previous.changed_at"), F.col("changed_at")).cast("double")
            / F.lit(1e6)
        ).alias("seconds"),
    )
    sketch = F.percentile_approx("seconds", list(quantiles), 10000)
    summary = spans.groupBy("status").agg(
        F.count(F.lit(1)).alias("spans"),
        F.avg("seconds").alias("mean_seconds"),
        sketch.alias("_q"),
    )
    return summary.select(
        "status",
        "spans",
        "mean_seconds",
        *[F.col("_q")[i].alias(f"p{round(q * 100)}_seconds") for i, q in enumerate(quantiles)],
    )


def topic_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of messages per topic published without a key.

    A broker keeps order only within a partition, and only messages with equal
    keys are sure to share one. An empty key is a key.
    """
    log = spark.read.parquet(table_path(source_dir, "partition_log"))
    unkeyed = F.count_if(F.col("key").isNull())
    return log.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), unkeyed.alias("unkeyed"), (unkeyed / F.count(F.lit(1))).alias("unkeyed_share")
    )
