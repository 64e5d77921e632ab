"""Jobs over the whole history of orders, not only their latest state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.functions.prefix import max_before, with_previous
from changeyard.functions.ranking import global_rank, number_within
from changeyard.jobs.common import DEFAULT_CLOCK, classified_orders
from changeyard.jobs.warehouse import stage_settled
from changeyard.operators.collections import ORDER_ID_PREFIX, next_order_number
from changeyard.operators.compact import compact_changes
from changeyard.operators.customers import customer_changes
from changeyard.operators.enrich import MISSING_CUSTOMER_TIER, first_match
from changeyard.plans.warehouse import CUSTOMERS_TOPIC, ORDERS_TOPIC, applied_changes
from changeyard.schemas import WAREHOUSE_VISIBLE
from changeyard.session import new_work_dir
from changeyard.sources.tables import read_collection, read_table, read_topic

Clock = str | datetime


def _applied(spark: SparkSession, source_dir: str, work: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The applied changes, decoded and written once."""
    return applied_changes(stage_settled(spark, classified_orders(spark, source_dir, now), f"{work}/settled"))


def _with_arrival(spark: SparkSession, source_dir: str, changes: DataFrame) -> DataFrame:
    """Changes with ``ts``, when the broker received them."""
    return changes.join(read_topic(spark, source_dir, [ORDERS_TOPIC]).select("seq", "ts"), "seq")


def tier_when_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tier each order's customer had when the order first reached the topic.

    It comes from the customer's last change before that, ``change_seq``, or
    without one from the customer as stored today. Orders and customer changes
    are read along the log together, in pieces, so that a customer with very
    many orders spreads over tasks.
    """
    work = new_work_dir(spark, "tier-when-ordered")
    orders = compact_changes(_applied(spark, source_dir, work)).select("order_id", "customer_id", F.col("_first_seq").alias("seq"))
    changes = customer_changes(read_topic(spark, source_dir, [CUSTOMERS_TOPIC]).select("seq", "value"))
    changes = changes.select("customer_id", "seq", F.struct("seq", "customer_tier").alias("change"))
    orders.unionByName(changes, allowMissingColumns=True).write.parquet(f"{work}/along-the-log")
    along = spark.read.parquet(f"{work}/along-the-log")
    placed = max_before(along, "customer_id", "seq", "change", "last").where("order_id is not null")
    today = first_match(read_collection(spark, source_dir, "customer_docs")).select("customer_id", "tier", F.lit(True).alias("known"))
    tier_today = F.when(F.col("known"), F.col("tier")).otherwise(F.lit(MISSING_CUSTOMER_TIER))
    return placed.join(today, "customer_id", "left").select(
        "order_id", "customer_id",
        F.when(F.col("last").isNotNull(), F.col("last.customer_tier")).otherwise(tier_today).alias("tier_then"),
        F.col("last.seq").alias("change_seq"),
    )


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order's amount and status, with the time it was valid.

    A change that repeats both continues the version. The history is written
    as a table of its own.
    """
    work = new_work_dir(spark, "order-history")
    changes = _with_arrival(spark, source_dir, _applied(spark, source_dir, work)).select("order_id", "seq", "ts", "amount", "status")
    before = with_previous(changes, "order_id", "seq", "seq", ["amount", "status"], "before")
    same = F.col("before.amount").eqNullSafe(F.col("amount")) & F.col("before.status").eqNullSafe(F.col("status"))
    starts = before.where(F.col("before").isNull() | ~same).drop("before")
    numbered = number_within(starts, ["order_id"], ["seq"], "version", f"{work}/starts").withColumn("back", -F.col("seq"))
    ended = with_previous(numbered, "order_id", "back", "back", ["ts"], "next")
    ended.select(
        "order_id", F.col("version").cast("long").alias("version"), F.col("seq").alias("from_seq"),
        F.col("ts").alias("valid_from"), F.col("next.ts").alias("valid_to"), "amount", "status",
    ).write.parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders stood in each status at the end of every day with changes, and their amounts.

    Each order's states become steps: one order more in the new status on the
    day it starts, one fewer in the old. Steps are summed per day and status,
    then along the days.
    """
    changes = _with_arrival(spark, source_dir, _applied(spark, source_dir, new_work_dir(spark, "backlog")))
    state = F.struct("seq", "status", "amount")
    days = changes.groupBy("order_id", F.to_date("ts").alias("day")).agg(F.max(state).alias("state"))
    # One row per order and day; a late day doesn't undo a change with a higher position.
    earlier = Window.partitionBy("order_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    moves = days.withColumn("before", F.max("state").over(earlier))
    moves = moves.where("before is null or state.seq > before.seq")
    step = lambda side, sign: F.struct(F.col(f"{side}.status").alias("status"), F.lit(sign).cast("long").alias("orders"), (sign * F.col(f"{side}.amount")).cast("decimal(20,2)").alias("amount"))
    steps = moves.select("day", F.explode(F.array(step("state", 1), step("before", -1))).alias("step")).select("day", "step.*")
    steps = steps.where("status is not null").groupBy("status", "day").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    along = Window.partitionBy("status").orderBy("day")
    held = steps.select(
        "status", "day", F.sum("orders").over(along).alias("orders"), F.sum("amount").over(along).cast("decimal(20,2)").alias("amount"),
        F.lead("day").over(along).alias("next"),
    ).where("orders > 0")
    reported = days.select("day").distinct()
    last = reported.agg(F.max("day").alias("last"))
    until = F.coalesce(F.date_sub("next", 1), F.lit(last.first()["last"]).cast("date"))
    every_day = held.withColumn("day", F.explode(F.sequence("day", until)))
    return every_day.join(reported, "day", "left_semi").select("day", "status", "orders", "amount")


def trim_topic_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders log cut down to what a replay into the warehouse needs: the first and last applied change of each order."""
    work = new_work_dir(spark, "trimmed-topic")
    ends = _applied(spark, source_dir, work).groupBy("order_id").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    kept = ends.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("seq"))
    log = read_topic(spark, source_dir, [ORDERS_TOPIC])
    log.join(kept, "seq", "left_semi").select(*log.columns).write.parquet(f"{work}/topic")
    return spark.read.schema(log.schema).parquet(f"{work}/topic")


def separate_shared_orders(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The warehouse with a row for every order where several were issued the same id.

    Orders are told apart by their document. The one that came first keeps the
    id, the others get new ones after the highest in use.
    """
    work = new_work_dir(spark, "separate-orders")
    applied = _applied(spark, source_dir, work, now)
    used = applied.select("order_id")
    for table in ("order_docs", "warehouse_orders"):
        used = used.union(read_table(spark, source_dir, table).select("order_id"))
    start = next_order_number(used).first()["next_number"]

    own = compact_changes(applied.withColumn("order", F.struct("order_id", F.col("payload_id").alias("document_id"))), "order")
    own = own.withColumns({"old_order_id": F.col("order.order_id"), "document_id": F.col("order.document_id")})
    own.drop("order").write.parquet(f"{work}/orders")
    own = spark.read.parquet(f"{work}/orders")
    keeper = own.groupBy("old_order_id").agg(F.min("_first_seq").alias("_first_seq"), F.lit(True).alias("keeps"))
    own = own.join(keeper, ["old_order_id", "_first_seq"], "left")
    others, _ = global_rank(own.where("keeps is null"), ["_first_seq"], f"{work}/renamed")
    renamed = others.withColumn("order_id", F.concat(F.lit(ORDER_ID_PREFIX), (F.col("_rank") + F.lit(start - 1)).cast("string")))
    rows = own.where("keeps").withColumn("order_id", F.col("old_order_id")).unionByName(renamed.drop("_rank"))
    rows.select("order_id", "old_order_id", "document_id", *WAREHOUSE_VISIBLE[1:]).write.parquet(f"{work}/warehouse")
    return spark.read.parquet(f"{work}/warehouse")
