"""Jobs that rebuild order documents which the source lost, from captured changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.json_text import normalise_document_column
from changeyard.functions.prefix import max_before
from changeyard.jobs.common import DEFAULT_CLOCK, clock_column
from changeyard.operators.capture import capture_messages
from changeyard.operators.restore import ORDER_MEMBERS, document_states, member_changes, order_events, surviving_documents
from changeyard.plans.warehouse import ORDERS_TOPIC
from changeyard.session import new_work_dir
from changeyard.sources.tables import read_table, read_topic

Clock = str | datetime


def restore_orders_collection(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """The orders collection as the complete topic last saw it, each surviving document as JSON text.

    The topic is the log, whose messages may arrive late and count in capture
    order, followed by the change events that it may still lack.
    """
    columns = ["seq", "value", "ts"]
    log = read_topic(spark, source_dir, [ORDERS_TOPIC]).select(*columns, F.lit(0).alias("part"))
    captured = capture_messages(read_table(spark, source_dir, "change_events"), clock_column(now))
    new = captured.where(F.col("topic") == ORDERS_TOPIC).select(*columns, F.lit(1).alias("part"))
    folder = f"{new_work_dir(spark, 'restored-collection')}/orders"
    surviving_documents(document_states(log.unionByName(new)), "part").write.parquet(folder)
    return spark.read.schema("document_id string, document string").parquet(folder)


def recover_lost_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order document behind each update that was captured without one.

    Such updates carry only the members they changed. The others come from the
    document's earlier events, or else from its last state in the topic log.
    Only documents with such an update are followed. Their events are read in
    pieces, so that a document with very many of them spreads over tasks.
    """
    work = new_work_dir(spark, "lost-updates")
    events = order_events(read_table(spark, source_dir, "change_events"))
    wanted = events.where("lost").select("document_id").distinct()
    member_changes(events.join(wanted, "document_id", "left_semi")).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")

    updates = max_before(changes, "member_of", "seq", "set", "before").where("lost")
    last = F.coalesce("set", "before")
    columns = [F.max(F.when(F.col("member_of.member") == name, last)).alias(name) for name in ORDER_MEMBERS]
    known = updates.groupBy("seq", F.col("member_of.document_id").alias("document_id")).agg(*columns)

    states = document_states(read_topic(spark, source_dir, [ORDERS_TOPIC]).select("seq", "value", "ts")).join(wanted, "document_id", "left_semi")
    start = surviving_documents(states).withColumn("read", normalise_document_column(F.col("document")))
    start = start.select("document_id", F.map_from_arrays("read.keys", "read.values").alias("start"))
    text = lambda name: F.when(F.col(name).isNotNull(), F.col(f"{name}.text")).otherwise(F.element_at("start", F.lit(name)))
    return known.join(start, "document_id", "left").select("seq", "document_id", *[text(name).alias(name) for name in ORDER_MEMBERS])
