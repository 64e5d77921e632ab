"""Batch jobs of the capture path: change events to topic messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.order_ids import buckets_for
from changeyard.functions.ranking import global_rank, number_within
from changeyard.jobs.common import DEFAULT_CLOCK, clock_column
from changeyard.jobs.warehouse import apply_messages
from changeyard.operators import capture as cap
from changeyard.operators.capture_order import capture_position
from changeyard.operators.decode import with_decoded
from changeyard.operators.missed import missed_changes
from changeyard.plans.warehouse import ORDERS_TOPIC
from changeyard.session import new_work_dir
from changeyard.sinks.topic_folder import TopicFolder
from changeyard.sinks.versioned_table import existing_table
from changeyard.sinks.warehouse import Warehouse
from changeyard.sources.tables import read_table, read_topic

Clock = str | datetime


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "change_events")


def dedupe_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each exported change event once."""
    return cap.dedupe_change_events(_events(spark, source_dir))


def envelope_header(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Flat envelope header of each distinct event."""
    events = cap.dedupe_change_events(_events(spark, source_dir))
    return cap.envelope_header(events, clock_column(now))


def envelope_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload of each distinct event by operation."""
    return cap.envelope_payload(cap.dedupe_change_events(_events(spark, source_dir)))


def route_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic of each distinct event."""
    return cap.route_changes(cap.dedupe_change_events(_events(spark, source_dir)))


def encode_messages(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """JSON message bytes of each distinct event."""
    events = cap.dedupe_change_events(_events(spark, source_dir))
    return cap.encode_messages(events, clock_column(now)).select("seq", "value")


def lookup_post_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order document of each order update event."""
    return cap.lookup_post_images(
        _events(spark, source_dir), read_table(spark, source_dir, "order_docs")
    )


def capture_into(
    spark: SparkSession,
    events: DataFrame,
    folder: str,
    now: Clock = DEFAULT_CLOCK,
    post_images: DataFrame | None = None,
) -> DataFrame:
    """Publish captured messages of ``events`` to the topic folder; rows written.

    ``post_images`` (the current order documents) fills update events for a
    feed exported without post-images.
    """
    if post_images is not None:
        events = cap.with_post_images(events, post_images)
    return TopicFolder(spark, folder).publish(cap.capture_messages(events, clock_column(now)))


def capture_to_topic(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Capture the exported change events into a new topic folder."""
    folder = new_work_dir(spark, "topics")
    written = capture_into(spark, _events(spark, source_dir), folder, now)
    return written.select("seq", "topic", "key", "value")


def publish_changes(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Publish the change events twice into one folder; the folder holds each once.

    The second run finds every seq already published and writes nothing.
    Returns the folder's content after both runs.
    """
    folder = new_work_dir(spark, "topics")
    capture_into(spark, _events(spark, source_dir), folder, now)
    again = capture_into(spark, _events(spark, source_dir), folder, now)
    if again.limit(1).count():
        raise RuntimeError("a repeated publish wrote messages again")
    return TopicFolder(spark, folder).read().select("seq", "topic", "key", "value")


def capture_live_changes(
    spark: SparkSession,
    source_dir: str,
    connection_uri: str | None = None,
    bootstrap_servers: str | None = None,
    now: Clock = DEFAULT_CLOCK,
) -> DataFrame:
    """Capture from a live document database, or from its exported snapshot.

    With ``connection_uri`` the change stream is read through the MongoDB
    Spark connector (``format("mongodb")``) with post-image lookups and
    published to Kafka when ``bootstrap_servers`` is given. Without them,
    the current order and customer documents are captured as insert events
    of their collections, the view a change stream opened on the snapshot
    would deliver first, and published to a topic folder.
    """
    if connection_uri:
        from changeyard.streaming.capture import live_change_stream

        return live_change_stream(spark, connection_uri, bootstrap_servers)
    events = snapshot_as_events(spark, source_dir)
    folder = new_work_dir(spark, "topics")
    return capture_into(spark, events, folder, now).select("seq", "topic", "key", "value")


def snapshot_as_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert events for every current order and customer document.

    Documents are written as Extended JSON and every event gets a unique seq.
    """
    parts = []
    for coll, table in (("orders", "order_docs"), ("customers", "customer_docs")):
        docs = read_table(spark, source_dir, table)
        parts.append(
            docs.select(
                F.lit("insert").alias("operationType"),
                F.struct(F.col("_id")).alias("documentKey"),
                F.struct(F.lit("source").alias("db"), F.lit(coll).alias("coll")).alias("ns"),
                cap.documents_as_extended_json(docs).alias("fullDocument"),
                F.lit(None)
                .cast("struct<updatedFields:string,removedFields:array<string>>")
                .alias("updateDescription"),
                F.lit(None).cast("timestamp_ntz").alias("wallTime"),
            )
        )
    events = parts[0].unionByName(parts[1])
    return events.select(F.monotonically_increasing_id().alias("seq"), "*")


def publish_missed(spark: SparkSession, docs: DataFrame, log: DataFrame, folder: TopicFolder, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Publish what the orders topic lacks of the documents' current state; returns the messages.

    The topic is ``log`` followed by ``folder``, and new messages take the
    positions after both. A second run finds nothing to publish.
    """
    topic = log.unionByName(folder.read()).where(F.col("topic") == ORDERS_TOPIC)
    last = topic.agg(F.max("seq")).first()[0]
    missed = missed_changes(docs, topic.select("seq", "value"), clock_column(now))
    ranked, _ = global_rank(missed, ["document_id"], new_work_dir(spark, "missed-changes"))
    folder.publish(
        ranked.select(
            (F.col("_rank") + F.lit(-1 if last is None else last)).alias("seq"), F.lit(ORDERS_TOPIC).alias("topic"),
            F.lit(None).cast("binary").alias("key"), "value", clock_column(now).alias("ts"),
        )
    )
    return ranked.select("document_id", "operation", "value")


def republish_missed_changes(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Publish the order documents whose latest state never reached the topic, as after capture downtime."""
    folder = TopicFolder(spark, new_work_dir(spark, "topics"))
    log = read_topic(spark, source_dir, [ORDERS_TOPIC])
    return publish_missed(spark, read_table(spark, source_dir, "order_docs"), log, folder, now)


def publish_after(spark: SparkSession, events: DataFrame, log: DataFrame, root: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """Publish change events that ``log`` still lacks to the topic folder at ``root``; returns the whole topic.

    Their positions follow the end of the log, in the order of the events.
    Where they start is recorded on the first run, so a rerun gives each event
    the position it already has and publishes nothing twice.
    """
    folder, record = TopicFolder(spark, root), f"{root}_start"
    start = existing_table(spark, record, "start long")
    if start is None:
        end, first = log.agg(F.max("seq")).first()[0], events.agg(F.min("seq")).first()[0]
        spark.createDataFrame([((-1 if end is None else end) + 1 - (first or 0),)], "start long").write.parquet(record)
        start = spark.read.schema("start long").parquet(record)
    messages = cap.capture_messages(events, clock_column(now))
    folder.publish(messages.withColumn("seq", F.col("seq") + F.lit(start.first()["start"])))
    return log.unionByName(folder.read())


def source_to_warehouse(spark: SparkSession, source_dir: str, now: Clock = DEFAULT_CLOCK) -> DataFrame:
    """From change events to the warehouse: publish what the topic lacks, then build the table from the complete topic."""
    log = read_topic(spark, source_dir, list(cap.TOPIC_BY_COLLECTION.values()))
    return source_to_warehouse_into(spark, _events(spark, source_dir), log, read_table(spark, source_dir, "customer_docs"), new_work_dir(spark, "source"), now).visible()


def source_to_warehouse_into(
    spark: SparkSession, events: DataFrame, log: DataFrame, customers: DataFrame, location: str, now: Clock = DEFAULT_CLOCK
) -> Warehouse:
    """The same at a fixed ``location``, where running it again changes nothing."""
    topic = publish_after(spark, events, log, f"{location}/topics", now).where(F.col("topic") == ORDERS_TOPIC)
    warehouse = Warehouse(spark, f"{location}/warehouse", buckets_for(topic.count()))
    warehouse.create()
    apply_messages(spark, warehouse, topic.select("seq", "value"), customers, now, new_work_dir(spark, "settled"))
    return warehouse


def rekey_topic(spark: SparkSession, source_dir: str, partitions: int = 12) -> DataFrame:
    """The partitioned topic log with every message keyed by its document, each key's messages in capture order.

    Messages without a document keep the key they have. Equal keys of a topic
    share one partition, and ``key_position`` numbers their messages there.
    """
    log = with_decoded(read_table(spark, source_dir, "partition_log"))
    own = F.col("decodable") & (F.col("document_id") != "")
    keyed = log.select(
        "pos", "topic", F.when(own, F.encode("document_id", "UTF-8")).otherwise(F.col("key")).alias("key"), "value",
        capture_position("pos").alias("captured"),
    )
    work = new_work_dir(spark, "keyed-topic")
    keyed.write.parquet(f"{work}/keyed")
    keyed = spark.read.schema(keyed.schema).parquet(f"{work}/keyed")
    numbered = number_within(keyed.where("key is not null"), ["topic", "key"], ["captured"], "key_position", f"{work}/sorted")
    rows = numbered.unionByName(keyed.where("key is null").withColumn("key_position", F.lit(None).cast("long")))
    partition = F.pmod(F.xxhash64(F.coalesce("key", F.col("pos").cast("string").cast("binary"))), F.lit(partitions))
    order = ["topic", "partition", "key", "key_position"]
    # Files in name order, and rows in a file, hold a key's messages in order.
    rows = rows.withColumn("partition", partition).drop("captured").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.partitionBy("topic", "partition").parquet(f"{work}/topics")
    written = spark.read.schema("pos long, key binary, value binary, key_position long, topic string, partition long").parquet(f"{work}/topics")
    return written.select("pos", "topic", "partition", "key", "value", "key_position")
