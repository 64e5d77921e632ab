"""Streaming capture: change events read as a stream, published once each."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changeyard.functions.conversions import clock
from changeyard.operators.capture import capture_messages
from changeyard.sinks.topic_folder import TopicFolder


def publish_batch_function(
    folder: TopicFolder, now: str | datetime | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: encode, route and publish new seqs only.

    The topic folder refuses seqs it already holds, so an export that repeats
    a run of events, or a batch replayed after a restart, publishes nothing
    twice.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        folder.publish(capture_messages(batch, clock(now)))

    return publish


def start_capture_stream(
    events: DataFrame,
    folder: TopicFolder,
    checkpoint: str,
    now: str | datetime | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Publish a stream of change events to the topic folder.

    The checkpoint is the resume point: a restart continues after the last
    committed batch, and the first run starts at the earliest event.
    """
    writer = events.writeStream.foreachBatch(publish_batch_function(folder, now)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def live_change_stream(
    spark: SparkSession,
    connection_uri: str,
    bootstrap_servers: str | None,
    database: str = "source",
    collection: str = "orders",
    checkpoint: str | None = None,
):
    """Watch a live collection through the MongoDB Spark connector.

    Needs the connector on the classpath; with ``bootstrap_servers`` the
    messages go to Kafka. Returns the running streaming query.
    """
    from changeyard.schemas import CHANGE_EVENTS
    from changeyard.session import new_work_dir

    events = (
        spark.readStream.format("mongodb")
        .option("spark.mongodb.connection.uri", connection_uri)
        .option("spark.mongodb.database", database)
        .option("spark.mongodb.collection", collection)
        .option("spark.mongodb.change.stream.lookup.full.document", "updateLookup")
        .schema(CHANGE_EVENTS)
        .load()
    )
    messages = capture_messages(events, clock(None), live=True)
    writer = messages.writeStream.option(
        "checkpointLocation", checkpoint or new_work_dir(spark, "capture-checkpoint")
    )
    if bootstrap_servers:
        return (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .start()
        )
    return writer.format("parquet").option("path", new_work_dir(spark, "topics")).start()
