"""A topic folder: the offline stand-in for a message broker.

Messages are Parquet rows ``(seq, topic, key, value, ts)`` partitioned by
topic, so a subscriber to one topic reads only that topic's files. Publishing
appends only sequence numbers the folder lacks, so a rerun or a replayed
export publishes nothing twice. With a broker available, the same rows can
be written with ``df.write.format("kafka")`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeyard.schemas import TOPIC_MESSAGES
from changeyard.sinks.versioned_table import AppendOnceTable


class TopicFolder(AppendOnceTable):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, TOPIC_MESSAGES, key="seq", partition_by=["topic"])

    def publish(self, messages: DataFrame) -> DataFrame:
        """Append messages whose seq is new; returns the rows written."""
        return self.append(messages)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``(topic, key, value)`` rows to a Kafka cluster.

    Needs the Spark Kafka connector on the classpath. Messages keep a null
    key, as the capture publishes them.
    """
    (
        messages.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
