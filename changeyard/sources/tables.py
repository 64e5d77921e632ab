"""Readers for the source tables, always with an explicit schema.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files). Batch reads name the columns they need so Catalyst prunes the scan;
stream reads watch the folder and pick up files matching the table's name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a named source table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_collection(spark: SparkSession, folder: str, name: str = "customer_docs") -> DataFrame:
    """Scan the current documents of a collection (customers by default)."""
    return read_table(spark, folder, name)


def read_topic(
    spark: SparkSession, folder: str, topics: Sequence[str], name: str = "topic_messages"
) -> DataFrame:
    """Batch read of a topic log, keeping only the subscribed topics."""
    return read_table(spark, folder, name).where(F.col("topic").isin(list(topics)))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored path is a folder; fails if there is nothing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(place).isDirectory()


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of a table as they appear under ``folder``.

    The table may be a single Parquet file or a folder of files; either way
    new files are picked up once, in the order the file source lists them.
    Ordering inside the data is carried by ``seq``, never by file order.
    A table that does not exist is an error, not an empty stream.
    """
    if _is_folder(spark, table_path(folder, name)):
        return stream_folder(spark, table_path(folder, name), name, max_files_per_trigger)
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_topic(
    spark: SparkSession,
    folder: str,
    topics: Sequence[str],
    name: str = "topic_messages",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a list of topics of an exported topic log read as a stream."""
    return stream_table(spark, folder, name, max_files_per_trigger).where(
        F.col("topic").isin(list(topics))
    )


def stream_folder(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream every Parquet part file of a folder holding one table."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], starting: str = "earliest"
) -> DataFrame:
    """Subscribe to Kafka topics as a stream with the topic-log columns.

    Needs the Spark Kafka connector. The first run starts at ``starting`` and
    later runs at the offsets in the query's checkpoint.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )
    return kafka_records_as_topic_log(records)


# Offsets below 2^40 per partition; the partition number goes above them.
KAFKA_OFFSET_BITS = 40


def kafka_records_as_topic_log(records: DataFrame) -> DataFrame:
    """Kafka records (topic, partition, offset, key, value, timestamp) as a topic log.

    ``seq`` packs partition and offset into one number that increases with
    arrival inside each partition. That is the order the merge needs when one
    order's messages share a partition (key them by document id). Otherwise
    merge them into a warehouse in capture order, ``Warehouse(by_capture=True)``.
    """
    return records.select(
        (F.col("partition").cast("long") * F.lit(1 << KAFKA_OFFSET_BITS) + F.col("offset")).alias("seq"),
        "topic",
        "key",
        "value",
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
    )
