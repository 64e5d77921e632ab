"""Streams read a table alike whether it is one file or a folder of part files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changeyard.functions.conversions import capture_text, fit_text, timestamp_text
from changeyard.functions.order_ids import order_bucket, order_number
from changeyard.jobs import reports, streams, warehouse
from changeyard.sources.tables import read_table, stream_table


@pytest.fixture(scope="module")
def parts_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("topic_messages", "change_events", "customer_docs"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [streams.read_change_feed, streams.read_topic, streams.stream_outcome_counts])
def test_streams_of_part_files(spark, small_dir, parts_dir, job):
    rows = _rows(job(spark, parts_dir))
    assert rows and rows == _rows(job(spark, small_dir))


def test_warehouse_stream_of_part_files(spark, small_dir, parts_dir):
    assert _rows(streams.run_warehouse_stream(spark, parts_dir)) == _rows(warehouse.warehouse_backfill(spark, small_dir))


def test_stream_of_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(Exception, match="does not exist|FileNotFound"):
        stream_table(spark, str(tmp_path), "topic_messages")


def test_two_backfills_into_one_location(spark, small_dir, tmp_path):
    first = _rows(warehouse.warehouse_backfill_into(spark, small_dir, str(tmp_path)).visible())
    assert _rows(warehouse.warehouse_backfill_into(spark, small_dir, str(tmp_path)).visible()) == first


def test_patterns_end_with_the_text(spark):
    row = spark.range(1).select(
        order_number(F.lit("ORDER-12\n")), timestamp_text(F.lit("2024-03-01 10:00:00\n")), fit_text(F.lit("ab  \n"), 2)
    ).first()
    assert tuple(row) == (None, None, "ab  \n")


def test_times_skipped_by_a_clock_change_stay(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.lit("2024-03-10 02:30:00.5").cast("timestamp_ntz")
        assert spark.range(1).select(capture_text(at)).first()[0] == "2024-03-10T02:30:00.500000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_order_ids_spread_over_buckets(spark):
    ids = spark.range(16000).select(F.concat(F.lit("ORDER-2024-"), "id").alias("order_id"))
    sizes = [r["count"] for r in ids.groupBy(order_bucket(F.col("order_id"))).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1.3 * min(sizes)


def test_topic_key_audit(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/partition_log.parquet").select("topic", "key").collect()
    for row in reports.topic_key_audit(spark, small_dir).collect():
        keys = [r.key for r in log if r.topic == row.topic]
        assert (row.messages, row.unkeyed) == (len(keys), sum(k is None for k in keys))
        assert row.unkeyed_share == row.unkeyed / row.messages
