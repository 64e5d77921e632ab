"""Round trips: encode then decode, capture then warehouse, merge in any order."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeyard.functions.conversions import clock
from changeyard.jobs import capture
from changeyard.jobs.common import DEFAULT_CLOCK
from changeyard.operators import capture as cap
from changeyard.operators.compact import compact_changes
from changeyard.operators.decode import with_decoded
from changeyard.operators.merge import merge_orders
from changeyard.plans.warehouse import applied_changes
from changeyard.schemas import WAREHOUSE_ORDERS
from changeyard.session import new_work_dir
from changeyard.sinks.warehouse import Warehouse
from changeyard.sources.tables import read_table
from changeyard.streaming.warehouse_stream import (
    customers_from,
    run_until_done,
    start_warehouse_stream,
    topic_stream,
)
from tests import model


def test_decoding_encoded_messages_gives_the_envelope(spark, odd_dir):
    events = cap.dedupe_change_events(read_table(spark, odd_dir, "change_events"))
    encoded = cap.encode_messages(events, clock(DEFAULT_CLOCK)).select("seq", "value")
    decoded = {r["seq"]: r for r in with_decoded(encoded).collect()}
    header = {r["seq"]: r for r in cap.envelope_header(events, clock(DEFAULT_CLOCK)).collect()}
    payload = {r["seq"]: r for r in cap.envelope_payload(events).collect()}
    assert decoded.keys() == header.keys() == payload.keys()
    for seq, d in decoded.items():
        assert d["decodable"]
        for name in ("operation", "timestamp", "document_id", "collection"):
            assert d[name] == header[seq][name]
        assert d["data_kind"] == payload[seq]["data_kind"]
        assert d["data"] == payload[seq]["data"]


def test_captured_changes_reach_the_warehouse(spark, small_dir):
    work = new_work_dir(spark, "end-to-end")
    topics = f"{work}/topics"
    capture.capture_into(spark, read_table(spark, small_dir, "change_events"), topics)
    warehouse = Warehouse(spark, f"{work}/warehouse")
    query = start_warehouse_stream(
        topic_stream(spark, topics, folder_layout=True),
        warehouse,
        customers_from(small_dir),
        f"{work}/checkpoint",
    )
    run_until_done(query)
    got = {r["order_id"] for r in warehouse.visible().collect()}
    events = model.distinct_events(small_dir)
    want = set()
    for e in events.values():
        env = model.envelope(e)
        data = env.get("data")
        if (e["ns"] or {}).get("coll") == "orders" and env["operation"] in ("insert", "update") and data:
            if data.get("order_id") and data.get("customer_id") and data.get("status") is not None:
                want.add(data["order_id"])
    assert got and got <= want


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=2, max_value=6), st.randoms(use_true_random=False))
def test_merging_batches_in_any_order_with_replays_converges(spark_for_properties, parts, rnd):
    spark, settled = spark_for_properties
    chunks = [settled.where(F.pmod(F.col("seq"), F.lit(parts)) == i) for i in range(parts)]
    order = list(range(parts)) + [rnd.randrange(parts)]
    rnd.shuffle(order)
    table = spark.createDataFrame([], WAREHOUSE_ORDERS)
    for i in order:
        table = merge_orders(table, compact_changes(applied_changes(chunks[i])).drop("changes"))
        table = spark.createDataFrame(table.collect(), WAREHOUSE_ORDERS)
    cols = WAREHOUSE_ORDERS.fieldNames()
    got = sorted(tuple(r[c] for c in cols) for r in table.collect())
    want_cols = compact_changes(applied_changes(settled)).select(*cols)
    assert got == sorted(tuple(r) for r in want_cols.collect())


def test_every_message_has_exactly_one_outcome(spark, odd_dir):
    from changeyard.jobs.common import classified_orders

    rows = classified_orders(spark, odd_dir).select("seq", "outcome").collect()
    messages = [m for m in model.load(odd_dir, "topic_messages") if m["topic"] == "orders-cdc"]
    assert sorted(r["seq"] for r in rows) == sorted(m["seq"] for m in messages)
    assert {r["outcome"] for r in rows} <= {"applied", "filtered", "empty", "malformed", "rejected"}


def test_enrichment_keeps_one_row_per_change(spark, odd_dir):
    from changeyard.jobs import warehouse

    enriched = warehouse.enrich_orders(spark, odd_dir)
    projected = warehouse.project_orders(spark, odd_dir)
    assert enriched.count() == projected.count() == enriched.select("seq").distinct().count()



def test_kafka_records_map_to_the_topic_log(spark):
    from datetime import datetime

    from changeyard.sources.tables import kafka_records_as_topic_log

    # made-up broker records
    records = spark.createDataFrame(
        [("orders-cdc", 0, 7, None, b"{}", datetime(2024, 1, 1)), ("orders-cdc", 2, 1, b"k", b"{}", datetime(2024, 1, 2))],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    rows = kafka_records_as_topic_log(records).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == [7, 2 * (1 << 40) + 1]
    assert [r.asDict().keys() for r in rows][0] == {"seq", "topic", "key", "value", "ts"}


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=2, max_value=3), st.randoms(use_true_random=False))
def test_random_micro_batches_reach_the_backfill(spark, small_dir, parts, rnd):
    from changeyard.jobs.common import order_messages
    from changeyard.jobs.warehouse import apply_messages, warehouse_backfill_into
    from changeyard.sources.tables import read_collection

    salt = rnd.randrange(1 << 30)
    messages = order_messages(spark, small_dir).withColumn(
        "_part", F.pmod(F.xxhash64(F.col("seq"), F.lit(salt)), F.lit(parts))
    )
    customers = read_collection(spark, small_dir, "customer_docs")
    work = new_work_dir(spark, "micro")
    wh = Warehouse(spark, f"{work}/wh")
    wh.create()
    order = list(range(parts)) + [rnd.randrange(parts)]
    rnd.shuffle(order)
    for i in order:
        batch = messages.where(F.col("_part") == i).drop("_part")
        apply_messages(spark, wh, batch, customers, DEFAULT_CLOCK, None)
    want = warehouse_backfill_into(spark, small_dir, f"{work}/backfill")
    assert sorted(tuple(r) for r in wh.rows().collect()) == sorted(tuple(r) for r in want.rows().collect())
    assert sorted(r["seq"] for r in wh.quarantine.read().collect()) == sorted(
        r["seq"] for r in want.quarantine.read().collect()
    )
