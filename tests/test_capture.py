"""Capture jobs: change events to envelopes, JSON messages and topics."""

from __future__ import annotations

import json

from changeyard.functions.conversions import clock
from changeyard.jobs import capture as jobs
from changeyard.jobs.common import DEFAULT_CLOCK
from tests import model


def _plain(v):
    """Parsed JSON with numbers as Python values, for comparing decoded messages."""
    if isinstance(v, model.Num):
        return float(v)
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def test_dedupe_keeps_each_seq_once(spark, odd_dir):
    got = jobs.dedupe_change_events(spark, odd_dir)
    want = model.distinct_events(odd_dir)
    rows = got.collect()
    assert len(rows) == len(want)
    assert {r["seq"] for r in rows} == set(want)


def test_header_and_route(spark, odd_dir):
    events = model.distinct_events(odd_dir)
    header = {r["seq"]: r.asDict() for r in jobs.envelope_header(spark, odd_dir).collect()}
    for seq, e in events.items():
        env = model.envelope(e)
        assert header[seq]["operation"] == env["operation"]
        assert header[seq]["timestamp"] == "2025-01-01T00:00:00"
        assert header[seq]["document_id"] == env["document_id"]
        assert header[seq]["collection"] == env["collection"]
    topics = {r["seq"]: r["topic"] for r in jobs.route_changes(spark, odd_dir).collect()}
    assert topics == {seq: model.topic_of(e) for seq, e in events.items()}


def test_payload_texts(spark, odd_dir):
    events = model.distinct_events(odd_dir)
    for r in jobs.envelope_payload(spark, odd_dir).collect():
        env = model.envelope(events[r["seq"]])
        if "data" not in env:
            assert r["data_kind"] == "absent" and r["data"] is None
        elif env["data"] is None:
            assert r["data_kind"] == "null" and r["data"] is None
        else:
            assert r["data_kind"] == "object"
            assert r["data"] == {k: model.text(v) for k, v in env["data"].items()}


def test_encoded_messages_decode_to_the_envelope(spark, odd_dir):
    events = model.distinct_events(odd_dir)
    for r in jobs.encode_messages(spark, odd_dir).collect():
        decoded = json.loads(bytes(r["value"]).decode("utf-8"), parse_float=model.Num, parse_int=model.Num)
        assert _plain(decoded) == _plain(model.envelope(events[r["seq"]]))


def test_capture_publishes_each_routed_event_once(spark, odd_dir):
    events = model.distinct_events(odd_dir)
    want = {seq for seq, e in events.items() if model.topic_of(e)}
    rows = jobs.publish_changes(spark, odd_dir).collect()
    assert sorted(r["seq"] for r in rows) == sorted(want)
    assert all(r["key"] is None for r in rows)
    assert {r["seq"]: r["topic"] for r in rows} == {s: model.topic_of(events[s]) for s in want}


def test_post_images_are_current_documents(spark, odd_dir):
    docs = {d["_id"]: d for d in model.load(odd_dir, "order_docs")}
    events = model.distinct_events(odd_dir)
    want = {
        seq
        for seq, e in events.items()
        if e["operationType"] == "update" and (e["ns"] or {}).get("coll") == "orders"
    }
    rows = jobs.lookup_post_images(spark, odd_dir).collect()
    assert {r["seq"] for r in rows} == want and len(rows) == len(want)
    for r in rows:
        doc = docs.get((events[r["seq"]]["documentKey"] or {}).get("_id"))
        assert r["found"] == (doc is not None)
        if doc is not None:
            assert (r["order_id"], r["status"], r["updated_at"]) == (doc["order_id"], doc["status"], doc["updated_at"])


def test_post_images_fill_update_payloads(spark, odd_dir):
    from changeyard.operators.capture import envelope_payload, with_post_images
    from changeyard.sources.tables import read_table

    docs = {d["_id"]: d for d in model.load(odd_dir, "order_docs")}
    events = jobs.cap.dedupe_change_events(read_table(spark, odd_dir, "change_events"))
    filled = envelope_payload(with_post_images(events, read_table(spark, odd_dir, "order_docs")))
    kinds = {r["seq"]: (r["data_kind"], r["data"]) for r in filled.collect()}
    for seq, e in model.distinct_events(odd_dir).items():
        if e["operationType"] == "update" and (e["ns"] or {}).get("coll") == "orders":
            doc = docs.get((e["documentKey"] or {}).get("_id"))
            kind, data = kinds[seq]
            if doc is None:
                assert kind == "null"
            else:
                assert kind == "object" and data["_id"] == doc["_id"] and data.get("status") == doc["status"]
                assert data.get("order_id") == doc["order_id"]


def test_capture_stream_publishes_like_the_batch_capture(spark, odd_dir):
    from changeyard.session import new_work_dir
    from changeyard.sinks.topic_folder import TopicFolder
    from changeyard.sources.tables import stream_table
    from changeyard.streaming.capture import start_capture_stream
    from changeyard.streaming.warehouse_stream import run_until_done

    work = new_work_dir(spark, "capture-stream")
    folder = TopicFolder(spark, f"{work}/topics")
    for _ in range(2):
        query = start_capture_stream(stream_table(spark, odd_dir, "change_events"), folder, f"{work}/checkpoint", DEFAULT_CLOCK)
        run_until_done(query)
    got = sorted((r["seq"], r["topic"], bytes(r["value"])) for r in folder.read().collect())
    want = sorted((r["seq"], r["topic"], bytes(r["value"])) for r in jobs.capture_to_topic(spark, odd_dir).collect())
    assert got == want


def test_live_events_without_a_position_all_survive(spark, odd_dir):
    from pyspark.sql import functions as F

    from changeyard.sources.tables import read_table

    exported = jobs.cap.dedupe_change_events(read_table(spark, odd_dir, "change_events"))
    live = exported.withColumn("seq", F.lit(None).cast("long"))
    rows = jobs.cap.capture_messages(live, clock(None), live=True).collect()
    watched = [e for e in model.distinct_events(odd_dir).values() if model.topic_of(e)]
    assert len(rows) == len(watched)
    for r in rows:
        document_id = json.loads(bytes(r["value"]))["document_id"]
        assert (bytes(r["key"]).decode() if r["key"] else "") == document_id
