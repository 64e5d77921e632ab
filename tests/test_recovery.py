"""Order documents rebuilt from captured changes, against plain loops over the same tables."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from changeyard import schemas
from changeyard.jobs import recovery
from changeyard.operators.restore import ORDER_MEMBERS, document_states, surviving_documents
from tests import model

CHANGES = ("insert", "update", "replace")


def restored(messages: list[dict]) -> dict[str, dict]:
    """Documents after ``messages``, taken in the order given."""
    docs = {}
    for m in messages:
        obj = model.parse(m["value"]) or {}
        document_id, operation, data = model.text(obj.get("document_id")), obj.get("operation"), obj.get("data")
        if document_id and operation == "delete":
            docs.pop(document_id, None)
        elif document_id and operation in CHANGES and isinstance(data, dict) and data:
            docs[document_id] = data
    return docs


def log_messages(folder: str) -> list[dict]:
    log = [{**m, "pos": m["seq"]} for m in model.load(folder, "topic_messages") if m["topic"] == "orders-cdc"]
    return model.capture_ordered(log)


def recovered(start: dict[str, dict], events: dict[int, dict]) -> dict[int, tuple]:
    docs, out = {k: {n: model.text(model.ext_member(v)) for n, v in d.items()} for k, d in start.items()}, {}
    for seq, event in sorted(events.items()):
        key, operation = (event["documentKey"] or {}).get("_id"), event["operationType"]
        if key is None or (event["ns"] or {}).get("coll") != "orders" or operation not in (*CHANGES, "delete"):
            continue
        if operation != "update" or event["fullDocument"] is not None:
            data = model.envelope(event)["data"] or {}
            docs[key] = {k: model.text(v) for k, v in data.items()}
            continue
        change = event["updateDescription"] or {}
        fields = json.loads(change.get("updatedFields") or "{}", parse_float=model.Num, parse_int=model.Num)
        doc = docs.setdefault(key, {})
        doc.update({k: model.text(model.ext_member(v)) for k, v in fields.items()})
        for name in change.get("removedFields") or []:
            doc.pop(name, None)
        out[seq] = (key, *[doc.get(name) for name in ORDER_MEMBERS])
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_restored_collection_holds_the_last_states(spark, request, folder):
    folder = request.getfixturevalue(folder)
    events = [{"value": model.as_json(model.envelope(e)).encode()} for _, e in sorted(model.distinct_events(folder).items()) if model.topic_of(e) == "orders-cdc"]
    want = restored(log_messages(folder) + events)
    rows = recovery.restore_orders_collection(spark, folder).collect()
    assert len(rows) == len(want) > 0
    assert {r.document_id: json.loads(r.document, parse_constant=str) for r in rows} == {k: json.loads(model.as_json(d), parse_constant=str) for k, d in want.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lost_updates_get_their_documents_back(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = recovered(restored(log_messages(folder)), model.distinct_events(folder))
    rows = recovery.recover_lost_updates(spark, folder).collect()
    assert len(rows) == len(want)
    assert {r.seq: tuple(r)[1:] for r in rows} == want


def write_tables(spark, folder: str, events: list[tuple], messages: list[tuple]) -> None:
    spark.createDataFrame(events, schemas.CHANGE_EVENTS).write.parquet(f"{folder}/change_events.parquet")
    spark.createDataFrame(messages, schemas.TABLE_SCHEMAS["topic_messages"]).write.parquet(f"{folder}/topic_messages.parquet")


def test_each_kind_of_event_before_a_lost_update(spark, tmp_path):
    """Events made up for the test: start in the log, removed members, deletes, null descriptions and copies."""
    at = datetime(2024, 1, 1)

    def event(seq, operation, key, doc=None, updated=None, removed=None):
        description = None if updated is None and removed is None else (updated, removed)
        return (seq, operation, (key,), ("source", "orders"), doc, description, at)

    events = [
        event(1, "update", "a", updated='{"status":"shipped","updated_at":{"$date":"2024-01-02T00:00:00Z"}}', removed=[]),
        event(2, "update", "a", removed=["customer_id"]),
        event(3, "update", "a"),
        event(4, "delete", "a"),
        event(5, "update", "a", updated='{"amount":7.50}', removed=["amount"]),
        event(6, "insert", "a", doc='{"_id":{"$oid":"a"},"order_id":"ORDER-2","amount":1.0}'),
        event(7, "update", "a", updated='{"status":null}', removed=[]),
        event(8, "update", "b", updated='{"amount":3}', removed=None),
        event(9, "update", "a", doc='{"order_id":"later"}'),
    ]
    value = b'{"operation":"insert","timestamp":"2024-01-01T00:00:00","document_id":"a","collection":"orders","data":{"order_id":"ORDER-1","customer_id":"C1","amount":2.0}}'
    columns = schemas.TABLE_SCHEMAS["topic_messages"].fieldNames()
    message = tuple({"seq": 1, "topic": "orders-cdc", "value": value, "ts": at}.get(c) for c in columns)
    write_tables(spark, str(tmp_path), events + events[:2], [message])
    got = {r.seq: tuple(r)[2:] for r in recovery.recover_lost_updates(spark, str(tmp_path)).collect()}
    assert got == {
        1: ("ORDER-1", "C1", "2.0", "shipped", None, "2024-01-02 00:00:00"),
        2: ("ORDER-1", None, "2.0", "shipped", None, "2024-01-02 00:00:00"),
        3: ("ORDER-1", None, "2.0", "shipped", None, "2024-01-02 00:00:00"),
        5: (None,) * 6,
        7: ("ORDER-2", None, "1.0", None, None, None),
        8: (None, None, "3", None, None, None),
    }


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert recovery.recover_lost_updates(spark, str(tmp_path)).collect() == []
    assert recovery.restore_orders_collection(spark, str(tmp_path)).collect() == []


def test_redelivery_changes_nothing(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/topic_messages.parquet").where("topic = 'orders-cdc'").select("seq", "value", "ts")
    again = log.where("seq % 3 = 0").withColumn("seq", F.col("seq") + 10_000_000)
    once = {tuple(r) for r in surviving_documents(document_states(log)).collect()}
    assert {tuple(r) for r in surviving_documents(document_states(log.union(again))).collect()} == once
