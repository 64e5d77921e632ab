"""What each job says about single messages, against the row-at-a-time model."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeyard.functions.conversions import money
from changeyard.jobs import capture, warehouse
from tests import model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def parsed(folder):
    """Decodable messages of the orders topic by seq."""
    messages = {m["seq"]: model.parse(m["value"]) for m in model.load(folder, "topic_messages") if m["topic"] == "orders-cdc"}
    return {seq: obj for seq, obj in messages.items() if obj is not None}


@pytest.fixture(scope="module")
def projected(folder):
    return {c["seq"]: c for c in model.classify(folder) if c["outcome"] in ("applied", "rejected")}


def _kind(obj):
    if "data" not in obj:
        return "absent"
    return "null" if obj["data"] is None else "object" if isinstance(obj["data"], dict) else "other"


def _kept(obj):
    return obj["operation"] in ("insert", "update") and not isinstance(obj["operation"], model.Num)


def test_decode_messages(spark, folder, parsed):
    rows = warehouse.decode_messages(spark, folder).collect()
    header = ("operation", "timestamp", "document_id", "collection")
    for r in rows:
        obj = parsed[r.seq]
        assert [r[name] for name in header] == [model.text(obj.get(name)) for name in header]
        assert r.data_kind == _kind(obj)
        assert r.data == ({k: model.text(v) for k, v in obj["data"].items()} if r.data_kind == "object" else None)
    assert sorted(r.seq for r in rows) == sorted(parsed)


def test_filter_operations_and_drop_empty_payloads(spark, folder, parsed):
    kept = {seq: obj["operation"] for seq, obj in parsed.items() if _kept(obj)}
    assert sorted(tuple(r) for r in warehouse.filter_operations(spark, folder).collect()) == sorted(kept.items())
    filled = {(seq, op, _kind(parsed[seq])) for seq, op in kept.items() if not model.falsy(parsed[seq].get("data"))}
    assert {tuple(r) for r in warehouse.drop_empty_payloads(spark, folder).collect()} == filled


def test_conform_types(spark, folder, projected):
    want = {(seq, c["amount"], c["order_created_at"], c["order_updated_at"]) for seq, c in projected.items()}
    rows = [tuple(r) for r in warehouse.conform_types(spark, folder).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_check_constraints(spark, folder, projected):
    rows = warehouse.check_constraints(spark, folder).collect()
    assert {r.seq: r.valid for r in rows} == {seq: c["outcome"] == "applied" for seq, c in projected.items()}
    assert all((r.reason is None) == r.valid and r.reason != "" for r in rows)


def test_order_status_counts(spark, folder):
    want = {}
    for row in model.backfill(folder).values():
        orders, amount = want.get(row["status"], (0, Decimal(0)))
        want[row["status"]] = (orders + 1, amount + row["amount"])
    assert {r.status: (r.orders, r.amount) for r in warehouse.order_status_counts(spark, folder).collect()} == want


def test_capture_of_a_snapshot_inserts_every_document(spark, folder):
    rows = capture.capture_live_changes(spark, folder).collect()
    want = [(topic, d["_id"]) for topic, table in (("orders-cdc", "order_docs"), ("customers-cdc", "customer_docs")) for d in model.load(folder, table)]
    sent = [(r.topic, model.parse(bytes(r.value))) for r in rows]
    assert sorted((topic, obj["document_id"]) for topic, obj in sent) == sorted(want)
    assert all(obj["operation"] == "insert" and obj["data"]["_id"] == obj["document_id"] for _, obj in sent)


@pytest.mark.parametrize("text", [
    "1.00499999999999999999e0", "1.005e0", "100.5e-2", "-0.0000000001005e10", "1e8", "99999999.994e0", "9999999999.4e-2", "9999999999.5e-2",
    "0e99999999999999999999", "1e-99999999999999999999", "1e99999999999999999999", "5e-3", "4.9e-3", ".5e1", "5.e1", "1e9", "12E3", "0.00e5", "-5e-3",
    "0012e1", "+1.5e+2", " 7e0 ", "0.000000000000000000000000000000000000000000012345e44", "e5", "1e", "1e5.0",
])
def test_exponent_numbers_round_from_their_exact_text(spark, text):
    got = spark.range(1).select(money(F.lit(text))).first()[0]
    exponent = text.lower().partition("e")[2].strip().lstrip("+-")
    if len(exponent) > 9:  # beyond what the decimal module can hold
        assert got == (None if text.startswith("1e9") else 0)
    else:
        assert got == model.money(text)
