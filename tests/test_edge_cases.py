"""Hand-written messages covering each outcome and each defaulting rule.

All customers and messages here are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from changeyard.functions.conversions import clock
from changeyard.operators.compact import compact_changes
from changeyard.plans.warehouse import applied_changes, classify_messages, settle

U = "2024-01-01 10:00:08.123000"
CREATED = "2024-01-01 10:00:00"
NOW = "2025-01-01 00:00:00"


def _payload(**over):
    base = {"customer_id": "CUSTOMER-1", "amount": 10.0, "status": "pending", "created_at": CREATED}
    base.update(over)
    return {k: v for k, v in base.items() if v is not ...}


def _msg(op, **data):
    return json.dumps({"operation": op, "timestamp": "2024-01-01T10:00:09", "document_id": "d", "collection": "orders", "data": _payload(**data)}).encode()


MESSAGES = [
    (1, _msg("insert", order_id="ORDER-1"), "applied"),
    (2, _msg("update", order_id="ORDER-1", status="processing", updated_at=U), "applied"),
    (3, _msg("update", order_id="ORDER-2", customer_id="CUSTOMER-2", status="shipped", updated_at=U), "applied"),
    (4, _msg("insert", order_id="ORDER-3", customer_id="CUSTOMER-999"), "applied"),
    (5, _msg("insert", order_id="ORDER-4", customer_id="CUSTOMER-3"), "applied"),
    (6, _msg("insert", order_id="ORDER-5", customer_id="CUSTOMER-4"), "applied"),
    (7, _msg("insert", order_id="ORDER-6", amount=..., status=...), "applied"),
    (8, _msg("insert", order_id="ORDER-7"), "applied"),
    (9, _msg("update", order_id="ORDER-7", amount=None, status="shipped"), "rejected"),
    (10, _msg("insert", order_id="ORDER-8"), "applied"),
    (11, _msg("insert", order_id="ORDER-8", customer_id="CUSTOMER-2", amount=20.0, created_at="2024-02-01 10:00:00"), "applied"),
    (12, _msg("replace", order_id="ORDER-1", amount=99.0), "filtered"),
    (13, json.dumps({"operation": "delete", "timestamp": "t", "document_id": "d", "collection": "orders", "data": None}).encode(), "filtered"),
    (14, json.dumps({"operation": "insert", "data": {}}).encode(), "empty"),
    (15, b"{bad", "malformed"),
    (16, b"\xffA", "malformed"),
    (17, json.dumps({"timestamp": "t", "data": {"order_id": "X"}}).encode(), "malformed"),
    (18, b'{"operation": "insert", "data": {"order_id": "ORDER-9", "customer_id": "CUSTOMER-1", "amount": 1.005, "status": "pending", "created_at": "2024-01-01 10:00:00"}}', "applied"),
    (19, b'{"operation": "insert", "data": {"order_id": "ORDER-10", "customer_id": "CUSTOMER-1", "amount": 99999999.995, "status": "pending"}}', "rejected"),
    (20, _msg("insert", order_id="ORDER-11", status="x" * 21), "rejected"),
    (21, _msg("insert", order_id="ORDER-12", created_at="junk"), "rejected"),
    (22, _msg("update", order_id="ORDER-13", status="shipped", updated_at=U), "applied"),
    (23, _msg("insert", order_id="ORDER-13"), "applied"),
    (24, _msg("insert", order_id=...), "rejected"),
    (25, json.dumps({"operation": "insert", "data": "x"}).encode(), "malformed"),
    (26, b'{"operation": "insert", "data": {"order_id": "ORDER-14"}} trailing', "malformed"),
    (27, b'{"operation": "insert", "data": {"order_id": "ORDER-15", "order_id": "ORDER-16", "customer_id": "CUSTOMER-1", "amount": "1.0049", "status": "shipped   "}}', "applied"),
    (28, b'{"operation": "insert", "data": {"order_id": "ORDER-17", "customer_id": "CUSTOMER-1", "amount": NaN, "status": "pending"}}', "rejected"),
    (29, b'{"operation": "Insert", "data": {"order_id": "ORDER-18"}}', "filtered"),
    (30, b'{"operation": "update", "data": 0}', "empty"),
    (31, b'{"operation": "update", "data": []}', "empty"),
    (32, None, "malformed"),
    (33, b'{"operation": "insert", "data": {"order_id": "ORDER-19", "customer_id": "CUSTOMER-1", "amount": 1.287E8, "status": "pending"}}', "rejected"),
    (34, b'{"operation": "insert", "data": {"order_id": "ORDER-20", "customer_id": "CUSTOMER-1", "amount": "5.", "status": "processing                    "}}', "applied"),
    (35, b'{"operation": "insert", "data": {"order_id": "\\ud800", "customer_id": "CUSTOMER-1"}}', "malformed"),
    (36, _msg("insert", order_id="ORDER-21", created_at="0000-01-01 00:00:00"), "rejected"),
]

CUSTOMERS = [
    ("c1", "CUSTOMER-1", "Ada Stone", "Gold"),
    ("c2", "CUSTOMER-2", "Ben Reed", "Silver"),
    ("c3", "CUSTOMER-3", None, None),
    ("c5", "CUSTOMER-1", "Duplicate", "Diamond"),
]


@pytest.fixture(scope="module")
def settled(spark):
    messages = spark.createDataFrame([(s, v) for s, v, _ in MESSAGES], "seq long, value binary")
    customers = spark.createDataFrame(CUSTOMERS, "_id string, customer_id string, name string, tier string")
    return settle(classify_messages(messages, customers, clock(NOW))).cache()


def test_each_message_gets_its_outcome(settled):
    got = {r["seq"]: r["outcome"] for r in settled.collect()}
    assert got == {s: o for s, _, o in MESSAGES}


def test_final_rows(settled):
    rows = {r["order_id"]: r for r in compact_changes(applied_changes(settled)).collect()}
    assert set(rows) == {f"ORDER-{i}" for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 13, 16, 20)}
    assert (rows["ORDER-1"]["status"], rows["ORDER-1"]["customer_name"]) == ("processing", "Ada Stone")
    assert (rows["ORDER-3"]["customer_name"], rows["ORDER-3"]["customer_tier"]) == ("Unknown", "Bronze")
    assert (rows["ORDER-4"]["customer_name"], rows["ORDER-4"]["customer_tier"]) == (None, None)
    assert (rows["ORDER-6"]["amount"], rows["ORDER-6"]["status"]) == (Decimal("0.00"), "unknown")
    assert (rows["ORDER-7"]["amount"], rows["ORDER-7"]["status"]) == (Decimal("10.00"), "pending")
    assert rows["ORDER-8"]["customer_id"] == "CUSTOMER-1"
    assert (rows["ORDER-8"]["customer_name"], rows["ORDER-8"]["amount"]) == ("Ben Reed", Decimal("20.00"))
    assert rows["ORDER-8"]["order_created_at"] == datetime(2024, 1, 1, 10, 0, 0)
    assert rows["ORDER-9"]["amount"] == Decimal("1.01")
    assert (rows["ORDER-13"]["status"], rows["ORDER-13"]["cdc_operation"]) == ("pending", "insert")
    assert (rows["ORDER-16"]["amount"], rows["ORDER-16"]["status"]) == (Decimal("1.00"), "shipped   ")
    assert rows["ORDER-20"]["status"] == "processing" + " " * 10
    assert rows["ORDER-20"]["amount"] == Decimal("5.00")
