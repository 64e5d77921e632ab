"""Collection jobs: order numbers, ids, status and tier updates, checks."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from changeyard.functions.conversions import clock
from changeyard.jobs import collections as jobs
from changeyard.operators import collections as ops
from tests import model

NOW = datetime(2025, 1, 1)


def _number(order_id):
    if order_id is None:
        return None
    m = re.match(r"^[^-]*-([0-9]+)(-|$)", order_id)
    return int(m.group(1)) if m else None


@pytest.mark.parametrize(
    "ids,expected",
    [
        ([], 100000),
        (["ORDER-", "ORD_7", None, "ORDER-12a"], 100000),
        (["ORDER-99", "ORDER-150"], 151),
        (["ORDER-9-B", "order-5", " ORDER-5"], 10),
    ],
)
def test_next_order_number_rules(spark, ids, expected):
    df = spark.createDataFrame([(i,) for i in ids], "order_id string")
    assert ops.next_order_number(df).first()["next_number"] == expected


def test_assigned_ids_are_consecutive(spark, odd_dir):
    docs = model.load(odd_dir, "order_docs")
    numbers = [n for n in (_number(d["order_id"]) for d in docs) if n is not None]
    start = max(numbers) + 1 if numbers else 100000
    intake = {r["intake_id"]: r for r in model.load(odd_dir, "order_intake")}
    ordered = sorted(intake.values(), key=lambda r: (r["created_at"], r["intake_id"]))
    want = {r["intake_id"]: f"ORDER-{start + i}" for i, r in enumerate(ordered)}
    got = {r["intake_id"]: r["order_id"] for r in jobs.assign_order_ids(spark, odd_dir).collect()}
    assert got == want


def test_generated_documents_get_new_ids(spark, small_dir):
    rows = jobs.generate_orders(spark, small_dir).collect()
    intake = {r["intake_id"] for r in model.load(small_dir, "order_intake")}
    assert {r["intake_id"] for r in rows} == intake and len(rows) == len(intake)


@pytest.mark.parametrize("rounds", [1, 2])
def test_advance_status(spark, odd_dir, rounds):
    flow = ["pending", "processing", "shipped", "delivered"]
    got = {r["_id"]: (r["status"], r["updated_at"]) for r in jobs.advance_status(spark, odd_dir, rounds=rounds).collect()}
    for d in model.load(odd_dir, "order_docs"):
        if d["status"] in flow[:3]:
            want = (flow[min(flow.index(d["status"]) + rounds, 3)], NOW)
        else:
            want = (d["status"], d["updated_at"])
        assert got[d["_id"]] == want


def test_update_tiers(spark, odd_dir):
    customers = {c["_id"]: dict(c) for c in model.load(odd_dir, "customer_docs")}
    requests = sorted(model.load(odd_dir, "tier_changes"), key=lambda r: (r["requested_at"], r["change_id"]))
    want = {k: dict(v) for k, v in customers.items()}
    changed = set()
    for r in requests:
        c = want.get(r["customer_doc_id"])
        if c is None:
            continue
        if r["new_tier"] != customers[r["customer_doc_id"]]["tier"]:
            changed.add(r["customer_doc_id"])
        c["tier"] = r["new_tier"]
    for k in changed:
        want[k]["updated_at"] = NOW
    got = {r["_id"]: r.asDict() for r in jobs.update_tiers(spark, odd_dir).collect()}
    assert got == want


def test_duplicates(spark, odd_dir):
    for job, table, key in (
        (jobs.duplicate_order_ids, "order_docs", "order_id"),
        (jobs.duplicate_customer_ids, "customer_docs", "customer_id"),
    ):
        groups: dict = {}
        for d in model.load(odd_dir, table):
            if d[key] is not None:
                groups.setdefault(d[key], []).append(d["_id"])
        want = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) > 1}
        got = {r[key]: (r["documents"], r["first_id"], r["last_id"]) for r in job(spark, odd_dir).collect()}
        assert got == want


def _cents(x):
    if x is None or x != x or x in (float("inf"), float("-inf")):
        return None
    return model.money(repr(x))


def test_snapshot_bootstrap(spark, odd_dir):
    lookup = model.first_match(model.load(odd_dir, "customer_docs"))
    docs = model.load(odd_dir, "order_docs")
    docs.sort(key=lambda d: (d["created_at"] is not None, d["created_at"] or datetime.min, d["_id"]))
    valid = []
    for i, d in enumerate(docs):
        match = lookup.get(d["customer_id"])
        c = {
            "seq": i,
            "order_id": d["order_id"],
            "customer_id": d["customer_id"],
            "customer_name": match["name"] if match else "Unknown",
            "customer_tier": match["tier"] if match else "Bronze",
            "status": d["status"],
            "cdc_operation": "insert",
            "amount": _cents(d["amount"]),
            "order_created_at": d["created_at"],
            "order_updated_at": d["updated_at"],
        }
        ok = all(c[k] is not None for k in ("order_id", "customer_id", "status", "amount"))
        for name, n in model.LIMITS.items():
            c[name], fits = model.fit(c[name], n)
            ok = ok and fits
        if ok:
            valid.append(c)
    want = {k: tuple(v[c] for c in model.MUTABLE + ["customer_id", "order_created_at"]) for k, v in model.compact(valid).items()}
    got = {
        r["order_id"]: tuple(r[c] for c in model.MUTABLE + ["customer_id", "order_created_at"])
        for r in jobs.snapshot_bootstrap(spark, odd_dir).collect()
    }
    assert got == want


def test_reconcile(spark, odd_dir):
    wh = {r["order_id"]: r for r in model.load(odd_dir, "warehouse_orders")}
    groups: dict = {}
    for d in model.load(odd_dir, "order_docs"):
        if d["order_id"] is not None:
            groups.setdefault(d["order_id"], []).append(d)
    want = set()
    for k, ds in groups.items():
        if k not in wh:
            want.add((k, "missing_in_warehouse"))
        elif len(ds) > 1:
            want.add((k, "duplicate_in_source"))
        else:
            if ds[0]["status"] != wh[k]["status"]:
                want.add((k, "status_differs"))
            cents = _cents(ds[0]["amount"])
            if cents is None or cents != wh[k]["amount"]:
                want.add((k, "amount_differs"))
    want |= {(k, "missing_in_source") for k in wh if k not in groups}
    got = {(r["order_id"], r["issue"]) for r in jobs.reconcile_warehouse(spark, odd_dir).collect()}
    assert got == want


def test_customer_dimension_from_changes(spark, odd_dir):
    current = {c["_id"]: dict(c) for c in model.load(odd_dir, "customer_docs")}
    latest: dict = {}
    for m in sorted(model.load(odd_dir, "topic_messages"), key=lambda m: m["seq"]):
        if m["topic"] != "customers-cdc":
            continue
        obj = model.parse(m["value"])
        if obj is None or obj.get("operation") not in ("insert", "update"):
            continue
        data = obj.get("data")
        if not isinstance(data, dict) or data.get("_id") is None:
            continue
        latest[model.text(data["_id"])] = {
            "_id": model.text(data["_id"]),
            "customer_id": model.text(data.get("customer_id")),
            "name": model.text(data.get("name")),
            "tier": model.text(data.get("tier")),
            "created_at": model.when(model.text(data.get("created_at"))),
            "updated_at": model.when(model.text(data.get("updated_at"))),
        }
    want = {**current, **latest}
    got = {r["_id"]: r.asDict() for r in jobs.customer_dimension_from_changes(spark, odd_dir).collect()}
    assert got == want


def test_seed_counts(spark, odd_dir):
    got = {r["collection"]: r["documents"] for r in jobs.seed_collections(spark, odd_dir).collect()}
    assert got == {
        "customers": len(model.load(odd_dir, "customer_docs")),
        "orders": len(model.load(odd_dir, "order_docs")),
    }


def test_clock_is_time_zone_free(spark):
    assert spark.range(1).select(clock("2025-01-01 00:00:00").alias("t")).first()["t"] == NOW
