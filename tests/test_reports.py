"""Reports over the topic log and the warehouse, against row-at-a-time counts."""

from __future__ import annotations

from collections import Counter

import pytest

from changeyard.jobs import reports
from tests import model

ORDER_FIELDS = ["_id", "order_id", "customer_id", "amount", "status", "created_at", "updated_at"]


@pytest.fixture(scope="module")
def classified(odd_dir):
    return model.classify(odd_dir)


@pytest.fixture(scope="module")
def applied(classified):
    return [r for r in classified if r["outcome"] == "applied"]


def test_hot_documents(spark, odd_dir, classified):
    counts = Counter(
        r["document_id"] for r in classified if "document_id" in r and r["document_id"] not in (None, "")
    )
    total = sum(counts.values())
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["document_id"], r["messages"], r["share"]) for r in reports.hot_documents(spark, odd_dir).collect()]
    assert [(d, n) for d, n, _ in got] == top
    assert all(abs(s - n / total) < 1e-12 for _, n, s in got)


def test_change_volume_by_hour(spark, odd_dir):
    want = Counter()
    for m in model.load(odd_dir, "topic_messages"):
        obj = model.parse(m["value"])
        op = model.text(obj.get("operation")) if obj is not None else None
        want[(m["ts"].replace(minute=0, second=0, microsecond=0), m["topic"], op)] += 1
    got = {
        (r["hour"], r["topic"], r["operation"]): r["messages"]
        for r in reports.change_volume_by_hour(spark, odd_dir).collect()
    }
    assert got == dict(want)


def test_late_changes(spark, odd_dir, applied):
    want = {}
    by_order: dict = {}
    for c in sorted(applied, key=lambda r: r["seq"]):
        if c["order_updated_at"] is None:
            continue
        before = by_order.get(c["order_id"])
        if before is not None and c["order_updated_at"] < before:
            want[c["seq"]] = (c["order_id"], c["order_updated_at"], before)
        by_order[c["order_id"]] = max(before, c["order_updated_at"]) if before else c["order_updated_at"]
    got = {
        r["seq"]: (r["order_id"], r["order_updated_at"], r["latest_before"])
        for r in reports.late_changes(spark, odd_dir).collect()
    }
    assert got == want


def test_unknown_fields_and_null_profile(spark, odd_dir):
    unknown = Counter()
    profile = {f: Counter() for f in ORDER_FIELDS}
    for m in model.load(odd_dir, "topic_messages"):
        if m["topic"] != "orders-cdc":
            continue
        obj = model.parse(m["value"])
        if obj is None or not isinstance(obj.get("data"), dict):
            continue
        unknown.update(k for k in obj["data"] if k not in ORDER_FIELDS)
        if obj.get("operation") in ("insert", "update"):
            for f in ORDER_FIELDS:
                d = obj["data"]
                profile[f]["absent" if f not in d else "nulls" if d[f] is None else "present"] += 1
    got = {r["field"]: r["messages"] for r in reports.unknown_payload_fields(spark, odd_dir).collect()}
    assert got == dict(unknown)
    got = {r["field"]: (r["absent"], r["nulls"], r["present"]) for r in reports.payload_null_profile(spark, odd_dir).collect()}
    assert got == {f: (c["absent"], c["nulls"], c["present"]) for f, c in profile.items()}


def test_redeliveries(spark, odd_dir):
    first: dict = {}
    want = {}
    for m in sorted(model.load(odd_dir, "topic_messages"), key=lambda m: m["seq"]):
        if not m["value"]:
            continue
        key = (m["topic"], m["value"])
        if key in first:
            want[m["seq"]] = (m["topic"], first[key])
        else:
            first[key] = m["seq"]
    got = {r["seq"]: (r["topic"], r["first_seq"]) for r in reports.dedupe_redeliveries(spark, odd_dir).collect()}
    assert got == want


def test_shared_order_ids(spark, odd_dir, applied):
    docs: dict = {}
    changes = Counter()
    for c in applied:
        changes[c["order_id"]] += 1
        if c["payload_id"] is not None:
            docs.setdefault(c["order_id"], set()).add(c["payload_id"])
    want = {k: (len(v), changes[k]) for k, v in docs.items() if len(v) > 1}
    got = {r["order_id"]: (r["documents"], r["changes"]) for r in reports.shared_order_ids(spark, odd_dir).collect()}
    assert got == want


def test_deleted_orders(spark, odd_dir, classified, applied):
    last = {}
    for r in sorted(classified, key=lambda r: r["seq"]):
        if "document_id" in r and r["document_id"] is not None:
            last[r["document_id"]] = r
    order = {}
    for c in sorted(applied, key=lambda r: r["seq"]):
        if c["document_id"] is not None:
            order[c["document_id"]] = c["order_id"]
    want = {
        d: (order[d], r["seq"]) for d, r in last.items() if r["operation"] == "delete" and d in order
    }
    got = {r["document_id"]: (r["order_id"], r["delete_seq"]) for r in reports.deleted_orders_in_warehouse(spark, odd_dir).collect()}
    assert got == want


def test_customer_switch_orders(spark, odd_dir, applied):
    first, last = {}, {}
    for c in sorted(applied, key=lambda r: r["seq"]):
        first.setdefault(c["order_id"], c)
        last[c["order_id"]] = c
    want = {
        k: (first[k]["customer_id"], last[k]["customer_id"], last[k]["customer_name"], last[k]["customer_tier"])
        for k in last
        if last[k]["customer_id"] != first[k]["customer_id"]
    }
    got = {
        r["order_id"]: (r["customer_id"], r["last_customer_id"], r["customer_name"], r["customer_tier"])
        for r in reports.customer_switch_orders(spark, odd_dir).collect()
    }
    assert got == want


def test_warehouse_reads(spark, odd_dir):
    stored = model.load(odd_dir, "warehouse_orders")
    lookup = model.first_match(model.load(odd_dir, "customer_docs"))
    want = {
        r["order_id"]: (r["customer_id"], r["customer_tier"], lookup[r["customer_id"]]["tier"])
        for r in stored
        if r["customer_id"] in lookup and r["customer_tier"] != lookup[r["customer_id"]]["tier"]
    }
    got = {r["order_id"]: (r["customer_id"], r["customer_tier"], r["current_tier"]) for r in reports.stale_tier_orders(spark, odd_dir).collect()}
    assert got == want

    summary: dict = {}
    for r in stored:
        s = summary.setdefault(r["customer_id"], [0, 0, None])
        s[0] += 1
        s[1] += r["amount"]
        if r["processed_at"] is not None and (s[2] is None or r["processed_at"] > s[2]):
            s[2] = r["processed_at"]
    got = {r["customer_id"]: [r["orders"], r["total_amount"], r["last_processed_at"]] for r in reports.customer_order_summary(spark, odd_dir).collect()}
    assert got == summary

    from datetime import datetime

    since = datetime(2024, 8, 1)
    want_ids = {r["order_id"] for r in stored if r["processed_at"] is not None and r["processed_at"] >= since}
    assert {r["order_id"] for r in reports.recently_processed_orders(spark, odd_dir).collect()} == want_ids


def test_capture_lag_quantiles_within_rank_bound(spark, odd_dir, applied):
    lags = []
    for c in applied:
        changed = c["order_updated_at"] or c["order_created_at"]
        captured = model.when(c["timestamp"])
        if changed is not None and captured is not None:
            lags.append((captured - changed).total_seconds())
    lags.sort()
    n = len(lags)
    for r in reports.capture_lag_quantiles(spark, odd_dir).collect():
        ranks = [i + 1 for i, v in enumerate(lags) if abs(v - r["lag_seconds"]) < 1e-6]
        assert ranks and min(abs(k - r["quantile"] * n) for k in ranks) <= 0.01 * n + 1


def test_quarantine_summary(spark, odd_dir, classified):
    counts = Counter(r["outcome"] for r in classified if r["outcome"] in ("malformed", "rejected"))
    rows = reports.quarantine_summary(spark, odd_dir).collect()
    assert sum(r["messages"] for r in rows if r["stage"] == "write") == counts["rejected"]
    assert sum(r["messages"] for r in rows if r["stage"] != "write") == counts["malformed"]
    seqs = {r["seq"] for r in classified if r["outcome"] in ("malformed", "rejected")}
    assert min(r["first_seq"] for r in rows) == min(seqs) and max(r["last_seq"] for r in rows) == max(seqs)


def test_warehouse_freshness(spark, odd_dir, applied):
    stored = {r["order_id"]: r["_last_seq"] for r in model.load(odd_dir, "warehouse_orders")}
    per_order: dict = {}
    for c in applied:
        per_order.setdefault(c["order_id"], []).append(c["seq"])
    want = {}
    for k, seqs in per_order.items():
        s = stored.get(k)
        pending = sum(1 for q in seqs if s is None or q > s)
        if pending:
            want[k] = (s, max(seqs), pending)
    got = {
        r["order_id"]: (r["stored_last_seq"], r["log_last_seq"], r["pending_changes"])
        for r in reports.warehouse_freshness(spark, odd_dir).collect()
    }
    assert got == want


def test_order_status_durations(spark, odd_dir, applied):
    per_order: dict = {}
    for c in applied:
        t = c["order_updated_at"] or c["order_created_at"]
        if t is not None:
            per_order.setdefault(c["order_id"], []).append((t, c["seq"], c["status"]))
    spans: dict = {}
    for changes in per_order.values():
        changes.sort(key=lambda c: c[:2])
        entered = [c for i, c in enumerate(changes) if i == 0 or changes[i - 1][2] != c[2]]
        for (t0, _, status), (t1, _, _) in zip(entered, entered[1:]):
            spans.setdefault(status, []).append((t1 - t0).total_seconds())
    rows = {r["status"]: r for r in reports.order_status_durations(spark, odd_dir).collect()}
    assert set(rows) == set(spans)
    for status, secs in spans.items():
        r = rows[status]
        assert r["spans"] == len(secs)
        assert abs(r["mean_seconds"] - sum(secs) / len(secs)) < 1e-6 * max(1.0, abs(sum(secs) / len(secs)))
        ordered = sorted(secs)
        ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - r["p50_seconds"]) < 1e-6]
        assert ranks and min(abs(k - 0.5 * len(ordered)) for k in ranks) <= 0.01 * len(ordered) + 1
