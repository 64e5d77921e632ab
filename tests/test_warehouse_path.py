"""The topic-to-warehouse jobs against the row-at-a-time model."""

from __future__ import annotations

import pytest

from changeyard.jobs import warehouse as jobs
from tests import model

VISIBLE = [
    "order_id",
    "customer_id",
    "customer_name",
    "customer_tier",
    "amount",
    "status",
    "order_created_at",
    "order_updated_at",
    "processed_at",
    "cdc_operation",
]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def classified(folder):
    return model.classify(folder)


def test_outcomes_match_model(spark, folder, classified):
    got = {r["seq"]: r["outcome"] for r in jobs.message_outcomes(spark, folder).collect()}
    want = {r["seq"]: r["outcome"] for r in classified}
    assert got == want


def test_outcome_counts_add_up(spark, folder, classified):
    got = {r["outcome"]: r["messages"] for r in jobs.outcome_counts(spark, folder).collect()}
    assert sum(got.values()) == len(classified)


def test_backfill_matches_model(spark, folder):
    got = {r["order_id"]: tuple(r) for r in jobs.warehouse_backfill(spark, folder).collect()}
    want = {k: tuple(v[c] for c in VISIBLE) for k, v in model.backfill(folder).items()}
    assert got.keys() == want.keys()
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs, diffs[:5]


def test_compact_changes_matches_model(spark, folder):
    cols = ["order_id", "_first_seq", "_last_seq", "changes", "customer_id", "amount", "status"]
    got = {r["order_id"]: tuple(r[c] for c in cols) for r in jobs.compact_changes_job(spark, folder).collect()}
    want = {k: tuple(v[c] for c in cols) for k, v in model.backfill(folder).items()}
    assert got == want


def test_projected_texts_keep_numbers_as_written(spark, folder, classified):
    got = {r["seq"]: r["amount"] for r in jobs.project_orders(spark, folder).collect()}
    want = {r["seq"]: r["amount_text"] for r in classified if "amount_text" in r}
    assert got == want


def test_rejects_hold_bad_messages_with_bytes(spark, folder, classified):
    got = {r["seq"]: (r["stage"], r["value"]) for r in jobs.split_rejects_job(spark, folder).collect()}
    want = {r["seq"]: r["value"] for r in classified if r["outcome"] in ("malformed", "rejected")}
    assert {k: v[1] for k, v in got.items()} == want
    assert all(stage in ("decode", "enrich", "write") for stage, _ in got.values())
