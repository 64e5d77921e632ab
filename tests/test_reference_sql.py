"""Jobs against their reference SQL, run with DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import Row

from changeyard.jobs import capture, collections, reports, streams
from changeyard.jobs import warehouse as wh
from changeyard.jobs.reference_sql import BY_QUERY

TABLES = [
    "customer_docs",
    "order_docs",
    "topic_messages",
    "change_events",
    "warehouse_orders",
    "tier_changes",
    "order_intake",
]

JOBS = {
    "first_match": collections.first_match_job,
    "duplicate_order_ids": collections.duplicate_order_ids,
    "duplicate_customer_ids": collections.duplicate_customer_ids,
    "next_order_number": collections.next_order_number,
    "assign_order_ids": collections.assign_order_ids,
    "advance_status": collections.advance_status,
    "advance_status_rounds": collections.advance_status_rounds,
    "update_tiers": collections.update_tiers,
    "read_collection": collections.read_collection,
    "seed_collections": collections.seed_collections,
    "create_warehouse": wh.create_warehouse,
    "recently_processed_orders": reports.recently_processed_orders,
    "customer_order_summary": reports.customer_order_summary,
    "stale_tier_orders": reports.stale_tier_orders,
    "reconcile_warehouse": collections.reconcile_warehouse,
    "dedupe_change_events": capture.dedupe_change_events,
    "read_change_feed": streams.read_change_feed,
    "route_changes": capture.route_changes,
    "envelope_header": capture.envelope_header,
    "lookup_post_images": capture.lookup_post_images,
    "read_topic": streams.read_topic,
    "bounded_read": streams.bounded_read,
    "dedupe_redeliveries": reports.dedupe_redeliveries,
    "generate_orders": collections.generate_orders,
    "snapshot_bootstrap": collections.snapshot_bootstrap,
}


def _norm(v):
    if isinstance(v, Row):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and v != v:
        return "NaN"
    return v


def _key(row):
    return repr(row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_equals_reference_sql(spark, folder, con, name):
    df = JOBS[name](spark, folder)
    cols = df.columns
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=_key)
    rel = con.execute(BY_QUERY[name])
    names = [d[0] for d in rel.description]
    assert names == cols
    want = sorted((_norm(tuple(r)) for r in rel.fetchall()), key=_key)
    assert got == want
