"""Merging into a stored table, and streams that must end where the backfill does."""

from __future__ import annotations

from changeyard.jobs import streams
from changeyard.jobs import warehouse as jobs
from changeyard.schemas import INSERT_ONLY, MUTABLE, WAREHOUSE_ORDERS
from tests import model

ALL = WAREHOUSE_ORDERS.fieldNames()
VISIBLE = ALL[:-2]


def _rows(df, cols=ALL):
    return {r["order_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def _merged_model(folder):
    stored = {r["order_id"]: dict(r) for r in model.load(folder, "warehouse_orders")}
    batch = model.backfill(folder)
    out = {k: dict(v) for k, v in stored.items()}
    for k, b in batch.items():
        if k not in out:
            out[k] = {c: b[c] for c in ALL}
            continue
        s = out[k]
        if b["_last_seq"] > s["_last_seq"]:
            s.update({c: b[c] for c in MUTABLE + ["processed_at", "_last_seq"] if c in b})
        if b["_first_seq"] < s["_first_seq"]:
            s.update({c: b[c] for c in INSERT_ONLY + ["_first_seq"]})
    return {k: tuple(v[c] for c in ALL) for k, v in out.items()}


def test_merge_follows_both_seq_guards(spark, small_dir):
    assert _rows(jobs.merge_orders_job(spark, small_dir)) == _merged_model(small_dir)


def test_upsert_sink_writes_the_merge(spark, small_dir):
    assert _rows(jobs.upsert_sink(spark, small_dir)) == _merged_model(small_dir)


def test_merging_the_same_batch_again_changes_nothing(spark, small_dir):
    from changeyard.jobs.common import classified_orders
    from changeyard.operators.compact import compact_changes
    from changeyard.operators.merge import merge_orders
    from changeyard.plans.warehouse import applied_changes, settle
    from changeyard.sources.tables import read_table

    batch = compact_changes(applied_changes(settle(classified_orders(spark, small_dir))))
    once = merge_orders(read_table(spark, small_dir, "warehouse_orders"), batch)
    twice = merge_orders(once, batch)
    assert _rows(once) == _rows(twice)


def test_stale_batch_keys(spark, small_dir):
    stored = {r["order_id"]: r for r in model.load(small_dir, "warehouse_orders")}
    batch = model.backfill(small_dir)
    want = {
        k: (s["_last_seq"], batch[k]["_last_seq"], batch[k]["_first_seq"] < s["_first_seq"])
        for k, s in stored.items()
        if k in batch and batch[k]["_last_seq"] <= s["_last_seq"]
    }
    got = {
        r["order_id"]: (r["stored_last_seq"], r["batch_last_seq"], r["first_side_applied"])
        for r in jobs.stale_batch_keys_job(spark, small_dir).collect()
    }
    assert got == want


def test_incremental_batches_equal_one_compaction(spark, odd_dir):
    got = _rows(jobs.incremental_merge_batches(spark, odd_dir, batches=5))
    want = {k: tuple(v[c] for c in ALL) for k, v in model.backfill(odd_dir).items()}
    assert got == want


def test_streams_end_where_the_backfill_ends(spark, odd_dir):
    want = _rows(jobs.warehouse_backfill(spark, odd_dir), VISIBLE)
    assert _rows(streams.run_warehouse_stream(spark, odd_dir), VISIBLE) == want
    assert _rows(streams.backfill_then_stream(spark, odd_dir), VISIBLE) == want


def test_stream_outcome_counts_equal_batch_counts(spark, small_dir):
    batch = {r["outcome"]: r["messages"] for r in jobs.outcome_counts(spark, small_dir).collect()}
    stream = {r["outcome"]: r["messages"] for r in streams.stream_outcome_counts(spark, small_dir).collect()}
    assert stream == batch


def test_bounded_runs_apply_the_first_messages_only(spark, small_dir):
    first = sorted(
        (m for m in model.load(small_dir, "topic_messages") if m["topic"] == "orders-cdc"),
        key=lambda m: m["seq"],
    )[:60]
    cut = first[-1]["seq"]
    applied = [
        r for r in model.classify(small_dir) if r["outcome"] == "applied" and r["seq"] <= cut
    ]
    want = {k: tuple(v[c] for c in VISIBLE) for k, v in model.compact(applied).items()}
    assert _rows(streams.bounded_warehouse_runs(spark, small_dir, n=20, runs=3), VISIBLE) == want


def test_bounded_read_continues_without_gap(spark, small_dir):
    from changeyard.operators.bounded import bounded_read
    from changeyard.sources.tables import read_topic

    topic = read_topic(spark, small_dir, ["orders-cdc"])
    first, nxt = bounded_read(topic, None, 20)
    second, _ = bounded_read(topic, nxt, 20)
    seqs = sorted(m["seq"] for m in model.load(small_dir, "topic_messages") if m["topic"] == "orders-cdc")
    assert [r["seq"] for r in first.collect()] == seqs[:20]
    assert [r["seq"] for r in second.collect()] == seqs[20:40]


def test_stream_reads_keep_every_row(spark, odd_dir):
    feed = streams.read_change_feed(spark, odd_dir)
    assert feed.count() == len(model.load(odd_dir, "change_events"))
    topic = streams.read_topic(spark, odd_dir).collect()
    want = [m for m in model.load(odd_dir, "topic_messages") if m["topic"] == "orders-cdc"]
    assert sorted((r["seq"], r["value"]) for r in topic) == sorted((m["seq"], m["value"]) for m in want)


def test_create_warehouse_is_repeatable(spark, small_dir):
    rows = jobs.create_warehouse(spark, small_dir).collect()
    stored = model.load(small_dir, "warehouse_orders")
    assert sorted(tuple(r) for r in rows) == sorted(tuple(s[c] for c in VISIBLE) for s in stored)


def test_clustered_merge_equals_the_join_merge(spark, small_dir):
    from pyspark.sql import functions as F

    from changeyard.functions.order_ids import order_bucket
    from changeyard.jobs.common import classified_orders
    from changeyard.operators.compact import compact_changes
    from changeyard.operators.merge import merge_orders, merge_orders_clustered
    from changeyard.plans.warehouse import applied_changes, settle
    from changeyard.sources.tables import read_table

    stored = read_table(spark, small_dir, "warehouse_orders")
    batch = compact_changes(applied_changes(settle(classified_orders(spark, small_dir)))).cache()
    bucket = order_bucket(F.col("order_id")).alias("_bucket")
    clustered = merge_orders_clustered(stored.select("*", bucket), batch.select("*", bucket), "_bucket")
    assert _rows(clustered.drop("_bucket")) == _rows(merge_orders(stored, batch))
    again = merge_orders_clustered(clustered, batch.select("*", bucket), "_bucket")
    assert _rows(again.drop("_bucket")) == _rows(clustered.drop("_bucket"))


def test_a_backlog_is_not_held_in_memory(spark, tmp_path, monkeypatch):
    from changeyard.schemas import TABLE_SCHEMAS

    # Changes made up for the test: an order of a known customer, then its new status.
    change = '{"operation": "%s", "data": {"_id": "d1", "order_id": "ORDER-1", "customer_id": "C-1", "amount": 5, "status": "%s"}}'
    values = [change % ("insert", "pending"), change % ("update", "shipped")]
    log = spark.createDataFrame([(i, "orders-cdc", v) for i, v in enumerate(values)], "seq long, topic string, value string")
    log = log.selectExpr("seq", "topic", "binary(null) as key", "binary(value) as value", "timestamp_ntz'2024-05-01' as ts")
    log.write.parquet(f"{tmp_path}/topic_messages.parquet")
    customer = spark.createDataFrame([("a", "C-1", "Ann", "Gold", None, None)], TABLE_SCHEMAS["customer_docs"])
    customer.write.parquet(f"{tmp_path}/customer_docs.parquet")
    held, persist = [], type(log).persist
    monkeypatch.setattr(type(log), "persist", lambda rows, *level: held.append(rows.columns) or persist(rows, *level))
    rows = streams.backfill_then_stream(spark, str(tmp_path), cut=0).collect()
    assert [(r.order_id, r.customer_name, r.status) for r in rows] == [("ORDER-1", "Ann", "shipped")]
    assert held == []
