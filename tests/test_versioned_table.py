"""Versioned tables: whole-version reads, bucket-local merges, append-once keys.

The order and customer rows below are made up for the test.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from changeyard.functions.order_ids import buckets_for, order_bucket
from changeyard.schemas import WAREHOUSE_ORDERS
from changeyard.session import new_work_dir
from changeyard.sinks.versioned_table import AppendOnceTable
from changeyard.sinks.warehouse import Warehouse

T0 = datetime(2024, 1, 1)


def _row(order_id, status, first, last):
    return (order_id, "CUSTOMER-1", "Ada", "Gold", Decimal("1.00"), status, T0, None, T0, "insert", first, last)


def test_merge_rewrites_only_touched_buckets(spark):
    wh = Warehouse(spark, new_work_dir(spark, "buckets"))
    wh.create()
    wh.load(spark.createDataFrame(
        [_row("ORDER-1", "pending", 1, 1), _row("ORDER-2000000", "pending", 2, 2), _row("odd id", "pending", 3, 3)],
        WAREHOUSE_ORDERS,
    ))
    before = dict(wh.orders._map)
    batch = spark.createDataFrame([_row("ORDER-1", "shipped", 5, 9)], WAREHOUSE_ORDERS)
    wh.merge(batch)
    after = dict(wh.orders._map)
    assert len(before) == 3 and set(after) == set(before)
    changed = {b for b in before if before[b] != after[b]}
    assert changed == {spark.range(1).select(order_bucket(F.lit("ORDER-1"))).first()[0]}
    rows = {r["order_id"]: (r["status"], r["_first_seq"], r["_last_seq"]) for r in wh.rows().collect()}
    assert rows == {"ORDER-1": ("shipped", 1, 9), "ORDER-2000000": ("pending", 2, 2), "odd id": ("pending", 3, 3)}

    reader = Warehouse(spark, wh.location)
    assert sorted(r["order_id"] for r in reader.rows().collect()) == sorted(rows)


def test_empty_table_reads_empty(spark):
    wh = Warehouse(spark, new_work_dir(spark, "empty"))
    wh.create()
    wh.create()
    assert wh.visible().count() == 0
    assert Warehouse(spark, wh.location).orders.exists()


def test_append_once_skips_known_keys(spark):
    schema = "seq long, stage string, reason string, value binary"
    table = AppendOnceTable(spark, f"{new_work_dir(spark, 'once')}/{uuid.uuid4().hex}", spark.createDataFrame([], schema).schema, "seq")
    first = table.append(spark.createDataFrame([(1, "decode", "x", None), (2, "write", "y", None)], schema))
    again = table.append(spark.createDataFrame([(2, "write", "y", None), (3, "write", "z", None), (3, "write", "z", None)], schema))
    assert sorted(r["seq"] for r in first.collect()) == [1, 2]
    assert [r["seq"] for r in again.collect()] == [3]
    assert sorted(r["seq"] for r in table.read().collect()) == [1, 2, 3]


def test_an_unpublished_attempt_is_invisible_and_does_not_block(spark):
    wh = Warehouse(spark, new_work_dir(spark, "orphan"))
    wh.load(spark.createDataFrame([_row("ORDER-1", "pending", 1, 1)], WAREHOUSE_ORDERS))
    # data of a version 2 whose job died before publishing it
    spark.createDataFrame([_row("ORDER-9", "pending", 9, 9)], WAREHOUSE_ORDERS).write.parquet(
        f"{wh.location}/orders/versions/0000000002-deadbeef/_bucket=0"
    )
    fresh = Warehouse(spark, wh.location)
    assert [r["order_id"] for r in fresh.rows().collect()] == ["ORDER-1"]
    fresh.merge(spark.createDataFrame([_row("ORDER-2", "pending", 2, 2)], WAREHOUSE_ORDERS))
    assert sorted(r["order_id"] for r in Warehouse(spark, wh.location).rows().collect()) == ["ORDER-1", "ORDER-2"]


def test_reapplying_a_batch_changes_nothing(spark, small_dir):
    from changeyard.jobs.common import DEFAULT_CLOCK, order_messages
    from changeyard.jobs.warehouse import apply_messages
    from changeyard.sources.tables import read_collection

    work = new_work_dir(spark, "reapply")
    wh = Warehouse(spark, work)
    wh.create()
    messages = order_messages(spark, small_dir)
    customers = read_collection(spark, small_dir, "customer_docs")
    apply_messages(spark, wh, messages, customers, DEFAULT_CLOCK, f"{work}/_s/1")
    rows = sorted(tuple(r) for r in wh.rows().collect())
    bad = sorted(r["seq"] for r in wh.quarantine.read().collect())
    apply_messages(spark, wh, messages, customers, DEFAULT_CLOCK, f"{work}/_s/2")
    assert sorted(tuple(r) for r in wh.rows().collect()) == rows
    assert sorted(r["seq"] for r in wh.quarantine.read().collect()) == bad
    assert len(bad) == len(set(bad)) > 0


def test_appends_add_parts_and_overwrite_replaces_them(spark):
    from changeyard.schemas import CUSTOMER_DOCS
    from changeyard.sinks.collections import CollectionStore

    store = CollectionStore(spark, new_work_dir(spark, "store"))

    def doc(i):
        return (f"id{i}", f"CUSTOMER-{i}", "Ada", "Gold", T0, None)

    store.overwrite("customers", spark.createDataFrame([doc(1), doc(2)], CUSTOMER_DOCS))
    store.append("customers", spark.createDataFrame([doc(3)], CUSTOMER_DOCS))
    assert sorted(r["_id"] for r in store.read("customers").collect()) == ["id1", "id2", "id3"]
    assert len(store.table("customers").paths()) == 2
    fresh = CollectionStore(spark, store.root)
    assert sorted(r["_id"] for r in fresh.read("customers").collect()) == ["id1", "id2", "id3"]
    fresh.overwrite("customers", spark.createDataFrame([doc(4)], CUSTOMER_DOCS))
    assert [r["_id"] for r in CollectionStore(spark, store.root).read("customers").collect()] == ["id4"]


def test_current_version_as_a_sql_view(spark):
    wh = Warehouse(spark, new_work_dir(spark, "view"))
    wh.load(spark.createDataFrame([_row("ORDER-1", "pending", 1, 1)], WAREHOUSE_ORDERS))
    wh.register_view("orders_now")
    assert spark.sql("SELECT status FROM orders_now WHERE order_id = 'ORDER-1'").first()["status"] == "pending"
    wh.merge(spark.createDataFrame([_row("ORDER-1", "shipped", 1, 2)], WAREHOUSE_ORDERS))
    wh.register_view("orders_now")
    assert spark.sql("SELECT status FROM orders_now").first()["status"] == "shipped"


def test_only_customers_named_in_the_changes_are_looked_up(spark, small_dir):
    from changeyard.functions.conversions import clock
    from changeyard.jobs.common import order_messages
    from changeyard.jobs.warehouse import customers_named_in
    from changeyard.plans.warehouse import project_messages
    from changeyard.sources.tables import read_collection

    changes = order_messages(spark, small_dir)
    projected = project_messages(changes, clock("2025-01-01 00:00:00")).cache()
    customers = read_collection(spark, small_dir, "customer_docs")
    got = sorted(tuple(r) for r in customers_named_in(projected, customers).collect())
    named = {r["customer_id"] for r in projected.select("customer_id").collect()}
    want = sorted(tuple(r) for r in customers.collect() if r["customer_id"] in named)
    assert got == want


def test_recorded_positions_advance_across_processes(spark):
    from changeyard.sinks.warehouse import Warehouse

    location = new_work_dir(spark, "positions")
    for position in (20, 40):
        Warehouse(spark, location).record_position(position)
        assert Warehouse(spark, location).last_position() == position


def test_sql_reads_the_current_rows_from_the_catalog(spark):
    wh = Warehouse(spark, new_work_dir(spark, "catalog"))
    database = "catalog_" + wh.location[-12:]
    wh.create(database, "orders")
    count = f"SELECT count(*), count_if(status = 'shipped') FROM {database}.orders"
    assert tuple(spark.sql(count).first()) == (0, 0)
    wh.load(spark.createDataFrame([_row(f"ORDER-{i}", "pending", i, i) for i in range(9)], WAREHOUSE_ORDERS))
    assert tuple(spark.sql(count).first()) == (9, 0)
    # A later writer, which was not told of the catalog, keeps the table current too.
    later = Warehouse(spark, wh.location)
    later.merge(spark.createDataFrame([_row("ORDER-1", "shipped", 1, 20), _row("ORDER-77", "shipped", 21, 21)], WAREHOUSE_ORDERS))
    later.create(database, "orders")
    assert tuple(spark.sql(count).first()) == (10, 2)
    wh = Warehouse(spark, wh.location)
    wh.load(spark.createDataFrame([_row("ORDER-5", "pending", 1, 1)], WAREHOUSE_ORDERS))
    assert tuple(spark.sql(count).first()) == (1, 0)


def test_buckets_follow_the_number_of_changes():
    assert [buckets_for(n) for n in (0, 16_000_000, 16_000_001, 5_000_000_000)] == [16, 16, 17, 5000]
