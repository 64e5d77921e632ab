"""Customer changes carried into stored orders. The rows written here are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from changeyard.jobs import streams
from changeyard.schemas import WAREHOUSE_ORDERS, WAREHOUSE_VISIBLE
from changeyard.session import new_work_dir
from changeyard.sinks.customer_rows import CustomerRows
from changeyard.sinks.warehouse import Warehouse
from tests import model

CHANGE = "seq long, customer_id string, customer_name string, customer_tier string"


def carried(stored: list[dict], changes: list[tuple]) -> set[tuple]:
    latest = {customer: (seq, name, tier) for seq, customer, name, tier in sorted(changes, key=lambda c: c[0])}
    rows = set()
    for row in stored:
        seq, name, tier = latest.get(row["customer_id"], (-1, None, None))
        if seq > row["_last_seq"]:
            row = row | {"customer_name": name, "customer_tier": tier}
        rows.add(tuple(row[c] for c in WAREHOUSE_VISIBLE))
    return rows


def test_stream_updates_every_order_of_a_customer(spark, small_dir):
    stored = model.load(small_dir, "warehouse_orders")
    want = carried(stored, model.customer_changes(small_dir))
    assert {tuple(r) for r in streams.stream_customer_changes(spark, small_dir).collect()} == want
    assert want != {tuple(row[c] for c in WAREHOUSE_VISIBLE) for row in stored}


def test_batches_in_any_order_and_again_give_the_same_rows(spark):
    rng, t0 = random.Random(4), datetime(2024, 1, 1)
    stored = [
        dict(zip(WAREHOUSE_ORDERS.names, (f"ORDER-{i}", f"CUSTOMER-{rng.randrange(8)}", "Ada", None, Decimal("1.00"), "pending", t0, None, t0, "insert", i, rng.randrange(100))))
        for i in range(40)
    ]
    changes = [(seq, f"CUSTOMER-{rng.randrange(12)}", rng.choice(["Bo", None, "Cy"]), f"tier {seq}") for seq in range(30, 90, 5)]
    warehouse = Warehouse(spark, new_work_dir(spark, "customers"))
    warehouse.load(spark.createDataFrame([tuple(row.values()) for row in stored], WAREHOUSE_ORDERS))
    batches = [changes[6:], changes[:6], [], changes[6:]]
    for batch in batches:
        CustomerRows(warehouse).apply(spark.createDataFrame(batch, CHANGE))
    assert {tuple(r) for r in warehouse.visible().collect()} == carried(stored, changes)
    assert warehouse.rows().select("_last_seq").agg(F.sum("_last_seq")).first()[0] == sum(row["_last_seq"] for row in stored)


def test_only_buckets_with_the_customers_orders_are_rewritten(spark):
    t0 = datetime(2024, 1, 1)
    rows = [(f"ORDER-{i}", f"CUSTOMER-{i}", "Ada", "Gold", Decimal("1.00"), "pending", t0, None, t0, "insert", i, i) for i in range(30)]
    warehouse = Warehouse(spark, new_work_dir(spark, "customers"))
    warehouse.load(spark.createDataFrame(rows, WAREHOUSE_ORDERS))
    before = warehouse.orders.bucket_paths()
    CustomerRows(warehouse).apply(spark.createDataFrame([(99, "CUSTOMER-7", "Bo", "Silver"), (99, "nobody", "Bo", "Silver")], CHANGE))
    after = warehouse.orders.bucket_paths()
    assert before.keys() == after.keys()
    assert len([b for b in before if before[b] != after[b]]) == 1
