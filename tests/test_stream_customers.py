"""A customer change between micro-batches reaches only orders changed later.

Customers and messages are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime

from changeyard.schemas import CUSTOMER_DOCS, TOPIC_MESSAGES
from changeyard.session import new_work_dir
from changeyard.sinks.warehouse import Warehouse
from changeyard.streaming.warehouse_stream import (
    merge_batch_function,
    run_until_done,
    start_warehouse_stream,
)

T0 = datetime(2024, 1, 1)


def _message(seq, op, order_id, status):
    data = {"order_id": order_id, "customer_id": "CUSTOMER-1", "amount": 5.0, "status": status}
    value = json.dumps({"operation": op, "timestamp": "2024-01-01T00:00:00", "data": data}).encode()
    return (seq, "orders-cdc", None, value, T0)


def test_tier_change_between_batches(spark):
    work = new_work_dir(spark, "stream-customers")
    spark.createDataFrame([_message(1, "insert", "ORDER-1", "pending"), _message(2, "insert", "ORDER-2", "pending")], TOPIC_MESSAGES).coalesce(1).write.parquet(f"{work}/feed/a")
    spark.createDataFrame([_message(3, "update", "ORDER-1", "shipped")], TOPIC_MESSAGES).coalesce(1).write.parquet(f"{work}/feed/b")
    spark.createDataFrame([("c1", "CUSTOMER-1", "Ada", "Gold", T0, None)], CUSTOMER_DOCS).write.parquet(f"{work}/customers/v1")
    spark.createDataFrame([("c1", "CUSTOMER-1", "Ada", "Diamond", T0, T0)], CUSTOMER_DOCS).write.parquet(f"{work}/customers/v2")

    current = {"path": f"{work}/customers/v1"}

    def customers(session):
        return session.read.schema(CUSTOMER_DOCS).parquet(current["path"])

    warehouse = Warehouse(spark, f"{work}/warehouse")
    merge = merge_batch_function(warehouse, customers)

    def merge_then_change_tier(batch, epoch_id):
        merge(batch, epoch_id)
        current["path"] = f"{work}/customers/v2"

    stream = spark.readStream.schema(TOPIC_MESSAGES).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true"
    ).parquet(f"{work}/feed")
    query = start_warehouse_stream(
        stream, warehouse, customers, f"{work}/checkpoint", merge_batch=merge_then_change_tier
    )
    run_until_done(query)
    rows = {r["order_id"]: (r["status"], r["customer_tier"]) for r in warehouse.visible().collect()}
    assert rows == {"ORDER-1": ("shipped", "Diamond"), "ORDER-2": ("pending", "Gold")}
