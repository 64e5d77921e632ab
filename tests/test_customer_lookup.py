"""The customer lookup when one customer places most of the orders."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changeyard.operators.enrich import enrich_orders

CUSTOMERS = [("a", "C-1", "Ann", "Gold"), ("b", "C-1", "Bo", "Silver"), ("c", "C-2", None, None)]


@pytest.fixture
def customers(spark):
    """Customer documents that are too many to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.createDataFrame(CUSTOMERS, "_id string, customer_id string, name string, tier string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def rows_per_task(rows) -> list[int]:
    return [r["count"] for r in rows.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()]


@pytest.mark.parametrize("customer_id", ["C-1", None])
def test_changes_of_one_customer_are_shared_by_several_tasks(spark, customers, customer_id):
    changes = spark.range(2000).select(F.col("id").alias("seq"), F.lit(customer_id).cast("string").alias("customer_id"))
    found = enrich_orders(changes, customers).select("seq", "customer_name", "customer_tier").localCheckpoint()
    sizes = rows_per_task(found)
    assert sum(sizes) == 2000 and max(sizes) < 1000
    values = {(r.customer_name, r.customer_tier) for r in found.collect()}
    assert values == {("Ann", "Gold") if customer_id else ("Unknown", "Bronze")}


def test_every_change_is_found_once(spark, customers):
    ids = ["C-1", "C-2", "C-3", None]
    changes = spark.createDataFrame([(i // 2, ids[i % 4]) for i in range(200)], "seq long, customer_id string")
    got = enrich_orders(changes, customers).groupBy("customer_id", "customer_name", "customer_tier").count().collect()
    unknown = ("Unknown", "Bronze", 50)
    assert {tuple(r) for r in got} == {("C-1", "Ann", "Gold", 50), ("C-2", None, None, 50), ("C-3", *unknown), (None, *unknown)}
