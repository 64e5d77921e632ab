"""Updates of warehouse rows by customer, though the table is stored by order.

Two small tables beside the warehouse make this possible. An index lists which
customers have orders in which bucket. It is brought up to date from the
buckets that changed since it was last used, so order merges don't pay for
it. A second table holds the latest change of each customer, so that a late
older change never undoes a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.functions.order_ids import order_bucket
from changeyard.operators.customers import latest_per_customer
from changeyard.sinks.versioned_table import VersionedTable, existing_table
from changeyard.sinks.warehouse import Warehouse

INDEX = "customer_id string, folder string, bucket long"
LATEST_BUCKETS = 64


class CustomerRows:
    """The rows of one warehouse, found and updated by ``customer_id``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.index = f"{warehouse.location}/customer_index"
        schema = self.spark.createDataFrame([], "customer_id string, seq long, customer_name string, customer_tier string").schema
        self.latest = VersionedTable(
            self.spark, f"{warehouse.location}/customer_changes", schema, "customer_id",
            bucket_of=lambda customer_id: order_bucket(customer_id, LATEST_BUCKETS),
        )

    def buckets_of(self, customers: DataFrame) -> list[int]:
        """Buckets that hold orders of the given customers."""
        orders = self.warehouse.orders
        folders = self.spark.createDataFrame(list(orders.bucket_paths().items()), "bucket long, folder string")
        known = existing_table(self.spark, self.index, INDEX)
        if known is None:
            known = self.spark.createDataFrame([], INDEX)
        unknown = [row.bucket for row in folders.join(known.select("bucket", "folder").distinct(), ["bucket", "folder"], "left_anti").collect()]
        if unknown:
            rows = orders.read(unknown).select("customer_id", orders.bucket_column(F.col("order_id")).alias("bucket")).distinct()
            rows.join(F.broadcast(folders), "bucket").select("customer_id", "folder", "bucket").write.mode("append").parquet(self.index)
            known = self.spark.read.schema(INDEX).parquet(self.index)
        current = known.join(F.broadcast(folders), ["bucket", "folder"])
        return [row.bucket for row in current.join(customers, "customer_id", "left_semi").select("bucket").distinct().collect()]

    def apply(self, changes: DataFrame) -> None:
        """Carry customer changes into the rows whose last order change is older; repeatable and in any order."""
        batch = latest_per_customer(changes).persist()
        try:
            bucket = self.latest.bucket_column().alias("_bucket")
            touched = [row[0] for row in batch.select(bucket).distinct().collect()]
            if not touched:
                return
            newest = latest_per_customer(self.latest.read(touched).unionByName(batch)).persist()
            named = newest.join(batch.select("customer_id"), "customer_id", "left_semi")
            self._update(named)
            # Recorded last: a batch that is replayed after a crash updates the same rows again.
            self.latest.commit(newest, replace=False)
            newest.unpersist()
        finally:
            batch.unpersist()

    def _update(self, newest: DataFrame) -> None:
        orders = self.warehouse.orders
        touched = self.buckets_of(newest)
        if not touched:
            return
        stored = orders.read(touched)
        change = newest.select("customer_id", F.struct("seq", "customer_name", "customer_tier").alias("change"))
        newer = F.coalesce(F.col("change.seq") > F.col("_last_seq"), F.lit(False))
        rows = stored.join(change, "customer_id", "left").withColumns(
            {name: F.when(newer, F.col(f"change.{name}")).otherwise(F.col(name)) for name in ("customer_name", "customer_tier")}
        )
        orders.commit(rows.select(*stored.columns), replace=False)
        self.warehouse.catalog.publish()
