"""The warehouse: a keyed orders table, its quarantine, and its read positions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard.functions.order_ids import DEFAULT_BUCKETS, order_bucket
from changeyard.operators.merge import merge_orders_clustered
from changeyard.schemas import QUARANTINE, WAREHOUSE_VISIBLE, warehouse_schema
from changeyard.sinks.versioned_table import AppendOnceTable, CatalogTable, VersionedTable, existing_table

POSITIONS = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("position", T.LongType()),
    ]
)

# Warehouse table definition: VARCHAR limits and NOT NULL columns are
# declared for readers of the catalog; the jobs check them before writing.
ORDERS_DDL = """
    order_id VARCHAR(50) NOT NULL,
    customer_id VARCHAR(50) NOT NULL,
    customer_name VARCHAR(255),
    customer_tier VARCHAR(20),
    amount DECIMAL(10,2) NOT NULL,
    status VARCHAR(20) NOT NULL,
    order_created_at TIMESTAMP_NTZ,
    order_updated_at TIMESTAMP_NTZ,
    processed_at TIMESTAMP_NTZ,
    cdc_operation VARCHAR(20),
    _first_seq {position} NOT NULL,
    _last_seq {position} NOT NULL
"""


class Warehouse:
    """Tables of one warehouse under ``location``.

    ``orders`` is versioned by hash bucket of the order id; ``quarantine``
    holds each malformed or rejected message once; ``positions`` records
    the last log position each run applied. A new warehouse gets ``buckets``
    buckets (see ``buckets_for``). With ``by_capture`` its rows remember
    their changes by capture order instead of ``seq``, for topics whose
    partitions don't keep an order's changes in sequence. Both settings are
    recorded and hold from then on.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS, by_capture: bool = False):
        self.spark = spark
        self.location = location.rstrip("/")
        recorded = existing_table(spark, f"{self.location}/buckets", "buckets int, by_capture boolean")
        if recorded is None:
            settings = spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(by_capture).alias("by_capture"))
            settings.write.parquet(f"{self.location}/buckets")
        else:
            buckets, by_capture = recorded.first()
        self.by_capture = bool(by_capture)
        self.orders = VersionedTable(
            spark, f"{self.location}/orders", warehouse_schema(self.by_capture), "order_id",
            bucket_of=lambda order_id: order_bucket(order_id, buckets),
        )
        self.quarantine = AppendOnceTable(spark, f"{self.location}/quarantine", QUARANTINE, "seq")
        self.positions = AppendOnceTable(spark, f"{self.location}/positions", POSITIONS, "run")
        self.catalog = CatalogTable(spark, self.orders, f"{self.location}/catalog")

    def create(self, database: str | None = None, table: str | None = None) -> None:
        """Create the database and the orders table when missing; repeatable.

        An existing table keeps its rows. With ``database`` and ``table`` it is
        also declared in the catalog (types, lengths, NOT NULL columns), where
        SQL reads its current rows from then on, also after later merges.
        """
        if not self.orders.exists():
            self.orders.create_empty()
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if database and table:
            self.catalog.declare(f"`{database}`.`{table}`", ORDERS_DDL.format(position=self.orders.schema["_last_seq"].dataType.simpleString()))

    def rows(self) -> DataFrame:
        """Stored rows, hidden seq columns included."""
        return self.orders.read()

    def visible(self) -> DataFrame:
        """Stored rows without the hidden seq columns."""
        return self.orders.read().select(*WAREHOUSE_VISIBLE)

    def register_view(self, name: str = "warehouse_orders") -> DataFrame:
        """Expose the current version's visible rows to SQL as a temporary view.

        The view is fixed to the version current when it is registered;
        register it again after a merge to see the new version.
        """
        rows = self.visible()
        rows.createOrReplaceTempView(name)
        return rows

    def load(self, rows: DataFrame) -> int:
        """Replace the table with ``rows`` (warehouse rows with hidden seqs)."""
        version = self.orders.commit(rows)
        self.catalog.publish()
        return version

    def touched_buckets(self, changes: DataFrame) -> list[int]:
        """Buckets holding the order ids of ``changes`` (at most one row per bucket)."""
        bucket = self.orders.bucket_column(F.col("order_id"))
        return [int(r[0]) for r in changes.select(bucket).distinct().collect()]

    def merge(self, batch: DataFrame, touched: list[int] | None = None) -> DataFrame:
        """Merge a compacted batch and publish the result as a new version.

        Only the buckets holding the batch's keys are read, merged and
        rewritten (one shuffle, by bucket, shared by the merge and the
        write); every other bucket stays in place. ``touched`` lists those
        buckets when the caller knows them (from the changes the batch was
        compacted from); otherwise the batch is staged once to find them.
        """
        if touched is None:
            staged = f"{self.location}/_staging/merge-{uuid.uuid4().hex}"
            batch.write.mode("errorifexists").parquet(staged)
            batch = self.spark.read.parquet(staged)
            touched = self.touched_buckets(batch)
        if touched:
            bucket = self.orders.bucket_column(F.col("order_id")).alias("_bucket")
            stored = self.orders.read(touched).select("*", bucket)
            merged = merge_orders_clustered(stored, batch.select("*", bucket), "_bucket")
            self.orders.commit(merged, replace=False, clustered=True)
            self.catalog.publish()
        return self.rows()

    def set_aside(self, rejects: DataFrame, stable: bool = False) -> DataFrame:
        """Quarantine rejects, each message once across reruns and restarts.

        ``stable`` rejects come from an already written copy with one row per
        seq, so they are appended without staging them again.
        """
        if self.by_capture:
            rejects = rejects.withColumn("seq", F.col("seq.pos"))
        return self.quarantine.append(rejects, stable=stable)

    def last_position(self) -> int | None:
        row = self.positions.read().agg(F.max("position").alias("p")).first()
        return None if row is None or row["p"] is None else int(row["p"])

    def record_position(self, position: int) -> None:
        """Record where a run stopped; runs are numbered on across processes."""
        last = self.positions.read().agg(F.max("run").alias("run")).first()["run"]
        self.positions.append(self.spark.createDataFrame([(0 if last is None else last + 1, position)], POSITIONS))
