"""The source collections held as versioned Parquet tables (one per collection)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeyard.schemas import CUSTOMER_DOCS, ORDER_DOCS
from changeyard.sinks.versioned_table import VersionedTable

COLLECTION_SCHEMAS = {"customers": CUSTOMER_DOCS, "orders": ORDER_DOCS}


class CollectionStore:
    """Document collections under ``root``; each write publishes a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", COLLECTION_SCHEMAS[name], "_id")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def overwrite(self, name: str, documents: DataFrame) -> int:
        """Replace the whole collection; no earlier document survives."""
        return self.table(name).commit(documents)

    def append(self, name: str, documents: DataFrame) -> int:
        """Add documents to the collection; only the new documents are written."""
        return self.table(name).append(documents)
