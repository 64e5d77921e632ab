"""Warehouse table held in a relational database reached over JDBC.

A merged batch is written to a staging table with Spark's JDBC writer, then
applied by one ``MERGE`` statement in one transaction, keyed on order_id,
with the same per-side seq guards as :func:`changeyard.operators.merge.merge_orders`.
The database does the upsert, so the warehouse is never rewritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeyard.schemas import INSERT_ONLY, MUTABLE, WAREHOUSE_ORDERS

COLUMNS = WAREHOUSE_ORDERS.fieldNames()


def merge_statement(table: str, staging: str, key: str = "order_id") -> str:
    """SQL ``MERGE`` of ``staging`` into ``table`` with both seq guards.

    Mutable columns and ``_last_seq`` take the staged values only when the
    staged ``_last_seq`` is higher; insert-only columns and ``_first_seq``
    only when the staged ``_first_seq`` is lower. Ties keep stored values.
    """
    later = "s._last_seq > t._last_seq"
    earlier = "s._first_seq < t._first_seq"
    sets = [f"{c} = CASE WHEN {later} THEN s.{c} ELSE t.{c} END" for c in MUTABLE + ["_last_seq"]]
    sets += [f"{c} = CASE WHEN {earlier} THEN s.{c} ELSE t.{c} END" for c in INSERT_ONLY + ["_first_seq"]]
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(sets)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(COLUMNS)}) "
        f"VALUES ({', '.join('s.' + c for c in COLUMNS)})"
    )


def execute_in_transaction(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str]) -> None:
    """Run statements over one JDBC connection on the driver, then commit."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Stage a compacted batch and merge it into ``table``; returns the table.

    Text columns are staged as the database's default text type so that
    nulls stay nulls; the merge casts nothing.
    """
    properties = dict(properties or {})
    staging = staging or f"{table}_staging"
    batch.select(*COLUMNS).write.mode("overwrite").jdbc(url, staging, properties=properties)
    execute_in_transaction(batch.sparkSession, url, [merge_statement(table, staging)], properties)
    return batch.sparkSession.read.jdbc(url, table, properties=properties)
