"""Global ranking without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead rows are range-partitioned by the ordering, written once so
the partitioning is fixed, numbered inside each partition, and shifted by
the row count of all earlier partitions. The only data on the driver is one
count per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def global_rank(
    rows: DataFrame, order_by: list[str], staging: str, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``_rank`` 1..N by ``order_by`` (a unique ordering); return (rows, N).

    ``staging`` is a new folder where the range-partitioned rows are written.
    """
    spark = rows.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.repartitionByRange(parts, *order_by)
        .withColumn("_part", F.spark_partition_id())
        .write.mode("errorifexists")
        .parquet(staging)
    )
    placed = spark.read.parquet(staging)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["_n"])
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    ranked = (
        placed.withColumn("_local", local)
        .join(F.broadcast(offset_df), "_part")
        .withColumn("_rank", F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
    return ranked, running


def number_within(rows: DataFrame, keys: list[str], order_by: list[str], out: str, staging: str) -> DataFrame:
    """Add ``out``: 1, 2, 3 and so on per combination of ``keys``, in the order of ``order_by``.

    Rows are sorted by keys and order across tasks, so that a key with very
    many rows spreads over several. Only the first key of a task can have
    rows in earlier ones. How many is counted from one record per task.
    ``staging`` is a new folder where the sorted rows are written.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, *keys, *order_by).withColumn("_part", F.spark_partition_id()).write.parquet(staging)
    placed = spark.read.schema(T.StructType([*rows.schema, T.StructField("_part", T.IntegerType())])).parquet(staging)
    key = F.struct(*keys)
    counts = placed.groupBy("_part", key.alias("key")).agg(F.count("*").alias("n"))
    edges = counts.groupBy("_part").agg(F.min("key").alias("first"), F.max_by("n", "key").alias("n"), F.max("key").alias("last"))
    earlier, held, before = [], None, 0
    for edge in edges.orderBy("_part").collect():
        earlier.append((edge["_part"], edge["first"], before if edge["first"] == held else 0))
        before = edge["n"] + (before if edge["first"] == edge["last"] == held else 0)
        held = edge["last"]
    offsets = spark.createDataFrame(earlier, edges.select("_part", F.col("first").alias("_first"), F.lit(0).cast("long").alias("_before")).schema)
    local = F.row_number().over(Window.partitionBy("_part", *keys).orderBy(*order_by))
    offset = F.when(key.eqNullSafe(F.col("_first")), F.col("_before")).otherwise(0)
    numbered = placed.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, F.col("_local") + offset).drop("_part", "_first", "_before", "_local")
