"""Running maximum per key that stays parallel when one key is very hot.

A window ``partitionBy(key).orderBy(seq)`` puts every row of a key in one
task; when one order carries a large share of the log, that task is the
whole job. Here the rows are cut at quantiles of their order into chunks of about
equal size, so outlying values never gather rows in one chunk: the maximum of every earlier chunk comes from a small per-chunk
aggregate, and only the rows of one chunk are ordered together.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_chunks(rows: DataFrame, order: str, chunks: int) -> DataFrame:
    """Add ``_chunk``: consecutive ranges of ``order``, each holding about equally many rows."""
    shares = [i / chunks for i in range(chunks)]
    cuts = rows.agg(F.percentile_approx(order, shares, 10 * chunks).alias("cuts")).first()["cuts"] or [0]
    splits = [-float("inf"), *sorted(set(map(float, cuts))), float("inf")]
    return Bucketizer(splits=splits, inputCol=order, outputCol="_chunk").transform(rows)


def max_before(
    rows: DataFrame, key: str, order: str, value: str, out: str, chunks: int = 1024
) -> DataFrame:
    """Add ``out``: the maximum ``value`` among rows of the same key with lower ``order``.

    ``order`` is a unique integer column. A hot key splits into up to
    ``chunks`` pieces processed by different tasks.
    """
    chunked = in_chunks(rows, order, chunks)
    per_chunk = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = per_chunk.withColumn(
        "_before_chunk",
        F.max("_chunk_max").over(
            Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_chunk_max")
    inside = F.max(value).over(
        Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        chunked.withColumn("_inside", inside)
        .join(earlier, [key, "_chunk"], "left")
        .withColumn(out, F.greatest(F.col("_inside"), F.col("_before_chunk")))
        .drop("_chunk", "_inside", "_before_chunk")
    )


def with_previous(
    rows: DataFrame,
    key: str,
    position: str,
    tiebreak: str,
    carry: list[str],
    out: str,
    chunks: int = 1024,
) -> DataFrame:
    """Add ``out``: the ``carry`` columns of the previous row of the same key.

    Rows of a key are ordered by ``position`` (an integer), then ``tiebreak``.
    Each key's rows are cut into chunks of ``position`` ranges: inside a chunk
    the previous row comes from a window over that chunk only, and the first
    row of a chunk takes the last row of the nearest earlier chunk holding
    the key, found from one aggregated row per (key, chunk). A hot key thus
    spreads over up to ``chunks`` tasks. ``out`` is null for a key's first row.
    """
    chunked = in_chunks(rows, position, chunks).withColumn("_fields", F.struct(*[F.col(c) for c in carry]))
    inside = F.lag("_fields").over(Window.partitionBy(key, "_chunk").orderBy(position, tiebreak))
    last_per_chunk = chunked.groupBy(key, "_chunk").agg(
        F.max_by("_fields", F.struct(position, tiebreak)).alias("_last")
    )
    before_chunk = last_per_chunk.select(
        key,
        "_chunk",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_before_chunk"),
    )
    return (
        chunked.withColumn("_inside", inside)
        .join(before_chunk, [key, "_chunk"], "left")
        .withColumn(out, F.coalesce(F.col("_inside"), F.col("_before_chunk")))
        .drop("_chunk", "_fields", "_inside", "_before_chunk")
    )
