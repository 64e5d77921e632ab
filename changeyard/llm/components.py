"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.text import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: link a node's larger
    neighbours, then its smaller ones, to the smallest of them all. The number
    of links never grows, and a node with many neighbours is first reduced to
    their minimum.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        links = written(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if last == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    both = links.union(links.select("b", "a")) if larger else links
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    ends = both.join(smallest, "a")
    moved = ends.where("b > a") if larger else ends.where("b <> m")
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()
