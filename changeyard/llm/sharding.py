"""Sharding through a fixed set of virtual slots.

Records hash into a few thousand slots for good. Only the small map from
slots to shards is ever edited, so rebalancing or growing moves whole slots
and never rehashes a record. The map is versioned, so a record's place at any
earlier time can be found again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.llm.text import documents

SLOTS = 4096
SHARDS = 8


def record_size(text: Column) -> Column:
    """Bytes of a record: its UTF-8 text and a terminator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def virtual_slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of all SLOTS slots, zero where a slot is empty."""
    used = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))
    every = records.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["bytes", "n_rows"])


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``(version, virtual_slot, shard)``.

    Without a current map every slot is dealt, largest first, to the shard
    with the fewest bytes so far. With one, slots keep their shard unless it
    is gone or the shard already has its fair share from larger slots; only
    those others are dealt again. Empty slots are dealt in the same way
    but by number, so that later records find them spread evenly. Sizes are one
    row per slot, so this is at most SLOTS rows whatever the data.
    """
    sizes = sizes.withColumns({"empty": F.col("bytes") == 0, "bytes": F.greatest("bytes", F.lit(1))})
    if current is None:
        known = sizes.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        known = sizes.join(current.select("virtual_slot", "shard", "version"), "virtual_slot", "left")
        fair = F.sum("bytes").over(Window.partitionBy("empty")) / shards
        filled = F.sum("bytes").over(Window.partitionBy("empty", "shard").orderBy(F.desc("bytes"), "virtual_slot"))
        version = F.max("version").over(Window.partitionBy())
        known = known.withColumns({"filled": filled, "fair": fair, "version": version}).withColumn(
            "shard", F.when((F.col("shard") < shards) & (F.col("filled") <= F.col("fair")), F.col("shard"))
        )
    slot = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "shard")
    table = known.groupBy("empty").agg(F.array_sort(F.collect_list(slot)).alias("slots"), (F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
    bytes_kept = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate("slots", F.lit(0).cast("bigint"), lambda n, x: n + F.when(x["shard"] == s, -x["order"]).otherwise(0)),
    )
    start = F.struct(bytes_kept.alias("load"), F.array().cast("array<int>").alias("shard"))

    def deal(state: Column, x: Column) -> Column:
        target = F.coalesce(x["shard"], (F.array_position(state["load"], F.array_min(state["load"])) - 1).cast("int"))
        added = F.when(x["shard"].isNull(), -x["order"]).otherwise(F.lit(0))
        return F.struct(
            F.transform(state["load"], lambda load, s: load + F.when(s == target, added).otherwise(F.lit(0))).alias("load"),
            F.concat(state["shard"], F.array(target)).alias("shard"),
        )

    dealt = table.select("version", "slots", F.aggregate("slots", start, deal)["shard"].alias("shards"))
    return dealt.select("version", F.inline(F.arrays_zip("slots", "shards"))).select(
        "version", F.col("slots.virtual_slot").alias("virtual_slot"), F.col("shards").alias("shard")
    )


def write_slot_map(slot_map: DataFrame, folder: str) -> int:
    """Add a version of the slot map to the table in ``folder`` and return its number; a version is never replaced."""
    version = slot_map.first()["version"]
    slot_map.select("virtual_slot", "shard").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")
    return version


def read_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the slot map, the latest if none is named."""
    versions = spark.read.parquet(folder).select("version", "virtual_slot", "shard")
    return versions.where(F.col("version") == (versions.agg(F.max("version")).first()[0] if version is None else version))


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's shard and its place there (``slot``), numbered from 0 without gaps.

    A record's place is the number of records in earlier virtual slots of its
    shard plus its rank in its own slot, so no task ever sees a whole shard.
    A map without a slot that holds records is an error.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    mapped = F.coalesce("shard", F.raise_error(F.lit("the slot map lacks a slot that holds records")).cast("int"))
    placed = slot_sizes(records).where("n_rows > 0").join(slot_map, "virtual_slot", "left").withColumn("shard", mapped)
    offsets = placed.select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("first")
    )
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        records.withColumn("rank", rank)
        .join(F.broadcast(offsets), "virtual_slot")
        .withColumn("slot", (F.col("first") + F.col("rank") - 1).cast("bigint"))
        .drop("first", "rank")
    )


def document_records(docs: DataFrame, *carried: Column) -> DataFrame:
    """Id, size, text checksum and virtual slot of every document, and any ``carried`` columns."""
    return docs.select(
        *carried, "doc_id", record_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    ).withColumn("virtual_slot", virtual_slot(F.coalesce("doc_id", F.lit(-1))))


def shard_documents(docs: DataFrame, shards: int = SHARDS, slot_map: DataFrame | None = None) -> DataFrame:
    """One row per document: id, size, text checksum, virtual slot, shard and place in the shard.

    Null texts count one byte and have the checksum of an empty text. Rows with
    equal ids share a virtual slot. An empty table gives an empty result.
    Other columns of the input are left out.
    """
    records = document_records(docs)
    return place_records(records, slot_map or assign_slots(slot_sizes(records), shards))


def sharded_corpus(docs: DataFrame, shards: int = SHARDS, slot_map: DataFrame | None = None) -> DataFrame:
    """The documents with all their columns, and the ``shard`` and ``slot`` of :func:`shard_documents`.

    Columns of these two names are replaced.
    """
    records = document_records(docs, F.struct("*").alias("document"))
    placed = place_records(records, slot_map or assign_slots(slot_sizes(records), shards))
    kept = [F.col("document")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(documents(spark, corpus_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
