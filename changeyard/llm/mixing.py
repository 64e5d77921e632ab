"""Mix sources to target shares by Sainte-Laguë apportionment.

Words go to sources by highest quotients, then each source's words go to its
parts the same way, so every part has an integer quota it can fill alone.
Larger sources have more parts. A part lays its
documents end to end in a seeded order and takes its quota from the start,
repeating documents where the quota exceeds what it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.functions.ranking import global_rank
from changeyard.llm.text import documents, words, written
from changeyard.session import new_work_dir

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 17


def source_targets(totals: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source ``(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn and share
    the size of the whole corpus. No target exceeds ``most_repeats`` times its
    source; what it would exceed is shared again by weight among the others.
    """
    spark = totals.sparkSession
    ranked, n = global_rank(totals.withColumn("missing", F.col("source").isNull()), ["missing", "source"], new_work_dir(spark, "sources"))
    cycle = F.array(*[F.lit(w) for w in weights])
    ranked = ranked.withColumn("weight", F.element_at(cycle, (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int")))
    limit = most_repeats * F.col("source_size")
    level = 0.0
    while n:
        full = F.col("weight") * F.lit(level) >= limit
        left, free = ranked.agg(
            F.sum("source_size") - F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        if not free or left / free <= level:
            break
        level = left / free
    return ranked.select("source", "source_size", F.least(F.col("weight") * F.lit(level), limit.cast("double")).alias("target"))


def _seats(claims: DataFrame, votes: str, house: Column, all_votes: Column, parties: Column) -> DataFrame:
    """A row per seat a party may win or miss, with its quotient votes / (2 * seats so far + 1).

    A party wins votes * (house +- parties / 2) / all votes, rounded. The seats
    it is sure to win are only counted, as ``sure``, so there are at most a few
    rows per party however large the house is.
    """
    least = F.greatest(F.lit(0), F.floor(F.col(votes) * (house - parties / 2) / all_votes - 1)).cast("bigint")
    most = F.floor(F.col(votes) * (house + parties / 2) / all_votes + 1).cast("bigint")
    claims = claims.where(F.col(votes) > 0).withColumn("sure", least).withColumn("seat", F.explode(F.sequence(F.col("sure"), most)))
    return claims.withColumn("quotient", F.col(votes) / (2 * F.col("seat") + 1))


def source_quotas(targets: DataFrame) -> DataFrame:
    """Words of each source ``(source, quota)``: the highest quotients win one each, until the targets' sum is reached."""
    whole, sources = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    seats = _seats(targets, "target", F.lit(round(whole)), F.lit(whole), F.lit(sources))
    seats = seats.withColumns({"order": -F.col("quotient"), "missing": F.col("source").isNull()})
    ranked, _ = global_rank(seats, ["order", "missing", "source", "seat"], new_work_dir(targets.sparkSession, "source-seats"))
    sure = ranked.where("seat = sure").agg(F.coalesce(F.sum("sure"), F.lit(0))).first()[0]
    won = F.first("sure") + F.count_if(F.col("_rank") <= round(whole) - sure)
    return ranked.groupBy("source").agg(F.least(won, MOST_REPEATS * F.first("source_size")).alias("quota"))


def part_quotas(parts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Words to take from each part ``(source, part, part_size)``; its source's words go to parts by highest quotients.

    As no quota exceeds MOST_REPEATS times its source, no part gets more than that of its own size.
    """
    source = Window.partitionBy("source")
    claims = (
        parts.withColumns({"all_parts": F.sum("part_size").over(source), "n_parts": F.count("*").over(source)})
        .alias("p").join(quotas.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source"))).drop(F.col("q.source"))
    )
    seats = _seats(claims, "part_size", F.col("quota"), F.col("all_parts"), F.col("n_parts"))
    placed = seats.withColumns({
        "place": F.row_number().over(source.orderBy(F.desc("quotient"), "part", "seat")),
        "left": F.col("quota") - F.sum(F.when(F.col("seat") == F.col("sure"), F.col("sure")).otherwise(0)).over(source),
    })
    return placed.groupBy("source", "part").agg((F.first("sure") + F.count_if(F.col("place") <= F.col("left"))).alias("part_words"))


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per document: ``size`` in words, its source's size and target, and the words ``taken``.

    ``taken`` counts repeats, up to three times the size; a document at the
    end of a quota may be taken in part. Null, empty and blank texts have size
    0 and are never taken. Null is a source of its own. Equal input gives equal
    output. Other columns are left out.
    """
    docs = docs.withColumn("source", F.col("source").cast("string"))
    n_parts = docs.groupBy("source").agg(F.ceil(F.sqrt(F.count("*")) / 10).alias("n_parts"))
    sizes = docs.select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")).alias("order")
    )
    sized = written(
        sizes.alias("l").join(n_parts.alias("r"), F.col("l.source").eqNullSafe(F.col("r.source")))
        .select("l.*", F.pmod("order", "n_parts").alias("part")),
        "mixture-sizes",
    )
    parts = written(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mixture-parts")
    targets = written(source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))), "mixture-targets")
    quotas = part_quotas(parts, source_quotas(targets))

    def on(*keys: str) -> Column:
        both = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
        return both[0] if len(both) == 1 else both[0] & both[1]

    plan = (
        parts.alias("l").join(quotas.alias("r"), on("source", "part"), "left").select("l.*", F.coalesce("part_words", F.lit(0)).alias("part_words"))
        .alias("l").join(targets.alias("r"), on("source")).select("l.*", "source_size", "target")
    )
    before = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    rows = placed.alias("l").join(plan.alias("r"), on("source", "part")).select("l.*", "part_size", "part_words", "source_size", "target")
    part_size = F.greatest("part_size", F.lit(1))
    repeats = F.floor(F.col("part_words") / part_size)
    rest = F.col("part_words") - repeats * part_size - F.col("before")
    taken = repeats * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_corpus(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix as documents: each row as often as it is taken, rounded to whole copies, with all its columns.

    Rows that share an id share the number of copies of the first of them.
    """
    mix = mix_documents(docs, seed)
    copies = mix.groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")).alias("copies")).where("copies > 0")
    picked = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return picked.select("d.*", F.explode(F.sequence(F.lit(1), F.col("c.copies"))).alias("_copy")).drop("_copy")


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_documents(documents(spark, corpus_dir)).drop("source")
