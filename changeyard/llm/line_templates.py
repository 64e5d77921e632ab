"""Drop boilerplate lines by a tree of line templates.

A line is filed by its number of words and then by its leading words, with
words that hold a digit generalised to a wildcard if enough others remain to
tell the line by. In a leaf of the tree, words that few lines share at their
place are variable fields: they turn into wildcards, the rarest first, and each
step gives a template. A line whose template is found in many documents is
boilerplate, and goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.llm.text import chunks, documents, written

LEADING_WORDS = 3
SAME_WORDS = 0.7
MIN_DOCUMENTS = 10
CONSTANT_WORDS = 2
_LETTER = re.compile(rb"[A-Za-z\x80-\xFF]")
_DIGIT = re.compile(rb"[0-9]")
_VARIABLE = re.compile(rb"\S*[0-9]\S*")


def generalise(line: bytes) -> bytes:
    """The line's words joined by single blanks, those with a digit as ``*`` if CONSTANT_WORDS others have a letter."""
    words = line.split()
    if not _DIGIT.search(line):
        return b" ".join(words)
    constant = [w for w in words if not _VARIABLE.match(w)]
    if len(constant) < len(words) and sum(map(bool, map(_LETTER.search, constant))) >= CONSTANT_WORDS:
        return b" ".join([b"*" if _VARIABLE.match(w) else w for w in words])
    return b" ".join(words)


def template_steps(counts: np.ndarray, places: np.ndarray, n_words: int) -> Iterator[tuple[int, int]]:
    """Least count of a kept word and hash of what is kept, for every template of one line.

    ``counts`` and ``places`` describe the words that may stay, besides the
    leading ones. Words of equal count go together, and SAME_WORDS of the line stay.
    """
    order = np.argsort(counts, kind="stable")
    counts = np.append(counts[order], np.iinfo(np.int64).max)
    left = np.append(np.cumsum(places[order][::-1])[::-1], 0)
    most = LEADING_WORDS + len(places) - SAME_WORDS * n_words
    for i in range(len(counts)):
        if i > most:
            break
        if i == 0 or counts[i] > counts[i - 1]:
            yield int(counts[i]), int(left[i])


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, line)`` for every line with a word."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = [
                (doc, at, line)
                for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                for at, line in enumerate(map(generalise, (text or b"").split(b"\n")))
                if line
            ]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], ["doc_id", "at", "line"])

    return docs.mapInArrow(split, "doc_id long, at int, line binary")


def _keyed(lines: DataFrame) -> DataFrame:
    """Lines with their own hash and that of their leaf."""
    words = F.split(F.col("line").cast("string"), " ")
    leaf = F.xxhash64(F.size(words), F.array_join(F.slice(words, 1, LEADING_WORDS), " "))
    return lines.withColumns({"key": F.xxhash64("line"), "leaf": leaf})


def _with_counts(counted: DataFrame, min_documents: int) -> DataFrame:
    """Lines that share a leaf with others, with the words after the leading ones that ``min_documents`` documents may share.

    Of each such word the place in the line ``at``, the count ``n`` over the
    leaf's lines and a hash of leaf, place and word are given. Lines with too
    few of them for any template are left out.
    """
    few = F.size("docs") < min_documents
    leaves = counted.groupBy("leaf").agg(F.sum(F.size("docs")).alias("all"), F.count("*").alias("lines"), F.count_if(few).alias("open"))
    mixed = leaves.where((F.col("all") >= min_documents) & (F.col("lines") > 1) & (F.col("open") > 0)).select("leaf")
    rows = counted.join(mixed, "leaf").withColumn("words", F.split(F.col("line").cast("string"), " "))
    later = F.slice("words", LEADING_WORDS + 1, F.greatest(F.lit(0), F.size("words") - LEADING_WORDS))
    words = rows.select("key", "leaf", F.size("docs").alias("n"), F.posexplode(later).alias("at", "word"))
    words = words.select("key", "at", "n", F.xxhash64("leaf", "at", "word").alias("place"))
    shared = words.groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents)
    known = words.drop("n").join(shared, "place").groupBy("key").agg(F.collect_list(F.struct("at", "n", "place")).alias("shared"))
    found = rows.withColumn("n_words", F.size("words")).drop("words").join(known, "key", "left")
    return found.where(LEADING_WORDS + F.coalesce(F.size("shared"), F.lit(0)) >= SAME_WORDS * F.col("n_words"))


def _columns(shared: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in the line, counts and hashes of a line's shared words."""
    values = shared.values
    if values is None:
        return np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(values.field(c).to_numpy() for c in ("at", "n", "place"))


def recurring_lines(lines: DataFrame, keyed: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(key, template)`` of the generalised lines whose template occurs in ``min_documents`` documents or more.

    ``keyed`` holds the hashes of all ``lines``; only lines of leaves with
    enough of them are read as text. Equal lines are put together first, with
    no more documents than are needed to decide. Of a line's templates, the one
    with the fewest wildcards is given. Words and templates are only counted,
    never compared with each other, so a leaf may have any size.
    """
    busy = written(keyed.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"), "busy-leaves")
    found_in = _keyed(lines.where("doc_id is not null")).join(busy, "leaf").groupBy("key", "doc_id").agg(F.first("line").alias("line"), F.first("leaf").alias("leaf"))
    needed = found_in.withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy("doc_id"))).where(F.col("nth") <= min_documents)
    counted = written(needed.groupBy("key").agg(F.first("line").alias("line"), F.first("leaf").alias("leaf"), F.collect_list("doc_id").alias("docs")), "distinct-lines")
    candidates = written(_with_counts(counted, min_documents), "template-lines")

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (row, least, kept)
                for row, (shared, n_words) in enumerate(zip(batch["shared"], batch["n_words"].to_pylist()))
                for least, kept in template_steps(*_columns(shared)[1:], n_words)
            ]
            row, least, kept = (np.array(c, np.int64) for c in (zip(*rows) if rows else ((), (), ())))
            taken = batch.select(["key", "leaf", "docs"]).take(pa.array(row))
            yield pa.record_batch([*taken.columns, pa.array(least), pa.array(kept)], ["key", "leaf", "docs", "least", "kept"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for line, shared, least in zip(batch["line"].to_pylist(), batch["shared"], batch["least"].to_pylist()):
                at, n, _ = _columns(shared)
                kept = {*range(LEADING_WORDS), *(at[n >= least] + LEADING_WORDS).tolist()}
                out.append(b" ".join([w if i in kept else b"*" for i, w in enumerate(line.split(b" "))]))
            yield pa.record_batch([batch["key"], pa.array(out, pa.binary())], ["key", "template"])

    made = candidates.select("key", "leaf", "docs", "shared", "n_words").mapInArrow(steps, "key long, leaf long, docs array<long>, least long, kept long")
    made = written(made, "templates")
    in_documents = made.select("leaf", "kept", F.explode("docs").alias("doc_id")).distinct().groupBy("leaf", "kept").count()
    recurring = in_documents.where(F.col("count") >= min_documents).drop("count")
    least = made.join(recurring, ["leaf", "kept"]).groupBy("key").agg(F.min("least").alias("least"))
    alike = candidates.where(F.size("docs") < min_documents).join(least, "key").select("key", "line", "shared", "least")
    same = counted.where(F.size("docs") >= min_documents).select("key", F.col("line").alias("template"))
    return same.union(alike.mapInArrow(texts, "key long, template binary"))


def boilerplate_templates(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(template, n_documents, n_lines)`` of the templates that ``drop_boilerplate`` drops, with ``*`` for a variable word."""
    lines = _lines(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")))
    keyed = written(_keyed(lines).drop("line"), "line-keys")
    found = keyed.join(recurring_lines(lines, keyed, min_documents), "key").groupBy("template", "doc_id").agg(F.count("*").alias("n_lines"))
    report = found.groupBy("template").agg(F.count("doc_id").alias("n_documents"), F.sum("n_lines").alias("n_lines"))
    return report.withColumn("template", F.col("template").cast("string"))


def drop_boilerplate(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, text)`` per row, the text without boilerplate lines.

    Blank lines stay and are not counted. Null texts stay null. Rows that share
    a doc_id count as one document and lose the same line places. Rows without
    one are not counted and keep all their lines. Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = _lines(texts.withColumn("text", F.col("text").cast("binary")))
    keyed = written(_keyed(lines).drop("line"), "line-keys")
    drops = keyed.join(recurring_lines(lines, keyed, min_documents).select("key"), "key").groupBy("doc_id").agg(F.collect_set("at").alias("drop"))
    split = texts.join(drops, "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    at = F.coalesce("drop", F.array().cast("array<int>"))
    return split.select(
        "doc_id", F.size(F.filter(F.coalesce("lines", F.array().cast("array<string>")), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))).cast("bigint").alias("n_lines"),
        F.size(at).cast("bigint").alias("n_dropped"), F.array_join(F.filter("lines", lambda _, i: ~F.array_contains(at, i)), "\n").alias("text"),
    )


def documents_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document without the line templates that recur across documents."""
    return drop_boilerplate(documents(spark, corpus_dir))
