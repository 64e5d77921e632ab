"""Remove passages that occur earlier in the corpus, by relative Lempel-Ziv factors.

The corpus is its own reference. Its phrases of twenty words are indexed in
blocks by content, each with its first occurrence. A document is factored
against every block that holds one of its phrases: consecutive phrases with an
earlier occurrence grow one factor, and both ends of a factor are exact, since
the phrases across them are looked up as well.

Only text around repeated anchors is looked up. Anchors are ten-word samples
chosen by content so that every phrase holds at least one, and equal phrases
hold equal ones; a phrase whose anchors occur once cannot be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.text import chunks, documents, window_hashes, word_hashes, written

PHRASE = 20
ANCHOR = 10
_SPAN = PHRASE - ANCHOR + 1


def anchor_starts(anchors: np.ndarray) -> np.ndarray:
    """Places of the smallest anchor hash in every phrase."""
    n = len(anchors) - _SPAN + 1
    if n < 1:
        return np.empty(0, np.int64)
    smallest = anchors[:n].copy()
    for k in range(1, _SPAN):
        np.minimum(smallest, anchors[k : k + n], out=smallest)
    chosen = np.zeros(len(anchors), bool)
    for k in range(_SPAN):
        chosen[k : k + n] |= anchors[k : k + n] == smallest
    return np.flatnonzero(chosen)


def _deal(to: np.ndarray, name: str, **columns: np.ndarray) -> pa.Table:
    """Rows of packed columns, one for each value of ``to``."""
    order = np.argsort(to, kind="stable")
    used, starts = np.unique(to[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(used) else []
    return pa.table({name: pa.array(used, pa.int64())} | {c: pa.array([v[p].tobytes() for p in parts], pa.binary()) for c, v in columns.items()})


def _read(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table[name].to_pylist() if x), kind)


def _ordered(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by hash, document and place; and whether each is the first occurrence of its hash."""
    order = np.lexsort((at, doc, hashes))
    hashes, doc, at = hashes[order], doc[order], at[order]
    new = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (doc == doc[first]) & (at == at[first])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` per row: its words outside repeated passages.

    A word goes if any twenty consecutive words around it also start earlier:
    in a document with a smaller doc_id, or earlier in the same one. What is
    repeated is judged on the input. Kept words are joined by one blank. Null
    texts have no words and give an empty text. Rows that share a doc_id are
    taken for copies of one document. Rows without one are compared with none
    and keep all their words. Other columns are left out.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) | 1
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    blocks = texts.withColumn("block", F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(n)))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = [(t or b"").split() for t in batch["text"].to_pylist()]
            hashes = window_hashes(word_hashes([w for doc in words for w in doc]), ANCHOR)
            at, ends = anchor_starts(hashes), np.cumsum([len(w) for w in words])
            row = np.searchsorted(ends, at, "right")
            doc, start = batch["doc_id"].to_numpy()[row], at - (ends[row] - [len(words[r]) for r in row])
            found = hashes[at]
            dealt = _deal((found >> np.uint64(32)) % np.uint64(n), "part", hash=found.astype(np.uint32), doc=doc, at=start.astype(np.int32))
            yield from dealt.to_batches()

    def repeated(table: pa.Table) -> pa.Table:
        hashes, doc, at = _read(table, "hash", np.uint32), _read(table, "doc", np.int64), _read(table, "at", np.int32)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        return _deal(doc[again] % n, "block", doc=doc[again], at=at[again])

    def phrases(docs: pa.Table, marks: pa.Table) -> pa.Table:
        marked, at = _read(marks, "doc", np.int64), _read(marks, "at", np.int32)
        order = np.argsort(marked, kind="stable")
        marked, at = marked[order], at[order]
        found = []
        for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"]):
            own = [] if doc is None else at[np.searchsorted(marked, doc) : np.searchsorted(marked, doc, "right")]
            if len(own):
                hashes = window_hashes(word_hashes((text.as_py() or b"").split()), PHRASE)
                near = np.zeros(len(hashes) + _SPAN, bool)
                for k in range(_SPAN):
                    near[np.clip(own - k, 0, len(hashes))] = True
                starts = np.flatnonzero(near[: len(hashes)])
                found.append((hashes[starts], np.full(len(starts), doc), starts.astype(np.int32)))
        hashes, doc, at = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, t) for t in (np.uint64, np.int64, np.int32))
        order, first = _ordered(hashes, doc, at)
        index, known = order[first], order[~first]
        dealt = _deal(hashes[index] % np.uint64(n), "part", hash=hashes[index], doc=doc[index], at=at[index])
        local = _deal(doc[known] % n, "block", doc=doc[known], at=at[known])
        return pa.concat_tables([dealt.append_column("block", pa.nulls(len(dealt), pa.int64())), local], promote_options="default").select(["part", "block", "hash", "doc", "at"])

    def look_up(table: pa.Table) -> pa.Table:
        hashes, doc, at = _read(table, "hash", np.uint64), _read(table, "doc", np.int64), _read(table, "at", np.int32)
        order, first = _ordered(hashes, doc, at)
        later = order[~first]
        return _deal(doc[later] % n, "block", doc=doc[later], at=at[later])

    def cut(docs: pa.Table, factors: pa.Table) -> pa.Table:
        doc_of, at = _read(factors, "doc", np.int64), _read(factors, "at", np.int32)
        order = np.argsort(doc_of, kind="stable")
        doc_of, at = doc_of[order], at[order]
        n_words, n_removed, kept = [], [], []
        for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"]):
            words = (text.as_py() or b"").split()
            own = at[:0] if doc is None else at[np.searchsorted(doc_of, doc) : np.searchsorted(doc_of, doc, "right")]
            own = own[own <= len(words) - PHRASE]
            if len(own):
                edges = np.bincount(own, minlength=len(words) + 1) - np.bincount(own + PHRASE, minlength=len(words) + 1)
                left = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
            else:
                left = words
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.binary())})

    packed = "doc binary, at binary"
    marks = texts.where("doc_id is not null").mapInArrow(anchors, f"part long, hash binary, {packed}").groupBy("part").applyInArrow(repeated, f"block long, {packed}")
    near = written(
        blocks.groupBy("block").cogroup(written(marks, "repeated-anchors").groupBy("block")).applyInArrow(phrases, f"part long, block long, hash binary, {packed}"),
        "phrases",
    )
    factors = near.where("part is not null").groupBy("part").applyInArrow(look_up, f"block long, {packed}")
    factors = written(factors.union(near.where("part is null").select("block", "doc", "at")), "factors")
    kept = blocks.groupBy("block").cogroup(factors.groupBy("block")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, text binary")
    return kept.withColumn("text", F.col("text").cast("string"))


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of every document once passages seen earlier are removed."""
    kept = remove_repeated_passages(documents(spark, corpus_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
