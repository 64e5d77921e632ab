"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

The passages are every ten consecutive words of every benchmark item. A table
of shifts by text block lets the search skip positions where no passage can
end, a hash of the passage's first and last block picks the passages to try,
and a byte comparison confirms each occurrence. Many text segments advance
side by side, one array step at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.text import chunks, documents, written

WINDOW = 10
BLOCK_PASSAGES = 1_000_000
SEGMENT = 1024
TABLE_BITS = 20

# ASCII letters and digits in lower case and all bytes beyond ASCII are word bytes; the rest separate words.
_WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()


def passage_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class PassageSearch:
    """The shift and hash tables of passages of similar length."""

    def __init__(self, passages: list[bytes]):
        self.passages = passages
        self.span = min(map(len, passages))
        self.block = max(1, min(8, self.span // 2))
        heads = np.frombuffer(b"".join(b"\n" * 8 + p[: self.span] for p in passages), np.uint8)
        starts = np.arange(len(passages)) * (self.span + 8) + 8
        self.shift = np.full(1 << TABLE_BITS, self.span - self.block + 1, np.int64)
        for end in range(self.block, self.span + 1):
            np.minimum.at(self.shift, self._slot(self._blocks(heads, starts + end)), self.span - end)
        keys = self._keys(heads, starts)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def _blocks(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The block of bytes before each end, as integers."""
        eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        return eights[ends - 8] >> np.uint64(64 - 8 * self.block)

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def _keys(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        first, last = self._blocks(text, starts + self.block), self._blocks(text, starts + self.span)
        return first * np.uint64(0xC2B2AE3D27D4EB4F) + last

    def find(self, text: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Every occurrence as (start, passage). ``text`` begins with eight bytes that are in no passage."""
        last = len(text) - self.span
        at = np.arange(8, last + 1, SEGMENT)
        until = np.minimum(at + SEGMENT, last + 1)
        tried = []
        while len(at):
            shift = self.shift[self._slot(self._blocks(text, at + self.span))]
            tried.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < until
            at, until = at[going], until[going]
        if not tried:
            return
        starts = np.concatenate(tried)
        keys = self._keys(text, starts)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        raw = text.tobytes() if np.any(low < high) else b""
        for i in np.flatnonzero(low < high):
            for k in self.order[low[i] : high[i]]:
                if raw.startswith(self.passages[k], starts[i]):
                    yield int(starts[i]), self.passages[k]


def passages_of(benchmark: DataFrame) -> DataFrame:
    """Distinct ``(passage, item_id)``: each window of ten words, or a shorter item whole, between single blanks."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = [
                (b" " + b" ".join(words[i : i + WINDOW]) + b" ", item)
                for item, words in zip(batch["item_id"].to_pylist(), map(passage_words, batch["text"].to_pylist()))
                for i in range(max(1, len(words) - WINDOW + 1) if words else 0)
            ]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["passage", "item_id"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return items.mapInArrow(windows, "passage binary, item_id string").distinct()


def search_tables(passages: Iterable[bytes]) -> list[PassageSearch]:
    """Tables for short and long passages apart, as the shortest passage bounds the shifts."""
    by_length: dict[int, list[bytes]] = {}
    for passage in passages:
        by_length.setdefault(min(len(passage).bit_length(), 6), []).append(passage)
    return [PassageSearch(group) for group in by_length.values()]


def _scan(rows: DataFrame, items: Broadcast) -> DataFrame:
    """Add the occurrences of one block of passages to ``found`` as (first word, end, item)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = search_tables(items.value)
        for batch in chunks(batches):
            words = [passage_words(text) for text in batch["text"].to_pylist()]
            texts = [b"\n " + b" ".join(w) + b" " for w in words]
            text = np.frombuffer(b"\n" * 8 + b"".join(texts) + b"\n" * 8, np.uint8)
            starts = 8 + np.cumsum([0, *map(len, texts)])
            blanks = np.flatnonzero(text == 32)
            found = batch["found"].to_pylist()
            for search in searches:
                for at, passage in search.find(text):
                    doc = int(np.searchsorted(starts, at, "right")) - 1
                    first = int(np.searchsorted(blanks, at) - np.searchsorted(blanks, starts[doc]))
                    end = first + passage.count(b" ") - 1
                    found[doc].extend({"first": first, "end": end, "item": item} for item in items.value[passage])
            n_words = pa.array([len(w) for w in words], pa.int64())
            yield pa.record_batch(
                [batch["row"], batch["text"], n_words, pa.array(found, batch.schema.field("found").type)], ["row", "text", "n_words", "found"]
            )

    return rows.mapInArrow(scan, rows.schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, kept: Column, block_passages: int = BLOCK_PASSAGES) -> DataFrame:
    """``(row, n_words, found)`` per document; ``row`` carries the struct ``kept`` along.

    Passages are searched in blocks of about ``block_passages``, so the tables a
    task holds stay bounded; with several blocks the documents are written
    between passes. Null texts have no words. An empty benchmark finds nothing.
    """
    found = F.array().cast("array<struct<first:int,end:int,item:string>>")
    rows = docs.select(kept.alias("row"), F.col("text").cast("binary").alias("text"), F.lit(None).cast("bigint").alias("n_words"), found.alias("found"))
    passages = written(passages_of(benchmark), "passages")
    blocks = max(1, -(-passages.count() // block_passages))
    for block in range(blocks):
        items: dict[bytes, list[str]] = {}
        for passage, item in passages.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block).collect():
            items.setdefault(bytes(passage), []).append(item)
        rows = _scan(rows, docs.sparkSession.sparkContext.broadcast(items))
        if block < blocks - 1:
            rows = written(rows, "passages-found")
    return rows.select("row", "n_words", "found")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return find_passages(docs, benchmark, F.struct("*")).where(F.size("found") == 0).select("row.*")


def benchmark_hits(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items these come from."""
    benchmark = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    found = find_passages(documents(spark, corpus_dir), benchmark, F.struct("doc_id"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("found", lambda x: F.sequence(x["first"], x["end"] - 1)))))
    items = F.array_sort(F.array_distinct("found.item"))
    return found.select(
        "row.doc_id", "n_words", hit.cast("bigint").alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("found") > 0).alias("contaminated"),
    )
