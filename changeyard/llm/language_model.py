"""Score documents with a byte-level model by prediction by partial matching.

The model is a trie of byte contexts up to five bytes long, counted over all
training documents. A symbol that a context has not seen escapes to the next
shorter one, which leaves out the symbols already ruled out (exclusion). As
the trained model is fixed, the cost of a symbol depends on it and the five
bytes before it alone, so it is computed once for each such string.

Neither the trie nor the vocabulary fits one machine at scale. Documents are
dealt into blocks; each block sends the keys it holds with their counts, and
gets back the totals and costs of just these keys. Only the estimates for
contexts of up to two bytes, at most 2^24, are gathered and shared by all tasks;
the subtrees above them are dealt by three bytes, so that a common pair spreads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.text import documents, word_hashes, written

ORDER = 5
SHARED_ORDER = 2
CHUNK = 2 << 20
BLOCK_BYTES = 32 << 20
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text among word hashes
_WORDS, _GRAMS = 0, 1


def _text_chunks(table: pa.Table) -> Iterator[tuple[slice, list[bytes]]]:
    texts = [(t or b"").lower() for t in table["text"].to_pylist()]
    start, held = 0, 0
    for row, text in enumerate(texts):
        if row > start and held + len(text) > CHUNK:
            yield slice(start, row), texts[start:row]
            start, held = row, 0
        held += len(text)
    yield slice(start, len(texts)), texts[start:]


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by END, and the number of tokens per text."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    out = np.full(sizes.sum(), END, np.uint64)
    is_word = np.ones(len(out), bool)
    is_word[np.cumsum(sizes) - 1] = False
    out[is_word] = word_hashes([w for doc in words for w in doc])
    return out, sizes


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, and the end of each text as byte 0, the five bytes before it and itself as one integer."""
    pad = b"\0" * ORDER
    text = np.frombuffer(pad + b"".join(t + b"\0" + pad for t in texts), np.uint8)
    n = len(text) - ORDER
    out = np.zeros(n, np.int64)
    for k in range(ORDER + 1):
        out <<= 8
        out |= text[k : k + n]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    ends = np.cumsum(sizes + ORDER)
    coded = np.ones(ends[-1], bool)
    for k in range(1, ORDER + 1):
        coded[ends - k] = False
    return out[coded[:n]], sizes


def _count(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(where, weights, len(distinct)).astype(np.int64)


def estimates(keys: np.ndarray, counts: np.ndarray, orders: range, shorter: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each gram of the longest of ``orders`` and the probability of its last byte after the others.

    ``keys`` hold whole contexts, and ``shorter`` is the result for the order
    before the first. From there upwards, a context with n symbols of d kinds
    codes a known symbol with count / (n + d) and escapes with d / (n + d); the
    escaped mass is spread over the symbols it has not seen, in proportion to
    the shorter context's estimate.
    """
    for order in orders:
        own, place = np.unique(keys & ((1 << (8 * order + 8)) - 1), return_inverse=True)
        seen = np.bincount(place, counts, len(own))
        contexts, context = np.unique(own >> 8, return_inverse=True)
        total, kinds = np.bincount(context, seen), np.bincount(context, seen > 0)
        short = np.full(len(own), 1 / 256) if shorter is None else shorter[1][np.searchsorted(shorter[0], own & ((1 << (8 * order)) - 1))]
        excluded = np.bincount(context, short * (seen > 0))
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        spread = escape[context] * short / np.maximum(1 - excluded[context], 1e-9)
        shorter = own, np.where(seen > 0, seen / np.maximum(total + kinds, 1)[context], np.minimum(spread, 1.0))
    return shorter


def shared_estimates(texts: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """The estimates for contexts of up to SHARED_ORDER bytes, and the number of symbols in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << (8 * SHARED_ORDER + 8)
        learned, met, symbols = np.zeros(size, np.int64), np.zeros(size, bool), 0
        for batch in batches:
            learns = ~pa.Table.from_batches([batch])["held_out"].to_numpy()
            for rows, texts in _text_chunks(batch):
                if texts:
                    keys, sizes = grams(texts)
                    keys &= size - 1
                    met[keys] = True
                    np.add.at(learned, keys[np.repeat(learns[rows], sizes)], 1)
                    symbols += len(keys)
        found = np.flatnonzero(met)
        yield pa.record_batch({"gram": np.r_[found, -1], "n": np.r_[learned[found], symbols]})

    counted = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow().sort_by("gram")
    keys, counts = counted["gram"].to_numpy(), counted["n"].to_numpy()
    return estimates(keys[1:], counts[1:], range(SHARED_ORDER + 1)), int(counts[:1].sum())


def _dealt(kind: int, block: int, keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(part, kind="stable")
    used, starts = np.unique(part[order], return_index=True)
    for p, rows in zip(used.tolist(), np.split(order, starts[1:])):
        yield kind, p, block, keys[rows].tobytes(), counts[rows].astype(np.int32).tobytes()


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with models learned from the rows that are not ``held_out``.

    Returns per row of ``docs``: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score`` (smoothed word frequencies) and ``score`` (the
    byte model's log10 probability of the text with its end). ASCII letters
    count in lower case. Null texts are empty: one token, the end. With
    nothing to learn from, every symbol is equally likely.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"), held_out.alias("held_out"))
    shared, symbols = shared_estimates(texts.select("text", "held_out"))
    n = max(parts, -(-symbols // BLOCK_BYTES))
    blocks = texts.withColumn("block", F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(n)).cast("int")).repartition(n, "block")

    def gather(table: pa.Table) -> pa.Table:
        block, learned = table["block"][0].as_py(), ~table["held_out"].to_numpy()
        counted = {_WORDS: [], _GRAMS: []}
        for rows, texts in _text_chunks(table):
            for kind, read in ((_WORDS, tokens), (_GRAMS, grams)):
                keys, sizes = read(texts)
                counted[kind].append(_count(keys.view(np.int64), np.repeat(learned[rows], sizes)))
        out = []
        for kind, found in counted.items():
            keys, counts = _count(*(np.concatenate(x) for x in zip(*found)))
            near = (keys >> 8) & 0xFFFFFF if kind == _GRAMS else keys & 0xFFFFFFFF
            out += _dealt(kind, block, keys, counts, (near * 40503 >> 4) % parts)
        return pa.table([pa.array(c) for c in zip(*out)], ["kind", "part", "block", "keys", "counts"])

    def settle(table: pa.Table) -> pa.Table:
        kind, held = table["kind"][0].as_py(), [np.frombuffer(k, np.int64) for k in table["keys"].to_pylist()]
        keys, counts = _count(np.concatenate(held), np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32))
        values = counts if kind == _WORDS else np.log10(np.maximum(estimates(keys, counts, range(SHARED_ORDER + 1, ORDER + 1), shared)[1], 1e-12))
        words = kind == _WORDS
        rows = {
            "kind": [kind] * (len(held) + 1), "block": [*table["block"].to_pylist(), None], "keys": [*(k.tobytes() for k in held), None],
            "values": [*(values[np.searchsorted(keys, k)].astype(np.float32 if not words else np.int64).tobytes() for k in held), None],
            "tokens": [*[0] * len(held), int(counts.sum()) * words], "kinds": [*[0] * len(held), int((counts > 0).sum()) * words],
        }
        return pa.table(rows, schema=pa.schema([("kind", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("values", pa.binary()), ("tokens", pa.int64()), ("kinds", pa.int64())]))

    sent = blocks.groupBy("block").applyInArrow(gather, "kind long, part long, block long, keys binary, counts binary")
    back = written(sent.groupBy("kind", "part").applyInArrow(settle, "kind int, block int, keys binary, values binary, tokens long, kinds long"), "model-values")
    n_train, n_kinds = back.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()

    def score(docs: pa.Table, values: pa.Table) -> pa.Table:
        lookup = {}
        for kind, number in ((_WORDS, np.int64), (_GRAMS, np.float32)):
            own = values.filter(pa.compute.equal(values["kind"], kind))
            keys = np.frombuffer(b"".join(own["keys"].to_pylist()), np.int64)
            order = np.argsort(keys)
            lookup[kind] = keys[order], np.frombuffer(b"".join(own["values"].to_pylist()), number)[order]
        out = []
        for rows, texts in _text_chunks(docs):
            if not texts:
                continue
            hashes, n_tokens = tokens(texts)
            keys, totals = lookup[_WORDS]
            c = totals[np.searchsorted(keys, hashes.view(np.int64))]
            starts = np.cumsum(n_tokens) - n_tokens
            base = np.add.reduceat(np.log10((c + 0.1) / (n_train + 0.1 * (n_kinds + 1))), starts)
            found, sizes = grams(texts)
            codes, distinct = pa_factorize(found)
            keys, costs = lookup[_GRAMS]
            cost = costs[np.searchsorted(keys, distinct)].astype(np.float64)[codes]
            out.append((n_tokens, np.add.reduceat((c > 0).astype(np.int64), starts), base, np.add.reduceat(cost, np.cumsum(sizes) - sizes)))
        n_tokens, known, base, total = (np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2
        return pa.table(
            {"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": n_tokens, "n_known": known, "train_tokens": np.full(len(known), n_train), "base_score": base, "score": total}
        )

    return blocks.groupBy("block").cogroup(back.where("block is not null").repartition(n, "block").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def pa_factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes into the distinct values, and these."""
    coded = pa.array(values).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy()


def text_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's scores under models learned from nine tenths of the corpus."""
    docs = documents(spark, corpus_dir)
    return score_documents(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)))
