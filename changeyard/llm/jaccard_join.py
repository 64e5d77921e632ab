"""Exact n-gram Jaccard join by a blocked sparse matrix product.

Documents are rows and word shingles the columns of an incidence matrix. Two
rows similar enough must share one of their few rarest columns, a bound that
follows from their sizes alone, so only those columns are dealt out in blocks
and multiplied to find the entries that can matter. For these the full rows
are multiplied and the overlap decides.

Groups of near copies never yield all their pairs. Rows sharing a column are
first compared with one leader. Of rows that are then still in different
components, only as many pairs are compared as could join these. What that
leaves apart is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.components import connected_components
from changeyard.llm.text import chunks, documents, window_hashes, word_hashes, written

WIDTH = 5
PERCENT = 80
BLOCK_NODES = 2048
CELL_BITS, SLICES = 20, 64
SKETCH_BITS = 1024
MARK_BITS = 24
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(texts: list[bytes | None], width: int = WIDTH) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles, ASCII letters in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    words = [(text or b"").lower().split() for text in texts]
    hashes = word_hashes([w for doc in words for w in doc])
    windows, sets, start = window_hashes(hashes, width), [], 0
    for doc in words:
        end = start + len(doc)
        own = windows[start : end - width + 1] if len(doc) >= width else window_hashes(hashes[start:end], len(doc))[: len(doc)]
        sets.append(np.unique(own))
        start = end
    return sets


def _node(shingles: np.ndarray) -> int:
    """An id shared by exactly the documents with the same shingles."""
    return int(np.sum((shingles ^ (shingles >> np.uint64(29))) * _MIX, dtype=np.uint64).astype(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """One bit per cell: whether an odd number of the shingles falls there.

    Sketches differ in no more bits than the sets have elements of their own,
    which bounds the overlap from above. There are SKETCH_BITS cells, or for
    longer texts the next power of two above their shingles, so that the bound
    is as sharp for them.
    """
    bits = max(SKETCH_BITS, 1 << len(shingles).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _short_sketches(sketches: list[bytes]) -> np.ndarray:
    """All sketches folded to SKETCH_BITS, as rows."""
    folded = [np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, SKETCH_BITS // 64)) for s in sketches]
    return np.array(folded, np.uint64).reshape(-1, SKETCH_BITS // 64)


def _apart(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ, the longer one folded to the length of the other."""
    a, b = sorted((a, b), key=len)
    longer = np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, len(a) // 8))
    return int(np.bitwise_count(longer ^ np.frombuffer(a, np.uint64)).sum())


def _profile(docs: DataFrame) -> DataFrame:
    """``(doc_id, node, n_shingles, sketch)`` per document, and per task the counts of hashed columns in slices."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n_shingles", pa.int64()), ("sketch", pa.binary()), ("slice", pa.int32()), ("counts", pa.binary())])
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in chunks(batches):
            sets = shingle_sets(batch["text"].to_pylist())
            cells += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
            none = pa.nulls(len(sets))
            yield pa.record_batch(
                [batch["doc_id"], pa.array([_node(s) if len(s) else None for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_sketch, sets), pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())],
                schema=schema,
            )
        none = pa.nulls(SLICES, pa.int64())
        yield pa.record_batch([none, none, none, pa.nulls(SLICES, pa.binary()), pa.array(range(SLICES), pa.int32()), pa.array([c.tobytes() for c in np.split(cells, SLICES)])], schema=schema)

    return docs.mapInArrow(profile, "doc_id long, node long, n_shingles long, sketch binary, slice int, counts binary")


def _column_counts(profile: DataFrame) -> np.ndarray:
    """How often each hashed column occurs in the whole corpus; always 2^CELL_BITS counts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"])

    slices = profile.where("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
    found = {row.slice: np.frombuffer(row.counts, np.int64) for row in slices.mapInArrow(add_up, "slice int, counts binary").collect()}
    return np.concatenate([found.get(i, np.zeros((1 << CELL_BITS) // SLICES, np.int64)) for i in range(SLICES)])


def _shared_columns(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """``(run, node, n)``: nodes that share one of their rarest columns, once per distinct set of nodes.

    Columns with equal counts are ordered by hash. The counts only choose the
    order, so hashing columns into cells costs no exactness.
    """
    spark = docs.sparkSession
    blocks, order = int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.broadcast(counts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = order.value
        for batch in chunks(batches):
            sets = {_node(s): s for s in shingle_sets(batch["text"].to_pylist()) if len(s)}
            heads = []
            for s in sets.values():
                prefix = len(s) - -(-len(s) * PERCENT // 100) + 1
                heads.append(s[np.argsort(rarity[s >> np.uint64(64 - CELL_BITS)], kind="stable")[:prefix]])
            if not heads:
                continue
            columns, sizes = np.concatenate(heads), [len(h) for h in heads]
            rows = np.repeat(np.arange(len(heads)), sizes)
            block = (columns >> np.uint64(32)) % np.uint64(blocks)
            by_block = np.argsort(block, kind="stable")
            used, starts = np.unique(block[by_block], return_index=True)
            nodes, n = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.int32)
            out = []
            for part in np.split(by_block, starts[1:]):
                own, per_row = np.unique(rows[part], return_counts=True)
                out.append((columns[part].astype(np.uint32).tobytes(), nodes[own].tobytes(), n[own].tobytes(), per_row.astype(np.int32).tobytes()))
            yield pa.record_batch([pa.array(used.astype(np.int32)), *(pa.array(c, pa.binary()) for c in zip(*out))], ["block", "columns", "nodes", "n", "per_row"])

    def multiply(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        columns, per_row = read("columns", np.uint32), read("per_row", np.int32)
        nodes, n = np.repeat(read("nodes", np.int64), per_row), np.repeat(read("n", np.int32), per_row)
        order = np.lexsort((nodes, columns))
        columns, nodes, n = columns[order], nodes[order], n[order]
        new = np.r_[True, (columns[1:] != columns[:-1]) | (nodes[1:] != nodes[:-1])]
        columns, nodes, n = columns[new], nodes[new], n[new]
        starts = np.flatnonzero(np.r_[True, columns[1:] != columns[:-1]])
        sizes = np.diff(np.r_[starts, len(columns)])
        runs = np.add.reduceat((nodes.view(np.uint64) ^ (nodes.view(np.uint64) >> np.uint64(31))) * _MIX, starts)
        _, first = np.unique(runs, return_index=True)
        first = first[sizes[first] > 1]
        keep = np.zeros(len(starts), bool)
        keep[first] = True
        rows = np.repeat(keep, sizes)
        return pa.table({"run": np.repeat(runs, sizes)[rows].view(np.int64), "node": nodes[rows], "n": n[rows]})

    dealt = docs.mapInArrow(deal, "block int, columns binary, nodes binary, n binary, per_row binary")
    return dealt.groupBy("block").applyInArrow(multiply, "run long, node long, n int").distinct()


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The distinct pairs ``(a, b)`` whose sizes and sketches leave room for enough overlap."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([_apart(x, y) for x, y in zip(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist())], np.int64)
            room = apart * (100 + PERCENT) <= batch["both"].to_numpy() * (100 - PERCENT)
            yield batch.select(["a", "b"]).filter(pa.array(room))

    near = PERCENT * F.greatest("n_a", "n_b") <= 100 * F.least("n_a", "n_b")
    sketches = (
        pairs.where(near).select("a", "b", (F.col("n_a") + F.col("n_b")).alias("both")).distinct()
        .join(nodes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(nodes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
    )
    return sketches.mapInArrow(bound, "a long, b long")


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id hashes to the mark of a wanted one: all of these and few others.

    Other texts thus stay out of the shuffle. Marks are the bits of at most
    2^MARK_BITS / 64 numbers, so what is broadcast stays below 5 MB at any size.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARK_BITS))
    bit = F.expr("shiftleft(1L, cast(mark & 63 as int))")
    marks = wanted.select(mark.alias("mark")).groupBy(F.shiftright("mark", 6).alias("place")).agg(F.bit_or(bit).alias("bits"))
    placed = docs.withColumn("mark", mark).withColumn("place", F.shiftright("mark", 6))
    return placed.join(F.broadcast(marks), "place").where(F.col("bits").bitwiseAND(bit) != 0).select(docs.columns)


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full rows overlap enough, as links."""

    def row_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            own = [len(s) > 0 and _node(s) == node for s, node in zip(shingle_sets(batch["text"].to_pylist()), batch["node"].to_pylist())]
            yield batch.filter(pa.array(own))

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_a", 1 << 20):
            a, b = shingle_sets(batch["text_a"].to_pylist()), shingle_sets(batch["text_b"].to_pylist())
            both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)]
            near = [100 * o >= PERCENT * (len(x) + len(y) - o) for x, y, o in zip(a, b, both)]
            yield batch.select(["a", "b"]).filter(pa.array(near))

    ends = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    wanted = written(nodes.join(ends, "node").select("doc_id", "node"), "wanted-rows")
    rows = written(_marked(docs, wanted).join(wanted, "doc_id").select("node", "text").mapInArrow(row_texts, "node long, text binary"), "row-texts")
    both = pairs.join(rows.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(
        rows.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(overlap, "a long, b long")


def _with_leaders(runs: DataFrame) -> DataFrame:
    leaders = runs.groupBy("run").agg(F.min_by(F.struct("node", "n", "component"), F.xxhash64("node")).alias("leader"))
    pairs = runs.join(leaders, "run").where(F.col("component") != F.col("leader.component"))
    return pairs.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("leader.node").alias("b"), F.col("leader.n").alias("n_b"))


def _each_other(runs: DataFrame, nodes: DataFrame, spanning: bool) -> DataFrame:
    """Distinct pairs of a run, in different components, whose sizes and sketches leave room for enough overlap.

    With ``spanning``, a pair is left out if others found in the same task would
    already join its components. A large run's nodes are cut into blocks of
    about BLOCK_NODES and each pair of blocks is multiplied in one task; small
    runs share tasks. Pairs that fail the bounds never become rows.
    """
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("node", "ascending")])
        run, node, n, component, block, low, high = (table[c].to_numpy() for c in ("run", "node", "n", "component", "block", "low", "high"))
        sketches = table["sketch"].to_pylist()
        sketch = _short_sketches(sketches)
        component, n = component.copy(), n.astype(np.int64)
        starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        a, b = [], []
        for start, end in zip(starts, np.r_[starts[1:], len(run)]):
            left, right = (start + np.flatnonzero(block[start:end] == side[start]) for side in (low, high))
            for i in left:
                own = right[component[right] != component[i]]
                own = own[PERCENT * np.maximum(n[own], n[i]) <= 100 * np.minimum(n[own], n[i])]
                apart = np.bitwise_count(sketch[own] ^ sketch[i]).sum(1, dtype=np.int64)
                own = own[apart * (100 + PERCENT) <= (n[own] + n[i]) * (100 - PERCENT)]
                if len(sketches[i]) > SKETCH_BITS // 8:
                    own = own[[_apart(sketches[i], sketches[j]) * (100 + PERCENT) <= (n[j] + n[i]) * (100 - PERCENT) for j in own]] if len(own) else own
                if spanning and len(own):
                    joined, first = np.unique(component[own], return_index=True)
                    own = own[first]
                    component[np.isin(component, joined)] = component[i]
                a.append(np.full(len(own), node[i]))
                b.append(node[own])
        pairs = np.sort(np.stack([np.concatenate(a), np.concatenate(b)], 1), 1) if a else np.empty((0, 2), np.int64)
        pairs = np.unique(pairs, axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    blocks = runs.groupBy("run").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    dealt = runs.join(nodes.select("node", "sketch"), "node").join(blocks, "run").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.when(F.col("blocks") == 1, F.pmod("run", F.lit(4 * parts))).otherwise(F.col("run"))
    dealt = dealt.select(part.alias("part"), "run", "node", "n", "component", "sketch", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return dealt.groupBy("part", "low", "high").applyInArrow(multiply, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of Jaccard
    similarity 0.8 or more. Null texts and texts without words have no
    shingles and no links. Rows that share a doc_id count as one document.
    Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    profile = written(_profile(texts), "shingle-profile")
    counts = _column_counts(profile)
    profile = profile.where("slice is null")
    runs = written(_shared_columns(texts, counts), "shared-columns")
    shared = profile.join(runs.select("node").distinct(), "node")
    nodes = written(shared.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("sketch").alias("sketch")), "nodes")

    same_id = profile.where("node is not null").groupBy("doc_id").agg(F.min("node").alias("b"), F.collect_set("node").alias("a")).where(F.size("a") > 1)
    links = written(same_id.select(F.explode("a").alias("a"), "b"), "links")
    open_runs = runs.withColumn("component", F.col("node"))
    for compared in ("leaders", "spanning", "all"):
        pairs = _possible(_with_leaders(open_runs), nodes) if compared == "leaders" else _each_other(open_runs, nodes, compared == "spanning")
        pairs = written(pairs, "pairs")
        links = links.union(written(_similar(pairs, nodes, texts), "links"))
        groups = connected_components(links)
        if compared == "all":
            break
        placed = runs.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        undecided = placed.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        open_runs = written(placed.join(undecided.select("run"), "run"), "undecided")
        if open_runs.isEmpty():
            break

    placed = profile.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns.

    Rows without an id belong to no group and all stay.
    """
    known = docs.where("doc_id is not null")
    kept = near_duplicate_groups(known).where("doc_id = component_id").select("doc_id").distinct()
    return known.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, corpus_dir))
