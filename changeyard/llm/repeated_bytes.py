"""Removal of byte passages that occur twice anywhere in the corpus.

Every window of ``length`` bytes is filed under its anchor, the 16 bytes in it
whose hash is lowest. Equal windows have equal anchors, so only text around
anchors that occur twice is compared. Such text is dealt out in blocks. Each
block is sorted into a suffix array, and its Burrows-Wheeler transform is
searched breadth-first: the interval of a string, of eight bytes at first, is
extended backward byte by byte, which yields the common prefixes of
neighbouring suffixes in increasing order. The search ends at ``length``;
suffixes not told apart by then start with the same window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.llm.text import chunks, documents, written

LENGTH = 200
GRAM = 16
LONGEST_RUN = 1 << 12
SLICE = 1 << 22
BLOCK_BYTES = 1 << 20
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _eights(text: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each position on as one number; the text's start follows its end."""
    padded = np.concatenate([text, np.resize(text, 8)])
    return np.ndarray(len(text), f"{order}u8", padded, strides=(1,)).astype(np.uint64)


def _slid(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose``, the minimum or maximum, over every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = choose(values[:-step], values[step:])
        span += step
    return values


def _anchor_runs(text: np.ndarray, length: int, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, anchor, and whether it may occur twice in the run.

    Runs end at the ``cuts``.
    """
    eights = _eights(text, "<")
    hashes = (eights[:-8] ^ (eights[:-8] >> np.uint64(31))) * _MIX + eights[8:]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX
    hashes = (hashes ^ (hashes >> np.uint64(32)))[: len(text) - GRAM + 1]
    width = length - GRAM + 1
    lowest = _slid(hashes, width, np.minimum)
    new = np.r_[True, lowest[1:] != lowest[:-1]]
    new[::LONGEST_RUN] = True
    new[cuts[(cuts >= 0) & (cuts < len(new))]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.r_[first, len(new)])
    # Periodic text: two anchors in a row are equal.
    places = np.flatnonzero(_slid(np.pad(lowest, width - 1), width, np.maximum) == hashes)
    twice = np.flatnonzero(hashes[places[1:]] == hashes[places[:-1]])
    pairs = np.searchsorted(places[twice + 1], first + size + width - 1) - np.searchsorted(places[twice], first)
    return first, size, lowest[first].view(np.int64), pairs > 0


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, version, anchor, start, size, twice)``: runs of ``size`` windows from ``start`` on that share an anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values = [value or b"" for value in batch["text"].to_pylist()]
            ends = np.cumsum([len(value) for value in values])
            starts, text = np.r_[0, ends[:-1]], np.frombuffer(b"".join(values), np.uint8)
            for low in range(0, len(text) - length + 1, SLICE):
                first, size, anchor, twice = _anchor_runs(text[low : low + SLICE + length - 1], length, np.r_[starts, ends - length + 1] - low)
                doc = np.searchsorted(starts, first + low, "right") - 1
                whole = first + low + length <= ends[doc]
                first, size, anchor, twice, doc = first[whole], size[whole], anchor[whole], twice[whole], doc[whole]
                yield pa.record_batch(
                    [batch["doc_id"].take(pa.array(doc)), batch["version"].take(pa.array(doc)), pa.array(anchor), pa.array(first + low - starts[doc]), pa.array(size), pa.array(twice)],
                    ["doc_id", "version", "anchor", "start", "size", "twice"],
                )

    return texts.mapInArrow(find, "doc_id long, version long, anchor long, start long, size long, twice boolean")


def _sorted_places(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the keys in sorted order, and the sorted keys; these have at most ``bits`` bits."""
    width = np.uint64(len(key).bit_length())
    if bits + width > 64:
        order = np.argsort(key)
        return order, key[order]
    # Sorting key and place as one number is several times faster than sorting places.
    both = np.sort((key << width) | np.arange(len(key), dtype=np.uint64))
    return (both & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64), both >> width


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the text in the order of the ``depth`` bytes from there on, by doubling the sorted length.

    The text's start follows its end, as the transform takes it.
    """
    width, done = len(text).bit_length(), 5
    order, ordered = _sorted_places(_eights(text, ">") >> np.uint64(24), 40)
    order = order.astype(np.int32)
    # A suffix ranks as the first place of those that start alike. Only places that several share are sorted again.
    places, rank = np.arange(len(text), dtype=np.int32), np.empty(len(text), np.uint32)
    while True:
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        first = np.maximum.accumulate(np.where(new, places, 0))
        rank[order[places]] = first
        shared = ~(new & np.r_[new[1:], True])
        places, first = places[shared], first[shared]
        if done >= depth or not len(places):
            return order
        step = min(done, depth - done)
        starts = order[places]
        then = np.take(rank, starts + step, mode="wrap")
        turn, ordered = _sorted_places((first.astype(np.uint64) << np.uint64(width)) | then, 2 * width)
        order[places] = starts[turn]
        done += step


def common_prefixes(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it; -1 where it is ``least`` or more.

    An interval of ``order`` holds the suffixes that start with one string.
    Where it ends, the common prefix is shorter than the string. Strings of
    eight bytes are read off the suffixes. They are extended backward, through
    the bytes before their suffixes, only while they find ends that no shorter
    string had. ``least`` is eight or more.
    """
    n = len(text)
    before = text[order - 1]
    places = np.argsort(before, kind="stable")
    target = np.empty(n, np.int64)
    target[places] = np.arange(n)
    first = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
    last = np.r_[first[1:], n] - 1
    run = np.repeat(np.arange(len(first)), last - first + 1)
    # Per run of equal bytes: where the same byte comes next, and where it came last.
    by_byte = np.argsort(before[first], kind="stable")
    same = before[first][by_byte][1:] == before[first][by_byte][:-1]
    later, earlier = np.full(len(first), n), np.full(len(first), -1)
    later[by_byte[:-1][same]] = first[by_byte[1:][same]]
    earlier[by_byte[1:][same]] = last[by_byte[:-1][same]]

    prefix = np.full(n + 1, -1, np.int32)
    prefix[[0, n]] = 0
    eights = _eights(text, ">")[order]
    differ = eights[1:] ^ eights[:-1]
    alike = np.zeros(n - 1, np.int8)
    for bits in range(0, 64, 8):
        alike += differ < np.uint64(1 << bits)
    prefix[1:n] = np.where(alike < 8, alike, -1)
    begins = np.flatnonzero(prefix[:n] >= 0)
    high = np.flatnonzero(prefix[1:] == 7)
    low = begins[np.searchsorted(begins, high, "right") - 1]
    for length in range(8, least):
        runs = run[high] - run[low] + 1
        offset = np.cumsum(runs) - runs
        inside = np.arange(runs.sum()) + np.repeat(run[low] - offset, runs)
        left, right = np.repeat(low, runs), np.repeat(high, runs)
        ends, begins = later[inside] > right, earlier[inside] < left
        high = np.sort(target[np.minimum(last[inside[ends]], right[ends])])
        low = np.sort(target[np.maximum(first[inside[begins]], left[begins])])
        new = prefix[high + 1] < 0
        low, high = low[new], high[new]
        if not len(high):
            break
        prefix[high + 1] = length
    return prefix[:n]


def _repeated_starts(contexts: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the contexts, in turn: its context, its start there, and how many equal windows there are.

    A context stands for ``copies`` equal ones.
    """
    text = np.frombuffer(b"\xff".join(contexts) + b"\xff", np.uint8)
    sizes = np.array([len(c) for c in contexts]) - length + 1
    offsets = np.cumsum(sizes + length) - sizes - length
    context = np.repeat(np.arange(len(contexts)), sizes)
    start = np.arange(len(context)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weight = np.zeros(len(text), np.int64)
    weight[offsets[context] + start] = copies[context]
    order = suffix_order(text, length + 1)
    groups = np.cumsum(common_prefixes(text, order, length) >= 0) - 1
    found = np.empty(len(text), np.int64)
    found[order] = np.bincount(groups, weight[order]).astype(np.int64)[groups]
    return context, start, found[offsets[context] + start]


def _repeats(contexts: DataFrame, length: int) -> DataFrame:
    """Ranges of bytes ``(start, end)`` covered by windows found twice in their block.

    Blocks of a crowded anchor must still be compared with each other. For
    each different window they return a digest: with the range where the
    window was found once, and without it for one found again, as ``n`` = 2.
    """

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        coded = table["context"].combine_chunks()
        coded = (coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded).dictionary_encode()
        texts, member = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        context, start, found = _repeated_starts(texts, np.bincount(member, minlength=len(texts)), length)

        again = found > 1
        joined = np.r_[False, again[1:] & again[:-1] & (context[1:] == context[:-1])]
        first = np.flatnonzero(again & ~joined)
        last = np.flatnonzero(again & ~np.r_[joined[1:], False])
        begin, end, owner = start[first], start[last] + length, context[first]
        # Every member of a context gets the ranges of that context.
        per_context = np.bincount(owner, minlength=len(texts))
        times = per_context[member]
        row = np.repeat(np.arange(len(member)), times)
        at = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + (np.cumsum(per_context) - per_context)[member[row]]
        windows = [None] * len(row)
        begin, end, count = begin[at], end[at], np.ones(len(row), np.int64)

        if table["crowded"][0].as_py():
            digests: dict[bytes, int] = {}
            for place in range(len(found)):
                s = start[place]
                digests.setdefault(hashlib.md5(texts[context[place]][s : s + length], usedforsecurity=False).digest(), place)
            places = np.fromiter(digests.values(), np.int64)
            holder = np.empty(len(texts), np.int64)
            holder[member] = np.arange(len(member))
            single = found[places] == 1
            row = np.r_[row, holder[context[places]]]
            begin, end = np.r_[begin, start[places]], np.r_[end, np.where(single, start[places] + length, -1)]
            windows += list(digests)
            count = np.r_[count, np.where(single, 1, 2)]
        origin = table["start"].to_numpy()[row]
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(row)),
            "version": table["version"].take(pa.array(row)),
            "start": pa.array(origin + begin),
            "end": pa.array(origin + end, mask=end < 0),
            "window": pa.array(windows, pa.binary()),
            "n": pa.array(count),
        })

    return contexts.groupBy("block").applyInArrow(search, "doc_id long, version long, start long, end long, window binary, n long")


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` per row of ``docs``: the removed byte ranges and the bytes left.

    Removes each byte covered by a string of ``length`` bytes (32 or more)
    that also starts elsewhere in ``docs``, in the same text or another,
    overlaps included. Null texts count as empty. Rows may share an id or lack
    one; equal rows are documents of their own, so all their windows repeat.
    Other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    anchors = written(_anchors(texts, length), "anchors")
    counts = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice"), F.sum(F.col("size") + length - 1).alias("bytes"))
    counts = written(counts.where("n > 1 or twice").select("anchor", F.ceil(F.col("bytes") / block_bytes).alias("pieces"), "bytes"), "repeated-anchors")
    size = counts.agg(F.sum("bytes").alias("all"), F.max("pieces").alias("pieces")).first()

    # A crowded anchor's text is split over blocks of its own, the others share blocks.
    crowded = F.col("pieces") > 1
    piece = F.pmod(F.xxhash64("doc_id", "version", "start"), "pieces")
    block = F.when(crowded, F.xxhash64("anchor", piece)).otherwise(F.pmod("anchor", F.lit((size["all"] or 0) // block_bytes + 1)))
    runs = anchors.join(counts, "anchor").groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "size", block.alias("block"), crowded.alias("crowded"))).alias("runs"))
    with_text = _beside(texts, runs, "inner")
    cut = F.transform("runs", lambda r: F.struct(r["block"].alias("block"), r["crowded"].alias("crowded"), r["start"].alias("start"), F.substring(F.col("text"), (r["start"] + 1).cast("int"), (r["size"] + length - 1).cast("int")).alias("context")))
    contexts = with_text.select("doc_id", "version", F.inline(cut))

    ranges = _repeats(contexts, length)
    if (size["pieces"] or 0) > 1:
        resolved = F.when(F.col("window").isNull(), F.xxhash64("doc_id", "version", "start"))
        ranges = ranges.withColumn("n", F.sum("n").over(Window.partitionBy("window", resolved))).where("end is not null and (window is null or n > 1)")
    ranges = ranges.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return _beside(texts, ranges, "left").select("doc_id", "text", "ranges").mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def _beside(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The texts next to what was found in them."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "version": "found_version"})
    both = texts.join(found, texts["doc_id"].eqNullSafe(found["found_id"]) & (texts["version"] == found["found_version"]), how)
    return both.drop("found_id", "found_version")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the ranges of each text and drop their bytes."""
    for batch in chunks(batches):
        texts, ranges = batch["text"].to_pylist(), batch["ranges"]
        flat, offsets = ranges.flatten(), np.r_[0, np.cumsum(ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(int)
        begin, end = flat.field("start").to_numpy(), flat.field("end").to_numpy()
        spans, kept = [], []
        for row, text in enumerate(texts):
            own = slice(offsets[row], offsets[row + 1])
            order = np.argsort(begin[own])
            low, high = begin[own][order], np.maximum.accumulate(end[own][order])
            new = np.r_[True, low[1:] > high[:-1]][: len(low)]
            low, high = low[new].tolist(), high[np.r_[new[1:], True][: len(new)]].tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(low, high)])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *high], [*low, len(text)])))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.record_batch([batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def documents_without_repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sizes before and after removal for every document, with a digest of the bytes left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeated_bytes(documents(spark, corpus_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
