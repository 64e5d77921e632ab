"""Groups of words one edit apart, found by range searches in k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by two
at most, one letter more and one fewer. So a word's neighbours lie in a small
box around its counts. Words of each length form one tree. Its upper levels
are fitted on a bounded sample and deal the words of the whole corpus out in
cells; each cell's own tree ends in buckets. A word visits the cells and
buckets that its box reaches, and is compared letter by letter there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.text import chunks, hashed_sample, written

SHORTEST, LEAST = 5, 3
SAMPLE_WORDS = 1 << 16
CELL_WORDS = 1 << 12
BUCKET_WORDS = 32
FLUSH_WORDS = 1 << 17
# Letters are a to z and the code points 0xC0 to 0xFF, in this order in the counts.
ACCENTED, LETTERS = 0xC0, 26 + 64


def word_counts(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(word, n)``: runs of letters with ``shortest`` code points or more and how often they occur, A to Z in lower case."""
    run = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in chunks(batches):
            for text in batch["text"].to_pylist():
                found.update(run.findall((text or b"").lower().decode("utf-8", "replace")))
            if len(found) >= FLUSH_WORDS:
                yield pa.record_batch([pa.array(list(found)), pa.array(list(found.values()), pa.int64())], ["word", "n"])
                found.clear()
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str], length: int) -> np.ndarray:
    """A row of code points for each word of one length."""
    return np.frombuffer("".join(words).encode("utf-16-le"), np.uint16).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word."""
    letter = np.where(codes < ACCENTED, codes - ord("a"), codes - ACCENTED + 26).astype(np.int64)
    cells = np.arange(len(codes))[:, None] * LETTERS + letter
    return np.bincount(cells.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS)


class _Split:
    """Words with at most ``most`` of a letter go to ``few``, the others to ``many``."""

    def __init__(self, letter: int, most: int, few: _Split | int, many: _Split | int):
        self.letter, self.most, self.few, self.many = letter, most, few, many


def build_tree(counts: np.ndarray, leaf_words: int, leaves: list[np.ndarray]) -> _Split | int:
    """A k-d tree over letter counts; appends the rows of each leaf to ``leaves`` and names leaves by their place there."""

    def grow(rows: np.ndarray) -> _Split | int:
        if len(rows) > leaf_words:
            most = counts[rows].mean(0).astype(np.int64)
            few = (counts[rows] <= most).sum(0)
            letter = int(np.argmin(np.abs(2 * few - len(rows))))
            if few[letter] < len(rows):
                low = counts[rows, letter] <= most[letter]
                return _Split(letter, int(most[letter]), grow(rows[low]), grow(rows[~low]))
        leaves.append(rows)
        return len(leaves) - 1

    return grow(np.arange(len(counts)))


def reach(tree: _Split | int, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that could hold words with up to ``more`` letters added and ``fewer`` taken away, and the rows that reach each."""
    everything = np.arange(len(counts))
    visits = [(tree, everything, np.full(len(counts), more), np.full(len(counts), fewer))]
    while visits:
        node, rows, add, take = visits.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        over = counts[rows, node.letter] - node.most
        back, forth = (over == 1) & (take > 0), (over == 0) & (add > 0)
        low, high = (over <= 0) | back, (over > 0) | forth
        visits.append((node.few, rows[low], add[low], (take - back)[low]))
        visits.append((node.many, rows[high], (add - forth)[high], take[high]))


def _deal(words: DataFrame, trees: dict[int, _Split | int]) -> DataFrame:
    """Every word in its own cell, ``home``, and in each other one that may hold a neighbour as long or one letter shorter."""
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "word"):
            words = batch["word"].to_pylist()
            lengths = np.array([len(word) for word in words])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(_codes([words[i] for i in rows], length))
                own = np.full(len(rows), -1)
                for home, other, more, fewer in ((True, length, 0, 0), (False, length, 1, 1), (False, length - 1, 0, 1)):
                    for leaf, near in reach(shared.value.get(int(other), 0), counts, more, fewer):
                        if home:
                            own[near] = leaf
                        elif other == length:
                            near = near[own[near] != leaf]
                        n = len(near)
                        yield pa.record_batch(
                            [pa.array(np.full(n, other)), pa.array(np.full(n, leaf)), pa.array(np.full(n, home)), *(batch[c].take(pa.array(rows[near])) for c in ("word", "n"))],
                            ["length", "leaf", "home", "word", "n"],
                        )

    return words.select("word", "n").mapInArrow(deal, "length long, leaf long, home boolean, word string, n long")


def one_edit_apart(longer: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which words (columns) result from which of ``longer`` (rows) by one replaced letter, or one deleted if these are longer."""
    if longer.shape[1] == words.shape[1]:
        return (longer[:, None] != words[None]).sum(2) == 1
    before = np.logical_and.accumulate(longer[:, None, :-1] == words[None], 2)
    after = np.logical_and.accumulate((longer[:, None, 1:] == words[None])[..., ::-1], 2)[..., ::-1]
    yes = np.ones((*before.shape[:2], 1), bool)
    return (np.concatenate([yes, before], 2) & np.concatenate([after, yes], 2)).any(2)


def _neighbours(dealt: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for both words of every pair one edit apart."""

    def search(key: tuple, table: pa.Table) -> pa.Table:
        length = key[0].as_py()
        words, n, home = np.array(table["word"].to_pylist(), object), table["n"].to_numpy(), table["home"].to_numpy()
        own = np.flatnonzero(home)
        pairs = [np.empty((0, 2), np.int64)]
        if len(own):
            codes, buckets = _codes(words[own].tolist(), length), []
            tree = build_tree(letter_counts(codes), BUCKET_WORDS, buckets)
            sizes = np.array([len(word) for word in words])
            for size, more in ((length, 1), (length + 1, 0)):
                asking = np.flatnonzero(sizes == size)
                asked = _codes(words[asking].tolist(), size)
                for bucket, rows in reach(tree, letter_counts(asked), more, 1):
                    for some in np.array_split(rows, len(rows) * len(buckets[bucket]) * size // (1 << 22) + 1):
                        row, column = np.nonzero(one_edit_apart(asked[some], codes[buckets[bucket]]))
                        found = np.stack([asking[some[row]], own[buckets[bucket][column]]], 1)
                        # Words of equal length find each other; a shorter one is only found.
                        pairs += [found] if more else [found, found[:, ::-1]]
        a, b = np.concatenate(pairs).T
        return pa.table({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": pa.array(n[b], pa.int64())})

    return dealt.groupBy("length", "leaf").applyInArrow(search, "word string, near string, near_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each row of ``words (word, n)``; words must differ.

    ``n_near`` counts the words one edit apart. ``form`` is the most frequent
    of these, the first in code-point order if several are, provided it is
    at least twice as frequent as the word itself. ``root`` is where following
    forms ends. Each form is twice as frequent as the last, so chains are short.
    """
    words = written(words.select("word", "n").where("word <> ''"), "words")
    total = words.count()
    sample = hashed_sample(words, "word", total, SAMPLE_WORDS).select("word").toPandas()["word"]
    trees: dict[int, _Split | int] = {}
    for length, some in sample.groupby(sample.str.len()):
        leaf_words = max(1, CELL_WORDS * len(sample) // total)
        trees[int(length)] = build_tree(letter_counts(_codes(some.tolist(), int(length))), leaf_words, [])

    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = _neighbours(_deal(words, trees)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= 2 * F.col("n")
    forms = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots, moved = forms.select("word", F.coalesce("form", "word").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(roots.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "roots")
        roots, moved = steps.select("word", "root"), not steps.where("moved").isEmpty()
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")


def document_spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words that occur LEAST times or more in all ``docs``; null texts have no words."""
    return spelling_variants(word_counts(docs).where(F.col("n") >= LEAST))
