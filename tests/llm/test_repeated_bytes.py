"""Repeated byte passages against a dictionary of all windows. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from changeyard.llm import repeated_bytes
from changeyard.llm.repeated_bytes import common_prefixes, documents_without_repeated_bytes, suffix_order, without_repeated_bytes

SCHEMA = "doc_id long, text string, spans string, version int"


def expected(texts: list[str | None], length: int) -> list[tuple]:
    texts = [(text or "").encode() for text in texts]
    windows = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    rows = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if windows[text[i : i + length]] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone].astype(int)))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        rows.append((len(text), tuple(map(int, edges)), kept))
    return rows


def some_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    phrases = ["".join(rng.choices("abcdé 界", k=rng.randint(5, 90))) for _ in range(25)]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 9))) + str(i) * rng.randint(0, 3) for i in range(60)]
    shared = "one long passage that a great many of the documents have in common, word for word"
    texts += [f"{rng.random()} {shared} {rng.random()}" for _ in range(80)]
    return texts + [None, "", "x", "a" * 500, "ab" * 200, texts[3], texts[3]]


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
@pytest.mark.parametrize("length", [32, 60])
def test_removes_exactly_what_is_covered_by_repeated_windows(spark, length, block_bytes):
    texts = some_texts(length)
    ids = [None if i % 17 == 0 else i // 2 for i in range(len(texts))]
    rows = spark.createDataFrame([(i, text, "clashing name", 1) for i, text in zip(ids, texts)], SCHEMA)
    got = without_repeated_bytes(rows, length, block_bytes).collect()
    found = Counter((r.doc_id, r.n_bytes, tuple(x for s in r.spans for x in s), bytes(r.kept)) for r in got)
    assert found == Counter((i, *row) for i, row in zip(ids, expected(texts, length)))


def test_an_empty_table_and_a_single_text(spark):
    assert without_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
    row = without_repeated_bytes(spark.createDataFrame([(1, "abc" * 30, None, None)], SCHEMA)).first()
    assert (row.n_bytes, row.spans, bytes(row.kept)) == (90, [], b"abc" * 30)


def test_query_digests(spark, tmp_path):
    texts = ["first " + "y" * 30 + "z" * 300, "z" * 250 + " second", None]
    spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(row) for row in documents_without_repeated_bytes(spark, str(tmp_path)).collect()}
    want = expected(texts, 200)
    assert got == {
        (i, n, sum(b - a for a, b in zip(edges[::2], edges[1::2])), len(edges) // 2, hashlib.sha256(kept).hexdigest())
        for i, (n, edges, kept) in enumerate(want)
    }
    assert {row[2] for row in got} == {300, 250, 0}


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_common_prefixes_of_neighbouring_suffixes(letters):
    text = np.random.default_rng(letters).integers(97, 97 + letters, 300).astype(np.uint8)
    around, least = bytes(text) * 2, 20
    order = suffix_order(text, least + 1)
    starts = [around[p : p + least] for p in order]
    assert starts == sorted(starts)
    common = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), -1) for a, b in zip(starts, starts[1:])]
    assert common_prefixes(text, order, least).tolist() == [0, *common]


def test_suffixes_told_apart_are_not_sorted_again(monkeypatch):
    text = np.random.default_rng(5).integers(0, 256, 5000).astype(np.uint8)
    text[3000:3300] = text[1000:1300]
    sizes, plain = [], repeated_bytes._sorted_places
    monkeypatch.setattr(repeated_bytes, "_sorted_places", lambda key, bits: sizes.append(len(key)) or plain(key, bits))
    order = suffix_order(text, 201)
    around = bytes(text) * 2
    assert [around[p : p + 201] for p in order] == sorted(around[p : p + 201] for p in range(5000))
    assert sizes[0] == 5000 and max(sizes[1:]) <= 600
