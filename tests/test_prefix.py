"""Chunked per-key running maximum and previous row, against plain loops.

Rows are generated for the test: one hot key holding most rows, plus others.
"""

from __future__ import annotations

import random

import pytest

from changeyard.functions.prefix import in_chunks, max_before, with_previous


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for seq in range(1, 2001):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(40)}"
        data.append((seq, key, rnd.randrange(1000), rnd.randrange(50)))
    return data, spark.createDataFrame(data, "seq long, key string, value long, pos long")


@pytest.mark.parametrize("chunks", [1, 3, 64])
def test_max_before(spark, rows, chunks):
    data, df = rows
    want, best = {}, {}
    for seq, key, value, _ in data:
        want[seq] = best.get(key)
        best[key] = value if key not in best else max(best[key], value)
    got = {r["seq"]: r["m"] for r in max_before(df, "key", "seq", "value", "m", chunks=chunks).collect()}
    assert got == want


@pytest.mark.parametrize("chunks", [1, 5, 64])
def test_with_previous(spark, rows, chunks):
    data, df = rows
    by_key: dict = {}
    for seq, key, value, pos in data:
        by_key.setdefault(key, []).append((pos, seq, value))
    want = {}
    for items in by_key.values():
        items.sort()
        want[items[0][1]] = None
        for (p0, s0, v0), (p1, s1, v1) in zip(items, items[1:]):
            want[s1] = (v0, s0)
    got = {
        r["seq"]: (None if r["prev"] is None else (r["prev"]["value"], r["prev"]["seq"]))
        for r in with_previous(df, "key", "pos", "seq", ["value", "seq"], "prev", chunks=chunks).collect()
    }
    assert got == want


def test_chunks_hold_equal_shares_despite_an_outlier(spark):
    rows = spark.range(1000).selectExpr("if(id = 999, 1000000000000L, id) as pos")
    assert max(r["count"] for r in in_chunks(rows, "pos", 10).groupBy("_chunk").count().collect()) <= 110
