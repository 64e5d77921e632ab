"""The byte model and the word scores against a direct reading of their rules, on texts made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeyard.llm import language_model


def byte_model(texts: list[bytes], order: int = 5):
    """log10 probability of a text, from counts per context kept in plain dictionaries."""
    seen = defaultdict(Counter)
    for text in texts:
        padded = b"\0" * order + text + b"\0"
        for i in range(order, len(padded)):
            for k in range(order + 1):
                seen[padded[i - k : i]][padded[i]] += 1

    def chances(context: bytes) -> list[float]:
        shorter = chances(context[1:]) if context else [1 / 256] * 256
        counts = seen.get(context)
        if not counts:
            return shorter
        n, kinds = sum(counts.values()), len(counts)
        left = 1 - sum(shorter[s] for s in counts)
        return [counts[s] / (n + kinds) if s in counts else kinds / (n + kinds) * shorter[s] / left for s in range(256)]

    def score(text: bytes) -> float:
        padded = b"\0" * order + text + b"\0"
        return sum(math.log10(chances(padded[i - order : i])[padded[i]]) for i in range(order, len(padded)))

    return score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    say = lambda: " ".join(rng.choice(["The", "then", "other", "épée", "thin", "x9", "OTTER"]) for _ in range(rng.randrange(1, 25)))
    return {**{i: say() for i in range(40)}, 40: None, 41: "", 42: "unseen Ωords", 43: " \n "}


def test_scores_follow_the_rules(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 200)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") % 4 == 2).collect()}
    data = {i: (t or "").encode().lower() for i, t in texts.items()}
    train = [t for i, t in data.items() if i % 4 != 2]
    counts = Counter(w for t in train for w in [*t.split(), None])
    n, kinds, score = sum(counts.values()), len(counts), byte_model(train)
    assert rows.keys() == data.keys()
    for i, text in data.items():
        words = [*text.split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in words)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (i % 4 == 2, len(words), sum(counts[w] > 0 for w in words), n)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score == pytest.approx(score(text), rel=1e-4)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r.score for r in language_model.score_documents(docs, F.lit(True)).collect()}
    assert rows == {1: pytest.approx(-4 * math.log10(256), rel=1e-5), 2: pytest.approx(-math.log10(256), rel=1e-5)}
    assert language_model.score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_estimates_are_the_same_in_one_step_or_two():
    keys, _ = language_model.grams([b"the thin otter then other"])
    keys, counts = np.unique(keys, return_counts=True)
    near, near_counts = np.unique(keys & 0xFFFFFF, return_inverse=True)
    shared = language_model.estimates(near, np.bincount(near_counts, counts), range(3))
    whole, stepped = language_model.estimates(keys, counts, range(6)), language_model.estimates(keys, counts, range(3, 6), shared)
    assert np.array_equal(whole[0], keys) and np.allclose(whole[1], stepped[1])
