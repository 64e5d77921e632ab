"""Spelling variants against a comparison of all pairs. The words are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from changeyard.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def some_words(seed: int) -> dict[str, int]:
    rng, counts = random.Random(seed), {}
    while len(counts) < 500:
        word = "".join(rng.choices("abcéÿ", k=rng.randint(1, 7)))
        counts[word] = 2 ** rng.randint(0, 9)
    return counts | {"a" * 3000: 9, "a" * 2999 + "b": 2, "a" * 3001: 30, "aaaaab": 1}


@pytest.mark.parametrize("cell_words, sample_words", [(20, 100), (1 << 12, 1 << 16)])
def test_forms_and_roots(spark, monkeypatch, cell_words, sample_words):
    monkeypatch.setattr(sv, "CELL_WORDS", cell_words)
    monkeypatch.setattr(sv, "SAMPLE_WORDS", sample_words)
    counts = some_words(cell_words)
    words = spark.createDataFrame([(word, n, "clashing name") for word, n in counts.items()], "word string, n long, near string")
    found = sv.spelling_variants(words).collect()
    assert {tuple(row) for row in found} == expected(counts)
    assert len(found) == len(counts)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Hello HELLO hell0 Étude étude", None, "", "hello-Ærø ærøskøbing×ø", "界hello界", "abcd " * 9]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, n long")
    assert {tuple(r) for r in sv.word_counts(docs).collect()} == {("hello", 4), ("Étude", 1), ("étude", 1), ("ærøskøbing×ø", 1)}
    assert [tuple(r) for r in sv.document_spelling_variants(docs).collect()] == [("hello", None, "hello", 4, 0, None)]
    assert sv.document_spelling_variants(docs.limit(0)).count() == 0


def test_a_word_reaches_every_leaf_that_holds_a_neighbour():
    words = [w for w in some_words(4) if len(w) == 5]
    counts, leaves = sv.letter_counts(sv._codes(words, 5)), []
    tree = sv.build_tree(counts, 4, leaves)
    reached = {(leaf, row) for leaf, rows in sv.reach(tree, counts, 1, 1) for row in rows}
    assert sorted(np.concatenate(leaves)) == list(range(len(words)))
    assert all((leaf, row) in reached for leaf, own in enumerate(leaves) for other in own for row, word in enumerate(words) if one_edit(word, words[other]))
    assert len(reached) < len(leaves) * len(words) / 2
