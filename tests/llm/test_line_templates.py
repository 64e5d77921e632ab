"""Line templates with variable words. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from changeyard.llm import line_templates


def _word(n: int) -> str:
    return "".join("abcdefghij"[int(d)] for d in str(n))


def test_templates_are_written_with_wildcards(spark):
    rng = random.Random(4)
    towns = ["Oslo", "Rome", "Lima"]
    rows = [(i, f"This story was filed by {_word(i)} in {rng.choice(towns)} for our readers\nOwn {_word(i)} {_word(i * 7)} words") for i in range(60)]
    rows += [(100 + i, "All rights are reserved") for i in range(11)]
    docs = spark.createDataFrame([*rows, (None, "All rights are reserved"), (300, None)], "doc_id long, text string")
    found = {r.template: (r.n_documents, r.n_lines) for r in line_templates.boilerplate_templates(docs).collect()}
    assert found.pop("All rights are reserved") == (11, 12)
    assert sum(n for n, _ in found.values()) == 60
    assert all(t.startswith("This story was filed by * in ") and t.endswith(" for our readers") for t in found)
    kept = {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()}
    assert all(kept[i] == text.split("\n")[1] for i, text in rows[:60]) and kept[None] == "All rights are reserved" and kept[300] is None


def test_frequent_values_share_a_template(spark):
    # Each name and each town is frequent, each pair of them is not.
    rows = [(i, f"Posted for you by {_word(i % 8)} in {_word(100 + i // 8)} today at last") for i in range(72)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert line_templates.drop_boilerplate(docs, 12).where("n_dropped = 1").count() == 72


def test_dropped_lines_have_enough_like_ones(spark):
    """Every dropped line agrees with lines of enough documents in SAME_WORDS of its places, by plain comparison."""
    rng = random.Random(9)
    rows = [(i, "\n".join("We say that " + " ".join(rng.choice("ab" if k < 4 else "efghijklmnop") for k in range(6)) for _ in range(3))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    at_least = defaultdict(int)
    lines = [(i, line.split()) for i, text in rows for line in text.split("\n")]
    for _, line in lines:
        near = {i for i, other in lines if sum(a == b for a, b in zip(line, other)) >= line_templates.SAME_WORDS * len(line)}
        at_least[" ".join(line)] = len(near)
    kept = {r.doc_id: r.text.split("\n") for r in line_templates.drop_boilerplate(docs).collect()}
    dropped = [line for i, text in rows for line in text.split("\n") if line not in kept[i]]
    assert dropped and all(at_least[line] >= line_templates.MIN_DOCUMENTS for line in dropped)


def test_steps_drop_the_rarest_words_first():
    places = np.array([1, 10, 100, 1000], np.int64)
    steps = list(line_templates.template_steps(np.array([40, 12, 12, 30]), places, 7))
    assert steps == [(12, 1111), (30, 1001)]
    assert list(line_templates.template_steps(np.empty(0, np.int64), np.empty(0, np.int64), 4)) == [(np.iinfo(np.int64).max, 0)]
