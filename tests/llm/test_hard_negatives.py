"""Hard negatives against a full sort of all scores. The vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from changeyard.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string, subtree string"


def expected(rows: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    kept = {}
    for vec_id, label, vector, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        ints = tuple(int(np.floor(256 * float(np.float32(x)))) for x in vector)
        kept[vec_id] = min(kept.get(vec_id, (label, ints)), (label, ints))
    out = set()
    for anchor, (label, own) in kept.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, other)), i, other_label) for i, (other_label, other) in kept.items())
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            fits = [r for r in ranked if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:negatives]
            out |= {(anchor, positive, place + 1, r[1], -score, -r[0]) for place, r in enumerate(fits)}
    return out


def some_rows(seed: int, n: int = 600) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(size=5) / 3).tolist(), "x", "y") for i in range(n)]
    rows += [(n + i, i % 3, [0.5, 0.5, 0.25, 0.0, 1.0], None, None) for i in range(150)]  # one very common vector
    nan = float("nan")
    return rows + [
        (None, 1, [1.0] * 5, None, None), (5000, None, [1.0] * 5, None, None), (5001, 1, None, None, None),
        (5002, 1, [1.0, None, 1.0, 1.0, 1.0], None, None), (5003, 1, [nan] * 5, None, None), (5004, 1, [float("inf")] * 5, None, None),
        (5010, 2, [2.0], None, None), (5020, 2, [], None, None), (20, 3, [9.0] * 5, None, None), rows[7], rows[7],
    ]


@pytest.mark.parametrize("block_rows, team_anchors", [(40, 7), (4096, 512)])
def test_finds_what_a_full_sort_finds(spark, monkeypatch, block_rows, team_anchors):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hn, "TEAM_ANCHORS", team_anchors)
    rows = some_rows(block_rows)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), every=10, positives=3, negatives=4).collect()
    assert {tuple(r) for r in found} == expected(rows, 10, 3, 4)
    assert len(found) == len(set(found)) > 100


def test_tables_without_anchors_or_partners(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(1, 1, [1.0], None, None)], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(100, 1, [1.0], None, None)], SCHEMA)).count() == 0


def test_only_subtrees_out_of_reach_are_skipped():
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.integers(-20, 20, (200, 3)) + centre for centre in ([300, 0, 0], [0, 300, 0], [-300, 0, 90])])
    points = hn.SplitPoints(rows, 6, float((rows**2).sum(1).max()))
    subtree, scores = points.place(rows), rows @ rows.T
    low, high = np.full(len(rows), 50_000), np.full(len(rows), 80_000)
    reached = points.reached(rows, low, high)
    row, other = np.nonzero((scores >= 50_000) & (scores <= 80_000))
    assert reached[row, subtree[other]].all()
    assert not reached.all()
