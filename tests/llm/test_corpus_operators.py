"""The corpus operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import random

import pytest

from changeyard.llm import (
    decontamination, jaccard_join, language_model, line_templates, mixing,
    personal_data, quality_rules, sharding, substring_dedup, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, node string, block string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, shared passages, null, empty, blank and a long one."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["alpha", "beta", "gamma", "Delta", "épée", "zeta"]) + str(rng.randrange(40)) for _ in range(n))
    long, shared = say(400), say(30)
    near = long.split()
    near[7] = "changed"
    rows = [long, None, "", " \n\t", long, " ".join(near), "one", shared, say(50) + " " + shared, shared + "\n" + say(60), say(5000)]
    return dict(enumerate(rows + [say(rng.randrange(1, 80)) for _ in range(30)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_quality_measurements(docs, texts, nothing):
    for row in quality_rules.rule_ledger(docs).collect():
        words, at = _words(texts[row.doc_id]), {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert bool(row.failed_bits & 1) == (len(words) < 10)
    assert quality_rules.apply_rules(docs).columns == docs.columns
    assert quality_rules.apply_rules(nothing).count() == 0


def test_shards_are_even_and_numbered(docs, nothing):
    rows = sharding.shard_documents(docs, shards=3).collect()
    for shard in range(3):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert len(rows) == docs.count() and sharding.shard_documents(nothing).count() == 0


def test_rebalancing_keeps_most_slots(spark):
    sizes = spark.range(64).selectExpr("cast(id as int) virtual_slot", "10 + id bytes", "1L n_rows")
    first = sharding.assign_slots(sizes, 4)
    grown = sharding.assign_slots(sizes, 5, first)
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, grown))
    assert set(new.values()) == set(range(5)) and sum(10 + s for s in old if old[s] == new[s]) > 0.7 * sum(10 + s for s in old)
    assert grown.first().version == first.first().version + 1


def test_mix_reaches_targets(docs, texts, nothing):
    rows = mixing.mix_documents(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_documents(docs).collect())
    assert all(r.taken <= 3 * r.size and r.size == len(_words(texts[r.doc_id])) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02, abs=5)
    assert mixing.mix_documents(nothing).count() == 0 and mixing.mixed_corpus(docs).columns == docs.columns


@pytest.mark.parametrize("block_passages", [10, 1_000_000])
def test_benchmark_passages(spark, docs, texts, nothing, block_passages):
    items = {1: texts[7], 2: "ONE", 3: None, 4: texts[7]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark, docs.doc_id, block_passages).collect()
    for row in found:
        words, hit = decontamination.passage_words((texts[row.row] or "").encode()), set()
        for item in items.values():
            own = decontamination.passage_words((item or "").encode())
            width = min(10, len(own))
            windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
            hit |= {j for i in range(len(words) - width + 1) if tuple(words[i : i + width]) in windows for j in range(i, i + width)}
        assert {j for f in row.found for j in range(f.first, f.end)} == hit
    assert decontamination.clean_documents(nothing, benchmark).count() == 0
    assert decontamination.clean_documents(docs, benchmark.limit(0)).count() == docs.count()


def test_near_duplicate_groups(docs, texts, nothing):
    def shingles(text):
        words = (text or "").lower().encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = jaccard_join.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in texts}
    assert jaccard_join.near_duplicate_groups(nothing).count() == 0
    kept = jaccard_join.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_repeated_passages_go(docs, texts, nothing):
    seen = {}
    for row in sorted(substring_dedup.remove_repeated_passages(docs).collect()):
        words = _words(texts[row.doc_id])
        gone = {j for i in range(len(words) - 19) if seen.setdefault(tuple(words[i : i + 20]), (row.doc_id, i)) != (row.doc_id, i) for j in range(i, i + 20)}
        assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_symbol_costs_are_probabilities():
    text = b"the cat sat on the mat and the dog sat on the log" * 3
    found, _ = language_model.grams([text])
    keys, counts = language_model._count(found, [1] * len(found))
    context = keys[0] >> 8 << 8
    every = [k for k in range(context, context + 256)]
    keys, counts = language_model._count([*keys, *every], [*counts, *[0] * 256])
    own = language_model.estimates(keys, counts, range(language_model.ORDER + 1))[1][(keys >> 8 << 8) == context]
    assert own.sum() == pytest.approx(1, abs=0.02)


def test_text_scores(docs, texts, nothing):
    rows = language_model.score_documents(docs, docs.doc_id % 5 == 0).collect()
    assert len(rows) == len(texts) and all(r.score < 0 and r.n_tokens == len(_words(texts[r.doc_id])) + 1 for r in rows)
    assert language_model.score_documents(nothing, nothing.doc_id == 0).count() == 0


def test_toxic_sentences_are_found(spark):
    # Made-up sentences for the test; "grork" stands for an insult.
    rng = random.Random(1)
    say = lambda: " ".join(rng.choice(["rain", "tree", "road", "song", "lake"]) for _ in range(8)) + "."
    rows = [(i, " ".join([say(), "You grork." if i % 4 == 0 else say(), say()]), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train([(t.encode(), y) for _, t, y in rows[:120]])
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows[120:]] + [(900, None), (901, "")], "doc_id long, text string")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(scored[i].predicted == y for i, _, y in rows[120:])
    assert all(scored[i].worst_sentence == 1 for i, _, y in rows[120:] if y)
    assert scored[900].score == scored[901].score == 0


def test_personal_data_spans(spark):
    # Made-up addresses and numbers for the test.
    text = "Écrit à ann.b@mail.example.com, 10.0.0.7 or +1 (555) 010-2030; 4111 1111 1111 1111 but 300.1.1.1 no"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.train([text])).collect()}
    assert len(rows[1].base) == 4 and set(rows[1].base) <= set(rows[1].spans) and rows[2].spans == rows[3].spans == []


def test_boilerplate_lines_go(spark, nothing):
    rows = [(i, f"Own words of text {'abcdefghijkl'[i]}\nPage {i} of 12 was printed here\n\nend{i}x") for i in range(12)]
    docs = spark.createDataFrame([*rows, (20, None), (21, "")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()}
    assert all("Page" not in kept[i] and "\n\n" in "\n" + kept[i] + "\n" for i, _ in rows)
    assert kept[20] is None and kept[21] == "" and line_templates.drop_boilerplate(nothing).count() == 0


def test_templates_of_large_leaves_go(spark):
    # Made-up lines: one template with a new name in every document, among many unlike lines that start the same.
    word = lambda n: "".join("abcdefghij"[int(d)] for d in str(n))
    rows = [(i, f"This page was written by {word(i)} today") for i in range(30)]
    rows += [(i, f"This page was {word(i)} {word(7 * i)} {word(3 * i)} {word(5 * i)} {word(9 * i)}") for i in range(1000, 3500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dropped = {r.doc_id for r in line_templates.drop_boilerplate(docs).where("n_dropped > 0").collect()}
    assert dropped == set(range(30))


def test_like_lines_of_one_document_stay(spark):
    # Made-up list of like sentences, all in one document.
    text = "\n".join(f"The best town to visit is {'abcdefghijkl'[i]}" for i in range(12))
    docs = spark.createDataFrame([(1, text), (2, "Other words")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.drop_boilerplate(docs).collect()} == {1: text, 2: "Other words"}


def test_small_sources_reach_their_targets(spark):
    # Made-up texts: twelve short ones beside a source of six million words.
    docs = spark.range(72).selectExpr("id doc_id", "if(id < 12, 'small', 'large') source", "if(id < 12, 'a b c d e', repeat('a ', 100000)) text")
    small = mixing.mix_documents(docs).where("source = 'small'").collect()
    assert [r.taken for r in small] == [15] * 12


def test_an_old_slot_map_places_new_documents(spark, tmp_path):
    texts = lambda n: spark.range(n).selectExpr("id doc_id", "repeat('x', cast(id % 50 as int)) text")
    first = sharding.assign_slots(sharding.slot_sizes(sharding.document_records(texts(500))), 4)
    assert sharding.write_slot_map(first, f"{tmp_path}/map") == 1
    old = sharding.read_slot_map(spark, f"{tmp_path}/map")
    rows = sharding.shard_documents(texts(5000), slot_map=old).groupBy("shard").count().collect()
    assert sum(r["count"] for r in rows) == 5000 and all(1000 < r["count"] < 1500 for r in rows)
    grown = sharding.assign_slots(sharding.slot_sizes(sharding.document_records(texts(500))), 5, old)
    assert sharding.write_slot_map(grown, f"{tmp_path}/map") == 2
    assert sharding.read_slot_map(spark, f"{tmp_path}/map").count() == sharding.read_slot_map(spark, f"{tmp_path}/map", 1).count() == sharding.SLOTS


def test_near_duplicate_removal_keeps_rows_without_id(spark):
    rows = [(None, "one two three four five six"), (None, "other words in this text here"), (1, "one two three four five six"), (2, "other words in this text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(jaccard_join.drop_near_duplicates(docs).collect(), key=str) == sorted(docs.collect(), key=str)
