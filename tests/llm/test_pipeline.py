"""The corpus pipeline from documents to shards."""

from __future__ import annotations

import corpus_pipeline
from changeyard.llm.sharding import sharded_corpus


def test_kept_documents_arrive_whole_in_shards(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert 0.3 * documents.count() < len(rows)
    known = {tuple(r) for r in documents.collect()}
    assert all(tuple(r)[:-2] in known for r in rows)
    for shard in {r.shard for r in rows}:
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_clashing_columns_survive_sharding(spark):
    docs = spark.createDataFrame([(1, "a", 7, "x", 9), (None, None, 8, "y", 9)], "doc_id long, text string, size int, first string, shard int")
    rows = sharded_corpus(docs, 2)
    assert rows.columns == ["doc_id", "text", "size", "first", "shard", "slot"]
    assert sorted((r["size"], r["first"]) for r in rows.collect()) == [(7, "x"), (8, "y")]
    assert sharded_corpus(docs.limit(0), 2).count() == 0
