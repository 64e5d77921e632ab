"""The corpus pipeline: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes the documents its predecessor kept and is written before the
next one reads them, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeyard.llm import decontamination, jaccard_join, mixing, quality_rules, sharding
from changeyard.llm.text import documents, written


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy."""
    return quality_rules.apply_rules(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{corpus_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares."""
    return mixing.mixed_corpus(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Give every document of the mix its shard and its place there."""
    return sharding.sharded_corpus(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every stage in turn: the documents worth training on, with all their columns, in shards."""
    docs = documents(spark, corpus_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, corpus_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, corpus_dir)
