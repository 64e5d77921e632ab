"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but what offends is a sentence. Each
sentence gets its own probability, and a document is toxic unless none of its
sentences is (noisy-or). Training on document labels thus also finds the
offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.text import chunks, documents, word_hashes

SAMPLE_DOCUMENTS, SAMPLE_BYTES = 8000, 1 << 15
FEATURE_BITS = 20
FEATURES_KEPT = 4000
ROUNDS = 300
_SENTENCE_END = re.compile(rb"(?<=[.!?])\s+|\n")
_EDGES = b".,;:!?\"'()[]"


def sentences(text: bytes | None) -> list[bytes]:
    return [s for s in _SENTENCE_END.split(text or b"") if s.strip()]


def word_features(words: list[bytes]) -> np.ndarray:
    """Hashed features of each word: itself and its first four and five bytes, which group inflected forms."""
    plain = [w.lower().strip(_EDGES) for w in words]
    kinds = (plain, [b"4" + w[:4] for w in plain], [b"5" + w[:5] for w in plain])
    return np.stack([(word_hashes(k) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for k in kinds], 1) if words else np.empty((0, 3), np.int32)


@dataclass
class SentenceModel:
    """Weights by feature; a sentence's log odds are the bias plus those of its words.

    What a sentence without any evidence would have is taken off its
    probability, so that clean sentences never add up, however many there are.
    """

    weights: np.ndarray
    bias: float

    def sentence_scores(self, texts: list[bytes | None], known: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of all sentences, and the number of sentences per text. ``known`` caches word weights."""
        split = [sentences(t) for t in texts]
        words = [s.split() for doc in split for s in doc]
        if len(known) > 1_000_000:
            known.clear()
        new = list({w for s in words for w in s if w not in known})
        known.update(zip(new, self.weights[word_features(new)].sum(1).tolist()))
        odds = np.array([self.bias + sum(map(known.__getitem__, s)) for s in words])
        none = 1 / (1 + np.exp(-self.bias))
        scores = np.maximum(0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - none) / (1 - none)
        return scores, np.array([len(s) for s in split], np.int64)


def noisy_or(scores: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Probability that any sentence of a text is toxic; 0 without sentences."""
    clean = np.r_[0.0, np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-12)))]
    ends = np.cumsum(per_text)
    return 1 - np.exp(clean[ends] - clean[ends - per_text])


def train(docs: list[tuple[bytes | None, int]]) -> SentenceModel:
    """Fit the sentence model to labelled texts by gradient ascent on the noisy-or likelihood.

    Only the features most associated with the label are kept, and only as
    evidence for it, so ordinary words never count.
    """
    labels = np.array([y for _, y in docs], float)
    model = SentenceModel(np.zeros(1 << FEATURE_BITS), -9.0)
    if not labels.any():
        return model
    features, places, ends, toxic, clean = [], [], 0, *np.zeros((2, 1 << FEATURE_BITS))
    for i, (text, label) in enumerate(docs):
        split = [s.split() for s in sentences(text)]
        features.append(word_features([w for s in split for w in s]).ravel())
        places.append(np.repeat(np.arange(ends, ends + len(split), dtype=np.int32), [3 * len(s) for s in split]))
        ends += len(split)
        (toxic if label else clean)[np.unique(features[i])] += 1
    rate = (toxic + 0.1) / labels.sum() / ((clean + 1) / max(1, (1 - labels).sum()))
    kept = np.argsort(-np.where(toxic >= 3, np.log(rate) * np.sqrt(toxic), -1.0))[:FEATURES_KEPT]
    kept = kept[(toxic[kept] >= 3) & (rate[kept] > 3)]
    if not len(kept):
        return model
    place = np.full(1 << FEATURE_BITS, -1)
    place[kept] = np.arange(len(kept))
    used = [place[f] >= 0 for f in features]
    doc_of = np.repeat(np.arange(len(docs)), [len(np.unique(p[u])) for p, u in zip(places, used)])
    pairs = np.unique(np.concatenate([p[u].astype(np.int64) * len(kept) + place[f[u]] for f, p, u in zip(features, places, used)]))
    rows, sentence = np.unique(pairs // len(kept), return_inverse=True)
    doc, feature = doc_of, pairs % len(kept)
    weights, speed = np.zeros(len(kept)), np.full(len(kept), 1e-6)
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-np.clip(model.bias + np.bincount(sentence, weights[feature], len(rows)), -30, 30)))
        none = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels)))
        pull = p * np.where(labels[doc] == 1, none[doc] / np.maximum(1 - none[doc], 1e-9), -1.0)
        slope = np.bincount(feature, pull[sentence], len(kept)) - 0.01 * weights
        speed += slope**2
        weights = np.maximum(0, weights + 0.5 * slope / np.sqrt(speed))
    model.weights[kept] = weights
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> list[tuple[bytes | None, int]]:
    """At most ``most`` labelled texts of SAMPLE_BYTES or less, a random choice that every run repeats; unlabelled rows are left out."""
    chosen = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length(F.coalesce("text", F.lit(b""))) <= SAMPLE_BYTES)
    found = texts.join(F.broadcast(chosen), "doc_id")
    return [(row.text and bytes(row.text), int(row.toxic)) for row in found.orderBy(F.xxhash64("doc_id")).select("text", "toxic").toLocalIterator()]


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``(doc_id, score, predicted, worst_sentence)`` per row; null and blank texts score 0 and have no sentence."""
    weights, bias = docs.sparkSession.sparkContext.broadcast(model.weights), model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = SentenceModel(weights.value, bias), {}
        for batch in chunks(batches):
            scores, per_text = own.sentence_scores(batch["text"].to_pylist(), known)
            whole = noisy_or(scores, per_text)
            starts = np.cumsum(per_text) - per_text
            worst = [int(np.argmax(scores[s : s + n])) if n else None for s, n in zip(starts, per_text)]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(whole), pa.array((whole >= 0.5).astype(np.int32)), pa.array(worst, pa.int32())],
                ["doc_id", "score", "predicted", "worst_sentence"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double, predicted int, worst_sentence int")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's toxicity under a model learned from four fifths of the labels."""
    docs, labels = documents(spark, corpus_dir), spark.read.parquet(f"{corpus_dir}/labels.parquet")
    model = train(labelled_sample(docs, labels.where(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "worst_sentence")
