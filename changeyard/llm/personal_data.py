"""Find personal data with patterns and a semi-Markov conditional random field.

Patterns give the certain spans. The random field scores whole candidate spans
of up to four words by their shape, digits and length, and dynamic programming
picks boundaries and types together. It learns from the pattern spans of a
bounded sample and adds spans that look alike but that the patterns miss.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.text import chunks, documents

KINDS = ("email", "ip", "card", "phone")
LONGEST_SPAN = 4
PIECE_WORDS, OVERLAP_WORDS = 256, 16
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 4000, 1 << 15
ROUNDS = 12
SURE = 0.95

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield "email", start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans that follow a fixed pattern, by kind and then by place."""
    if not _CLUE.search(text):
        return []
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        number = _digits(m[0]) if m.end() - m.start() <= 40 else ""
        if 16 <= len(number) <= 19 and luhn(number):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return spans


def regions(text: str) -> Iterator[tuple[list[tuple[int, int]], int, int]]:
    """Words that spans could consist of, as places without surrounding punctuation.

    A region starts with a digit or at sign and ends where so many words have
    neither that no span crosses them. A long one comes in pieces, which
    overlap; of each piece, the spans that start in the given range count.
    """
    done = 0
    while clue := _CLUE.search(text, done):
        start = clue.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        words, last = [], 0
        for m in _WORD.finditer(text, start):
            own = m[0].rstrip(".,;:!?\"'")
            if own:
                words.append((m.start(), m.start() + len(own)))
            if _CLUE.search(own):
                last = len(words)
            done = m.end()
            if len(words) - last >= LONGEST_SPAN - 1:
                break
        words = words[:last]
        for first in range(0, len(words), PIECE_WORDS):
            before = max(0, first - OVERLAP_WORDS)
            yield words[before : first + PIECE_WORDS + OVERLAP_WORDS], first - before, first - before + PIECE_WORDS


def span_features(text: str, words: int) -> list[str]:
    """Features of a whole candidate span: its shape and the parts of that shape, digits and words."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), text))[:40]
    number = _digits(text)
    parts = {shape[i : i + 4] for i in range(0, max(1, len(shape) - 3), 2)}
    return [f"shape {shape}", f"digits {len(number)}", f"words {words}", f"luhn {len(number) > 12 and luhn(number)}", "any", *(f"part {p}" for p in sorted(parts))]


class SpanField:
    """Weights by (kind, feature). A word outside any span scores 0."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = {} if weights is None else weights

    def candidates(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, str | None, list[str]]]:
        """Every segment (first word, end word, kind or None, features) by end word."""
        found = []
        for end in range(1, len(words) + 1):
            found.append((end - 1, end, None, []))
            for first in range(max(0, end - LONGEST_SPAN), end):
                span = text[words[first][0] : words[end - 1][1]]
                if len(span) <= 80 and _CLUE.search(text, *words[first]) and _CLUE.search(text, *words[end - 1]):
                    features = span_features(span, end - first)
                    found += [(first, end, kind, features) for kind in KINDS]
        return found

    def probabilities(self, n: int, candidates: list) -> list[float]:
        """How likely each candidate is part of the segmentation, over all segmentations."""
        scores = [sum(self.weights.get((kind, f), 0.0) for f in features) for _, _, kind, features in candidates]
        before, after = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)
        for (first, end, _, _), s in zip(candidates, scores):
            before[end] = add(before[end], before[first] + s)
        for (first, end, _, _), s in zip(reversed(candidates), reversed(scores)):
            after[first] = add(after[first], after[end] + s)
        return [math.exp(min(0.0, before[c[0]] + s + after[c[1]] - before[n])) for c, s in zip(candidates, scores)]

    def spans(self, text: str) -> list[Span]:
        """Spans that the model is sure of. As each has most of the probability, no two overlap."""
        found = []
        for words, low, high in regions(text):
            segments = self.candidates(text, words)
            for (first, end, kind, _), p in zip(segments, self.probabilities(len(words), segments)):
                if kind and p >= SURE and low <= first < high and not (found and words[first][0] < found[-1][2]):
                    found.append((kind, words[first][0], words[end - 1][1]))
        return found


def train(texts: list[str], rounds: int = ROUNDS) -> SpanField:
    """Fit the field to the pattern spans of some texts by stochastic gradient ascent."""
    field, speed = SpanField(defaultdict(float)), defaultdict(lambda: 1e-3)
    examples = []
    for text in texts:
        known = {(start, end): kind for kind, start, end in pattern_spans(text)}
        for words, _, _ in regions(text):
            segments = field.candidates(text, words)
            right = [kind is not None and known.get((words[first][0], words[end - 1][1])) == kind for first, end, kind, _ in segments]
            examples.append((len(words), segments, right))
    for _ in range(rounds):
        for n, segments, right in examples:
            for (_, _, kind, features), p, gold in zip(segments, field.probabilities(n, segments), right):
                if kind and abs(gold - p) > 1e-3:
                    for f in features:
                        speed[kind, f] += (gold - p) ** 2
                        field.weights[kind, f] += 0.3 * (gold - p) / math.sqrt(speed[kind, f])
    return SpanField(dict(field.weights))


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``(doc_id, base, spans)`` per row: pattern spans, and these with the model's, as ``kind:start:end`` lists.

    Places count code points, ends are exclusive, and lists go by kind and
    place. The model never removes or overlaps a pattern span. Null texts have none.
    """
    weights = docs.sparkSession.sparkContext.broadcast(field.weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanField(weights.value)
        for batch in chunks(batches):
            base, all_spans = [], []
            for text in batch["text"].to_pylist():
                found = pattern_spans(text) if text else []
                more = [s for s in (own.spans(text) if text else []) if all(s[2] <= b[1] or s[1] >= b[2] for b in found)]
                base.append([f"{k}:{a}:{b}" for k, a, b in found])
                all_spans.append([f"{k}:{a}:{b}" for k, a, b in sorted(found + more, key=lambda s: (KINDS.index(s[0]), s[1]))])
            yield pa.record_batch([batch["doc_id"], pa.array(base, pa.list_(pa.string())), pa.array(all_spans, pa.list_(pa.string()))], ["doc_id", "base", "spans"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(find, "doc_id long, base array<string>, spans array<string>")


def sample_texts(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> list[str]:
    """At most ``most`` texts of SAMPLE_BYTES or less to learn from, a random choice that every run repeats."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").rlike("[0-9@]") & (F.octet_length("text") <= SAMPLE_BYTES))
    return [row.text for row in texts.orderBy("doc_id", "text").select("text").toLocalIterator()]


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of pattern spans, and all spans."""
    docs = documents(spark, corpus_dir)
    found = find_personal_data(docs, train(sample_texts(docs)))
    kinds = F.transform("base", lambda span: F.substring_index(span, ":", 1))
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join("base", ",").cast("binary"), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))
