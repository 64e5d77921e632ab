"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was
measured and one bit per failed rule, so a policy is only a bit mask: another
policy, or the effect of dropping one rule, is computed from the ledger
without reading any text again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.text import documents, let, words

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named rule; ``fails`` maps the measurements to a boolean column. Its bit is its place in RULES."""

    name: str
    fails: Callable[[Column], Column]


# Bits are stored: append new rules, never reorder or reuse a place.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule("mostly_symbols", lambda m: 100 * m.n_symbols > 40 * m.n_words),
    Rule("repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule("overlong_words", lambda m: m.word_chars > 40 * m.n_words),
)

# Published policies by version: the rules that reject a document.
POLICIES = {
    1: ("too_few_words", "repeated_passages"),
    2: ("too_few_words", "repeated_passages", "mostly_symbols", "repeated_lines", "overlong_words"),
}
BASE_POLICY, CURRENT_POLICY = 1, 2


def policy_mask(version: int) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[version])


def _repeated_words(tokens: Column) -> Column:
    """Words inside any window of five words that occurs at least twice in the text."""
    windows = F.when(
        F.size(tokens) >= REPEAT_WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW),
            lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(REPEAT_WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def starts(keys: Column) -> Column:
        ordered = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

        def repeated(rows: Column) -> Column:
            same = lambda row, j: F.coalesce(F.get(rows, j)["key"] == row["key"], F.lit(False))
            return F.filter(rows, lambda row, j: same(row, j - 1) | same(row, j + 1))

        return F.array_sort(F.transform(let(ordered, repeated), lambda row: row["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda start, j: F.least(F.coalesce(F.get(at, j + 1) - start, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    return let(
        windows,
        lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("bigint")).otherwise(
            let(starts(keys), covered)
        ),
    )


def measure(text: Column) -> Column:
    """All measurements of a text as one struct; zeros for a null or blank text."""
    filled = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        F.struct(words(text).alias("words"), lines.alias("lines")),
        lambda parts: F.struct(
            F.size(parts["words"]).cast("bigint").alias("n_words"),
            F.length(F.array_join(parts["words"], "")).cast("bigint").alias("word_chars"),
            F.regexp_count(filled, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            F.size(parts["lines"]).cast("bigint").alias("n_lines"),
            (F.size(parts["lines"]) - F.size(F.array_distinct(parts["lines"]))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(parts["words"]).alias("n_repeat_words"),
        ),
    )


def failed_bits(measured: Column) -> Column:
    bits = F.lit(0).cast("bigint")
    for bit, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(rule.fails(measured), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed_bits``.

    Null and blank texts measure zero everywhere and fail ``too_few_words``.
    Repeated rows stay repeated. Other columns, whatever their names, are left out.
    """
    measured = docs.select(F.col(id_column).alias("doc_id"), measure(F.col(text_column)).alias("m"))
    return measured.select("doc_id", "m.*", failed_bits(F.col("m")).alias("failed_bits"))


def passes(bits: Column, version: int = CURRENT_POLICY) -> Column:
    return bits.bitwiseAND(F.lit(policy_mask(version)).cast("bigint")) == 0


def apply_rules(docs: DataFrame, version: int = CURRENT_POLICY, text_column: str = "text") -> DataFrame:
    """The documents that a policy keeps, with all their columns."""
    return docs.where(passes(failed_bits(measure(F.col(text_column))), version))


def rule_ablation(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that only this rule rejects.

    The ledger is first counted by failure bits, so at most two to the number of rules rows go on.
    """
    counts = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(policy_mask(version)).cast("bigint")).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << bit).cast("bigint").alias("bit")) for bit, r in enumerate(RULES) if r.name in POLICIES[version]])
    return (
        counts.select("bits", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's measurements and whether the current policy keeps it."""
    ledger = rule_ledger(documents(spark, corpus_dir))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed_bits"), BASE_POLICY)).alias("base_failed"),
        passes(F.col("failed_bits")).alias("kept"),
        "failed_bits",
    )
