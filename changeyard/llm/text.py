"""Words, sizes and table access shared by the corpus operators.

A word is a run of bytes other than the six ASCII blanks (space and tab to
carriage return), which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.session import new_work_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def hashed_sample(rows: DataFrame, key: str, total: int, most: int) -> DataFrame:
    """About ``most`` of ``total`` rows or all if fewer, chosen by a hash of their key, so that every run takes the same."""
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < F.lit((most << 40) // total))


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder of the shared work folder and read back.

    Later steps start from those files, also after an executor is lost.
    """
    folder = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most_bytes`` of text at most, or a single row."""
    for batch in batches:
        start, held = 0, 0
        for row, size in enumerate(pa.compute.binary_length(batch[column]).fill_null(0).to_pylist()):
            if row > start and held + size > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.empty(0, np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + n]
    return out
