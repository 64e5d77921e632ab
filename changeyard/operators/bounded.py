"""Bounded reads: at most n raw messages after a position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_read(messages: DataFrame, start: int | None, n: int) -> tuple[DataFrame, int | None]:
    """The ``n`` messages with the lowest seq above ``start``, and the next start.

    Messages count before any decoding, so junk, filtered and repeated
    messages use up the limit. The next start is the highest seq returned
    (None when nothing is left); a read from it continues with no gap and
    no overlap. Planned as a per-partition top-n merged on one task, so the
    log is never sorted as a whole.
    """
    after = messages if start is None else messages.where(F.col("seq") > F.lit(start))
    rows = after.orderBy("seq").limit(n)
    last = rows.agg(F.max("seq").alias("last")).first()["last"]
    return rows, (None if last is None else int(last))
