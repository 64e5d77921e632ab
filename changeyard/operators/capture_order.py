"""The order in which changes were captured, for logs whose positions don't tell it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeyard.functions.conversions import timestamp_text


def capture_position(position: str) -> Column:
    """A decoded message's place in capture order, comparable with ``<`` and usable in place of ``seq``.

    Its capture time comes first, missing and unreadable ones before all
    others. Ties go by arrival at the broker, then by ``position`` in the log.
    """
    return F.struct(timestamp_text(F.col("timestamp")).alias("captured"), F.col("ts"), F.col(position).alias("pos"))
