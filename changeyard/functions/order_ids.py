"""Order id arithmetic: the numeric suffix and the storage bucket of an order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits between the first '-' and the next '-' (or the end) of an order id.
_ORDER_NUMBER = r"^[^-]*-([0-9]+)(-|\z)"

# Storage buckets of a table: at least this many, and one per so many changes
# that it is built from, since one task merges a bucket.
DEFAULT_BUCKETS = 16
CHANGES_PER_BUCKET = 1_000_000


def order_number(order_id: Column) -> Column:
    """Numeric suffix of an order id, or null when it does not parse."""
    digits = F.regexp_extract(order_id, _ORDER_NUMBER, 1)
    return F.when(digits != "", digits.try_cast("long"))


def buckets_for(changes: int) -> int:
    """Storage buckets for a table built from so many changes."""
    return max(DEFAULT_BUCKETS, -(-changes // CHANGES_PER_BUCKET))


def order_bucket(order_id: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Storage bucket of an order by the hash of its id, so that buckets are of equal size whatever the ids look like."""
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("long")
