"""Built-in column expressions that convert texts to warehouse types.

All of these run inside whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
_EXPONENT_NUMBER = r"^\s*([+-]?)(\d*)\.?(\d*)[eE]([+-]?\d+)\s*$"
# An exponent beyond any text's length.
_FAR = 1 << 40
# Keep sign, integer digits and at most three fraction digits of a plain number.
_FIRST_THREE_DECIMALS = r"^\s*([+-]?\d*)(\.\d{0,3})?\d*\s*$"
# Date (years 0001-9999), a space or T, time with an optional fraction of
# one to six digits.
_TIMESTAMP_TEXT = r"^(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def money(text: Column) -> Column:
    """Text to DECIMAL(10,2), rounded half away from zero from the exact text.

    Half-away-from-zero rounding to two places depends only on the third
    decimal, so a number is cut to three decimals by text (no double rounding,
    however many digits follow) and then rounded. In exponent forms the point
    is first moved in the text. Null for NaN, Infinity, other text, or a value
    that needs more than eight integer digits.
    """
    plain = F.regexp_replace(text, _FIRST_THREE_DECIMALS, "$1$2")
    cut = F.when(text.rlike(_PLAIN_NUMBER), plain).when(text.rlike(_NUMBER), _without_exponent(text))
    rounded = F.round(cut.try_cast("decimal(38,3)"), 2)
    return F.when(F.abs(rounded) < F.lit(100000000), rounded.try_cast("decimal(10,2)"))


def _without_exponent(text: Column) -> Column:
    """A number with exponent as plain text with three decimals; null for ten integer digits or more."""
    sign, whole, fraction, exponent = (F.regexp_extract(text, _EXPONENT_NUMBER, group) for group in (1, 2, 3, 4))
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    far = F.when(exponent.startswith("-"), F.lit(-_FAR)).otherwise(F.lit(_FAR))
    moved = F.greatest(F.lit(-_FAR), F.least(F.lit(_FAR), F.coalesce(exponent.try_cast("long"), far)))
    # The number of digits before the point, once leading zeros are gone.
    point = F.length(digits) - F.length(fraction) + moved
    place = F.greatest(F.lit(0), F.least(F.lit(10), point)).cast("int")
    before = F.when(place == 0, F.lit("0")).when(place < 10, F.rpad(F.substring(digits, F.lit(1), place), place, F.lit("0")))
    zeros = F.repeat(F.lit("0"), F.greatest(F.lit(0), F.least(F.lit(3), -point)).cast("int"))
    after = F.rpad(F.concat(zeros, F.substring(digits, place + 1, F.lit(3))), 3, "0")
    return F.when(digits == "", F.lit("0")).otherwise(F.concat(sign, before, F.lit("."), after))


def money_from_double(value: Column) -> Column:
    """A double amount to DECIMAL(10,2) via its shortest decimal text."""
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(value.isNotNull() & finite, money(value.cast("string")))


def timestamp_text(text: Column) -> Column:
    """`YYYY-MM-DD[ T]HH:MM:SS[.f{1,6}]` as TIMESTAMP_NTZ; null for any other form."""
    return F.when(
        text.rlike(_TIMESTAMP_TEXT),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def clock(now: str | datetime | None) -> Column:
    """The processing time in UTC: fixed, or for None the time when the query or micro-batch runs."""
    if now is None:
        return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    if isinstance(now, datetime):
        now = now.isoformat(sep=" ")
    return F.lit(str(now)).cast("timestamp_ntz")


def capture_text(ts: Column) -> Column:
    """ISO text of a time: `YYYY-MM-DDTHH:MM:SS`, plus `.ffffff` only if non-zero."""
    return F.translate(payload_time_text(ts), " ", "T")


def payload_time_text(ts: Column) -> Column:
    """Text of a time as documents carry it: `YYYY-MM-DD HH:MM:SS[.ffffff]`."""
    # The text of a time without zone never passes through the session's time zone.
    text = ts.cast("timestamp_ntz").cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def fit_text(text: Column, limit: int) -> Column:
    """Cut a text to its VARCHAR limit when only spaces lie beyond it.

    A longer text with other characters beyond the limit is kept whole so
    that :func:`fits` reports it.
    """
    return F.when(
        (F.length(text) > limit) & F.substring(text, limit + 1, 1 << 30).rlike(r"^ *\z"),
        F.substring(text, 1, limit),
    ).otherwise(text)


def fits(text: Column, limit: int) -> Column:
    """True when a (fitted) text is null or within its character limit."""
    return text.isNull() | (F.length(text) <= limit)
