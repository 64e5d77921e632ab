"""Conversion expressions on hand-picked texts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changeyard.functions.conversions import (
    capture_text,
    clock,
    fit_text,
    fits,
    money,
    money_from_double,
    payload_time_text,
    timestamp_text,
)

MONEY_CASES = [
    ("1.005", Decimal("1.01")),
    ("-1.005", Decimal("-1.01")),
    ("1.0049999999999999999999999", Decimal("1.00")),
    ("2.675", Decimal("2.68")),
    (" 12 ", Decimal("12.00")),
    ("+5.", Decimal("5.00")),
    (".5", Decimal("0.50")),
    ("99999999.994", Decimal("99999999.99")),
    ("99999999.995", None),
    ("1.287E8", None),
    ("1.5e2", Decimal("150.00")),
    ("1e-30", Decimal("0.00")),
    ("NaN", None),
    ("Infinity", None),
    ("", None),
    ("12a", None),
    ("0x10", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", MONEY_CASES)
def test_money(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(money(F.col("t")).alias("m")).first()["m"] == expected


@pytest.mark.parametrize(
    "value,expected",
    [(474.03499999999997, Decimal("474.03")), (85.485, Decimal("85.49")), (float("nan"), None), (1e8, None), (None, None)],
)
def test_money_from_double(spark, value, expected):
    df = spark.createDataFrame([(value,)], "d double")
    assert df.select(money_from_double(F.col("d")).alias("m")).first()["m"] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-01 01:00:12", datetime(2024, 3, 1, 1, 0, 12)),
        ("2024-03-01T01:00:12.5", datetime(2024, 3, 1, 1, 0, 12, 500000)),
        ("2024-03-01 01:00:12.123456", datetime(2024, 3, 1, 1, 0, 12, 123456)),
        ("2024-03-01 01:00:12.1234567", None),
        ("2024-02-30 00:00:00", None),
        ("0000-01-01 00:00:00", None),
        (" 2024-03-01 01:00:12", None),
        ("2024-03-01", None),
        ("", None),
        ("junk", None),
    ],
)
def test_timestamp_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(timestamp_text(F.col("t")).alias("v")).first()["v"] == expected


def test_clock_texts(spark):
    row = spark.range(1).select(
        capture_text(clock("2025-01-01 00:00:00")).alias("a"),
        capture_text(clock("2025-01-01 00:00:00.123456")).alias("b"),
        payload_time_text(clock("2024-07-15 02:41:29.216")).alias("c"),
    ).first()
    assert (row["a"], row["b"], row["c"]) == ("2025-01-01T00:00:00", "2025-01-01T00:00:00.123456", "2024-07-15 02:41:29.216000")


@pytest.mark.parametrize(
    "text,limit,fitted,ok",
    [
        ("shipped   ", 20, "shipped   ", True),
        ("processing" + " " * 15, 20, "processing" + " " * 10, True),
        ("x" * 21, 20, "x" * 21, False),
        ("x" * 20 + " y", 20, "x" * 20 + " y", False),
        (None, 20, None, True),
    ],
)
def test_fit_text(spark, text, limit, fitted, ok):
    df = spark.createDataFrame([(text,)], "t string").select(fit_text(F.col("t"), limit).alias("f"))
    row = df.select("f", fits(F.col("f"), limit).alias("ok")).first()
    assert (row["f"], row["ok"]) == (fitted, ok)
