"""Lenient casts on odd text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from salesstrata.functions import parse_date, parse_decimal, parse_int, trim_spaces
from salesstrata.functions.money import net_amount

DATES = [
    ("2024-03-05", dt.date(2024, 3, 5)),
    ("2024-3-5", dt.date(2024, 3, 5)),
    (" 2024-01-05 ", dt.date(2024, 1, 5)),
    ("2024-01-05 10:11:12", dt.date(2024, 1, 5)),
    ("2024-01-05T10:11", dt.date(2024, 1, 5)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("2024/03/05", None),
    ("03/05/2024", None),
    ("2024", None),
    ("0000-01-01", None),
    ("0001-01-01", dt.date(1, 1, 1)),
    ("N/A", None),
    ("yesterday", None),
    ("2024-01-05 garbage", None),
    ("", None),
    (None, None),
]

INTS = [("3", 3), (" 3 ", 3), ("-2", -2), ("+4", 4), ("007", 7), ("2.0", None), ("two", None),
        ("1,000", None), ("2147483647", 2147483647), ("2147483648", None), ("", None), ("\t5\n", 5)]

PRICES = [("19.99", D("19.99")), ("19.995", D("20.00")), ("1.005", D("1.01")), ("-0.125", D("-0.13")),
          (" 3 ", D("3.00")), ("5.", D("5.00")), (".5", D("0.50")), ("$19.99", None), ("1,299.00", None),
          ("1e2", None), ("99999999.99", D("99999999.99")), ("100000000.00", None), ("10%", None)]


@pytest.mark.parametrize("text,want", DATES)
def test_parse_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date("s")).collect()[0][0] == want


@pytest.mark.parametrize("text,want", INTS)
def test_parse_int(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_int("s")).collect()[0][0] == want


@pytest.mark.parametrize("text,want", PRICES)
def test_parse_decimal(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_decimal("s", 10, 2)).collect()[0][0] == want


def test_trim_keeps_no_break_space(spark):
    df = spark.createDataFrame([("  North  ",), ("\tEast ",)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["North ", "\tEast"]


def test_net_amount_is_exact_and_rounds_half_up(spark):
    df = spark.createDataFrame(
        [(1, D("0.25"), D("50.00")), (3, D("33.33"), D("12.50")), (-1, D("0.25"), D("50.00")), (2, None, D("0"))],
        "q int, p decimal(10,2), d decimal(5,2)",
    )
    out = df.select(net_amount("q", "p", "d").alias("n"))
    assert str(out.schema["n"].dataType) == "DecimalType(27,2)"
    assert [r[0] for r in out.collect()] == [D("0.13"), D("87.49"), D("-0.13"), None]


def test_casts_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "s string").select(parse_date("s"), parse_int("s"), parse_decimal("s", 5, 2))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
