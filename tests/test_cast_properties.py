"""Spark casts against a plain-Python statement of the same rules, on generated odd text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesstrata.functions import parse_date, parse_decimal, parse_int

BLANKS = " \t\n\r\f\v"


def py_int(s):
    if s is None:
        return None
    t = s.strip(BLANKS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_decimal(s, precision, scale):
    if s is None:
        return None
    t = s.strip(BLANKS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    v = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** (precision - scale) else None


def py_date(s):
    if s is None:
        return None
    t = s.strip(BLANKS)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


number_text = st.one_of(
    st.text(alphabet="0123456789+-. ,$%e", max_size=14),
    st.builds(
        lambda sign, a, b, pad: f"{pad}{sign}{a}{b}{pad}",
        st.sampled_from(["", "-", "+"]),
        st.integers(0, 10**12).map(str),
        st.sampled_from(["", ".", ".5", ".005", ".125", ".999", ".0"]),
        st.sampled_from(["", " ", "\t"]),
    ),
    st.none(),
)

date_text = st.one_of(
    st.builds(
        lambda y, m, d, sep, tail, pad: f"{pad}{y}{sep}{m}{sep}{d}{tail}{pad}",
        st.integers(1000, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["-", "-", "/"]),
        st.sampled_from(["", " 10:11:12", "T08:00", " 7:05:09.123", " junk", "T"]),
        st.sampled_from(["", " "]),
    ),
    st.text(alphabet="0123456789-/: T", max_size=16),
    st.none(),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow])
@given(st.lists(number_text, min_size=1, max_size=400))
def test_int_and_decimal_casts_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", parse_int("s"), parse_decimal("s", 10, 2), parse_decimal("s", 5, 2)).collect()
    for s, i, p, d in rows:
        assert i == py_int(s), s
        assert p == py_decimal(s, 10, 2), s
        assert d == py_decimal(s, 5, 2), s


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow])
@given(st.lists(date_text, min_size=1, max_size=400))
def test_date_cast_follows_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for s, d in df.select("s", parse_date("s")).collect():
        assert d == py_date(s), s
