"""Strict parsers against Python's own parsing, over generated text (odd strings included)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from telco_lake.functions.parsing import decimal_text, opening_time, typed_date_text

DIGITS = st.text(alphabet="0123456789", min_size=12, max_size=16)
COMPACT = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}",
    st.integers(1990, 2040), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61))
NUMBERS = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=3,
                min_value=Decimal("-99999999999"), max_value=Decimal("99999999999")).map(str),
    st.sampled_from(["1,5", "n/a", "", " 12", "12.", ".5", "-0.005", "12.50", "1e3", "+7"]))
DATES = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100),
              st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["05-JAN-24", "2019/07/14", "00000000", " 2021-03-04",
                     "2024-01-05 10:00:00", "2024-02-29", "2023-02-29"]))


def _opening(text):
    if text is None or not re.fullmatch(r"[0-9]{14}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S")
    except ValueError:
        return None


def _decimal(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", text):
        return None
    try:
        value = Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if len(str(abs(value))) > 10:
        return None
    return str(value + 0)


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?", text):
        return None
    try:
        return dt.datetime.strptime(text[:10], "%Y-%m-%d").strftime("%Y-%m-%d")
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(COMPACT, DIGITS, st.none(), st.just("x")), min_size=50, max_size=200))
def test_opening_time(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(opening_time("t")).collect()]
    assert got == [_opening(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERS, min_size=50, max_size=200))
def test_decimal_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(decimal_text("t")).collect()]
    assert got == [_decimal(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(DATES, min_size=50, max_size=200))
def test_typed_date_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(typed_date_text("t")).collect()]
    assert got == [_date(v) for v in values]
