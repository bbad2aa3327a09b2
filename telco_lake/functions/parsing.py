"""Strict, never-failing parsers for the text fields the feeds deliver.

Every parser returns NULL for text it cannot read instead of raising, so a malformed field never
stops a job or drops its row, whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Usage feeds write the record opening time as compact local time.
OPENING_TIME_PATTERN = "yyyyMMddHHmmss"
# A plain decimal number: optional sign, digits, optional fraction. No exponent, no spaces.
PLAIN_DECIMAL_REGEX = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An ISO calendar date, optionally followed by a space and a time of day.
ISO_DATE_PREFIX_REGEX = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                         r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$")


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c: Column | str, pattern: str = OPENING_TIME_PATTERN) -> Column:
    """Parse text that is exactly ``len(pattern)`` digits forming a valid time; else NULL."""
    c = as_column(c)
    digits = len(pattern)
    return F.when(
        c.rlike(f"^[0-9]{{{digits}}}$"), F.try_to_timestamp(c, F.lit(pattern))
    )


def opening_time(c: Column | str = "record_opening_time") -> Column:
    """The record opening time as a timestamp (``yyyyMMddHHmmss``, no zone conversion)."""
    return strict_timestamp(c, OPENING_TIME_PATTERN)


def compact_timestamp(c: Column | str = "record_opening_time") -> Column:
    """A compact ``yyyyMMddHHmmss`` time as a second-precision timestamp (NULL if invalid)."""
    return opening_time(c)


def compact_date(c: Column | str = "record_opening_time") -> Column:
    """Calendar date of a compact ``yyyyMMddHHmmss`` time, NULL when it does not parse."""
    return opening_time(c).cast("date")


def date_parts(c: Column | str = "record_opening_time") -> tuple[Column, Column, Column]:
    """Year, month and day of a compact time as text without zero padding ("2026", "3", "7")."""
    ts = opening_time(c)
    return (F.year(ts).cast("string"), F.month(ts).cast("string"),
            F.dayofmonth(ts).cast("string"))


def to_number(c: Column | str) -> Column:
    """Plain decimal text as a double; NULL for anything else ("5d", "NaN" and "Infinity" too)."""
    c = as_column(c)
    return F.when(c.rlike(PLAIN_DECIMAL_REGEX), c.try_cast("double"))


def number_text(c: Column | str) -> Column:
    """Text rewritten as the text of its double value ("60" gives "60.0"); NULL if not a number."""
    return to_number(c).cast("string")


def to_long(c: Column | str) -> Column:
    """Text as a base-10 integer (bigint); NULL when it does not parse."""
    return as_column(c).try_cast("bigint")


def integer_text(c: Column | str) -> Column:
    """Text of an integer field re-rendered as its decimal value ("007" gives "7")."""
    return to_long(c).cast("string")


def typed_date_text(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` date (optionally followed by a time) kept as ``yyyy-MM-dd``; else NULL."""
    c = as_column(c)
    parsed = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.when(c.rlike(ISO_DATE_PREFIX_REGEX), F.date_format(parsed, "yyyy-MM-dd"))


def decimal_text(c: Column | str, precision: int = 10) -> Column:
    """A plain decimal number rounded half away from zero to an integer of at most ``precision``
    digits, written as text ("12.50" gives "13"); NULL otherwise."""
    c = as_column(c)
    return F.when(
        c.rlike(PLAIN_DECIMAL_REGEX), c.try_cast(f"decimal({precision},0)").cast("string")
    )
