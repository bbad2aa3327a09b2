"""Calendar helpers: run dates, day shifts, week bounds, labels and date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telco_lake.functions.parsing import as_column

# strftime-style tokens used by the calendar model, and their Spark datetime patterns.
# %M is the full month name in the calendar's labels.
STRFTIME_TO_SPARK = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "MMMM",
}


def run_timestamp(now: dt.datetime | None = None) -> Column:
    """The run's timestamp: a supplied literal, or the query's current time."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def run_date(now: dt.date | dt.datetime | None = None) -> Column:
    """The run's date: a supplied literal, or the query's current date."""
    if now is None:
        return F.current_date()
    if isinstance(now, dt.datetime):
        now = now.date()
    return F.lit(now).cast("date")


def shift_days(c: Column | str, days: int) -> Column:
    """Move a timestamp by whole days, keeping the time of day."""
    return F.timestamp_add("DAY", F.lit(days), as_column(c))


def week_bounds(d: Column | str) -> tuple[Column, Column]:
    """Monday of the date's week and the Sunday six days later, as dates."""
    start = F.date_trunc("week", as_column(d).cast("timestamp")).cast("date")
    return start, F.date_add(start, 6)


def date_label(d: Column | str, pattern: str) -> Column:
    """Format a date with a strftime-style pattern such as ``%Y-%m-%d`` or ``%M``."""
    spark_pattern = pattern
    for token, replacement in STRFTIME_TO_SPARK.items():
        spark_pattern = spark_pattern.replace(token, replacement)
    return F.date_format(as_column(d), spark_pattern)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day"
               ) -> DataFrame:
    """One row per day from ``start`` (inclusive) to ``end`` (exclusive); empty if end <= start."""
    days = max((end - start).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
