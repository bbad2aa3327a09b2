"""Refinement of bronze usage into analysis layouts.

Three layouts share one rule set: ``duration`` becomes the text of its numeric value, and the
record opening time is parsed strictly (exactly 14 digits forming a valid time). The bronze
``event_date`` and audit columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telco_lake.functions.parsing import compact_date, date_parts, number_text, opening_time
from telco_lake.schemas import USAGE_TEXT_FIELDS

LAYOUTS = ("by_day", "date_parts", "by_timestamp")
# Partition columns per layout; "by_timestamp" is laid out by the day of its timestamp.
PARTITION_COLUMNS = {
    "by_day": ("event_date",),
    "date_parts": ("year", "month", "day"),
    "by_timestamp": ("event_day",),
}


def refined_text_fields(usage: DataFrame) -> list:
    return [number_text("duration").alias("duration") if f == "duration" else F.col(f)
            for f in USAGE_TEXT_FIELDS]


def refine_usage(usage: DataFrame, layout: str = "by_day") -> DataFrame:
    """Bronze usage in one of the refined layouts.

    ``by_day`` adds ``event_date`` (date of the opening time); ``date_parts`` adds ``year``,
    ``month`` and ``day`` text without zero padding; ``by_timestamp`` adds ``event_date`` as a
    second-precision timestamp plus the layout column ``event_day``.
    """
    fields = refined_text_fields(usage)
    if layout == "by_day":
        return usage.select(*fields, compact_date().alias("event_date"))
    if layout == "date_parts":
        year, month, day = date_parts()
        return usage.select(*fields, year.alias("year"), month.alias("month"),
                            day.alias("day"))
    if layout == "by_timestamp":
        ts = opening_time()
        return usage.select(*fields, ts.alias("event_date"), ts.cast("date").alias("event_day"))
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
