"""Intervals of one key that overlap an interval of another group, without gathering a key in one task.

An interval overlaps one that starts before it if that one ends after its start, and one that starts
after it if that start comes before its end. So each interval needs two values: the latest end among
earlier intervals of other groups, and the earliest start among later ones. Time is cut into slices;
rows meet only the rows of their slice, and a summary of one row for each key, slice and group carries
both values on to the slices behind it. The summary is bounded by the time span, not by the data,
so a key with a tenth of all rows is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600


def _two_best(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, group: str,
              carried: str | None = None) -> DataFrame:
    """Add ``_first`` and ``_second``: the greatest value before each row, and the greatest of any group
    but that one's, each as struct (value, group). The column ``carried`` holds both before the first row.

    Whenever a row of another group meets the greatest value, the lesser of the two stays behind; the
    greatest of those left behind is the second.
    """
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = F.struct(value.alias("value"), F.col(group).alias("group"))
    so_far = lambda found, name: F.greatest(found, F.col(f"{carried}.{name}")) if carried else found
    rows = rows.withColumn("_first", so_far(F.max(own).over(before), "_first"))
    behind = F.when(F.col("_first.group") != F.col(group), F.least(own, F.col("_first")))
    rows = rows.withColumn("_behind", behind)
    return rows.withColumn("_second", so_far(F.max("_behind").over(before), "_second"))


def _other(group: str) -> Column:
    return F.when(F.col("_first.group") != F.col(group), F.col("_first.value")).otherwise(F.col("_second.value"))


def overlapping_groups(rows: DataFrame, key: str, group: str, start: str, stop: str,
                       slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The rows whose interval overlaps one of the same ``key`` and another ``group`` (text).

    ``start`` (included) and ``stop`` (excluded) are bigint microseconds with ``start < stop``; rows with
    a null in any of the four columns take no part. Repeated rows stay.
    """
    columns = rows.columns
    rows = rows.dropna(subset=[key, group, start, stop]).withColumn(
        "_slice", F.floor(F.col(start) / F.lit(slice_seconds * 1_000_000)))
    summary = rows.groupBy(key, "_slice", group).agg(
        F.max(stop).alias("_stop"), F.max(-F.col(start)).alias("_from"))
    carried = None
    for name, value, order in (("past", "_stop", [F.col("_slice"), F.col(group)]),
                               ("future", "_from", [F.desc("_slice"), F.col(group)])):
        best = _two_best(summary, [key], order, F.col(value), group)
        # The first row of a slice has seen exactly the slices before it.
        heads = best.groupBy(key, "_slice").agg(F.min_by(F.struct("_first", "_second"), group).alias(name))
        carried = heads if carried is None else carried.join(heads, [key, "_slice"])
    several = summary.groupBy(key).agg(F.min(group).alias("_a"), F.max(group).alias("_b")).where("_a != _b")
    found = rows.join(carried.join(several.select(key), key, "left_semi"), [key, "_slice"])
    order = [F.col(start), F.col(stop), F.col(group)]
    found = _two_best(found, [key, "_slice"], order, F.col(stop), group, "past").withColumn(
        "_past_stop", _other(group))
    found = _two_best(found, [key, "_slice"], [c.desc() for c in order], -F.col(start), group, "future").withColumn(
        "_next_start", -_other(group))
    return found.where((F.col("_past_stop") > F.col(start)) | (F.col("_next_start") < F.col(stop))).select(*columns)
