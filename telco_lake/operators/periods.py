"""Who held a key at a given time: periods made disjoint, and rows looked up among them by time.

Rows and periods are merged in order of time and swept once, so a row costs the same however many
periods its key has had, and every row comes out exactly once. Time is cut into slices, each starting
with the period that lasts into it; so a key with a tenth of all rows is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600
NO_END = (1 << 63) - 1
ROWS_AT_ONCE = 10_000


def _winners(periods: Iterator[tuple]) -> Iterator[tuple]:
    """Disjoint (key, start, stop, holder) of periods sorted by key and start: the latest start wins,
    then the greatest holder."""
    for key, some in groupby(periods, key=itemgetter(0)):
        open_periods: list[tuple[int, int, int]] = []
        now = None

        def until(time: int) -> Iterator[tuple]:
            nonlocal now
            while open_periods and now < time:
                _, holder, stop = open_periods[0]
                if stop <= now:
                    heapq.heappop(open_periods)
                    continue
                yield key, now, min(stop, time), -holder
                now = min(stop, time)
            now = time

        for _, start, stop, holder in some:
            yield from until(start) if now is not None else ()
            now = start
            heapq.heappush(open_periods, (-start, -holder, stop))
        yield from until(NO_END)


def disjoint_periods(periods: DataFrame, key: str, start: str, stop: str, holder: str) -> DataFrame:
    """``key``, ``start``, ``stop`` (bigint microseconds) and ``holder`` (bigint), never overlapping.

    Where several periods of a key (text) overlap, the one with the latest start holds it, then the one with the
    greatest holder. ``start`` and ``stop`` are timestamps, ``stop`` is excluded and null for no end. Periods
    without key, start or holder, and those that end before they start, count for nothing. Only the periods
    open at one time are held in memory.
    """
    rows = periods.select(
        F.col(key).cast("string").alias("key"), F.unix_micros(start).alias("start"),
        F.coalesce(F.unix_micros(stop), F.lit(NO_END)).alias("stop"), F.col(holder).cast("long").alias("holder")
    ).dropna().where("start < stop").distinct()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _winners(row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        while some := list(islice(found, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names=["key", "start", "stop", "holder"])

    return rows.repartition("key").sortWithinPartitions("key", "start", "holder").mapInArrow(
        sweep, "key string, start long, stop long, holder long")


def holder_at(rows: DataFrame, key: str, time: str, periods: DataFrame, name: str = "holder",
              slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """All ``rows`` with the period that holds their ``key`` at ``time`` as struct ``name``, or null.

    ``periods`` are disjoint, as ``disjoint_periods`` gives them, with any further columns. Rows without
    key or time have no holder.
    """
    width = slice_seconds * 1_000_000
    period = F.struct("start", "stop", *[c for c in periods.columns if c not in ("key", "start", "stop")])
    periods = periods.select("key", F.col("start").alias("at"), period.alias("period"))
    known = rows[key].isNotNull() & rows[time].isNotNull()
    at = F.unix_micros(time)
    # The period that lasts into each slice with rows: the last one that starts before it.
    wanted = rows.where(known).select(F.col(key).alias("key"), F.floor(at / width).alias("slice")).distinct()
    last = periods.groupBy("key", F.floor(F.col("at") / width).alias("slice")).agg(F.max("period").alias("period"))
    before = Window.partitionBy("key").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = wanted.unionByName(last, allowMissingColumns=True).withColumn("period", F.max("period").over(before))
    starts = carried.select("key", "slice", (F.col("slice") * width).alias("at"), "period").unionByName(
        periods.withColumn("slice", F.floor(F.col("at") / width))).dropna()
    packed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), rows[key].alias("key"), at.alias("at"))
    swept = packed.where(F.col("key").isNotNull() & F.col("at").isNotNull()).withColumn(
        "slice", F.floor(F.col("at") / width)).unionByName(starts, allowMissingColumns=True)
    # At the same time, periods come first. They start later and later, so the last is the greatest.
    so_far = Window.partitionBy("key", "slice").orderBy("at", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = swept.withColumn("period", F.max("period").over(so_far)).where(F.col("row").isNotNull())
    held = F.when(F.col("at") < F.col("period.stop"), F.col("period"))
    others = packed.where(F.col("key").isNull() | F.col("at").isNull())
    return swept.select("row.*", held.alias(name)).unionByName(others.select("row.*"), allowMissingColumns=True)
