"""Gap-based sessionization of intervals without gathering a key into one task.

Intervals ``[start, last]`` of one key belong to one session while each starts at most ``gap``
after the latest ``last`` seen before it (points are intervals with ``start == last``).

A plain window over the key would put a line holding a tenth of all records into one task.
Instead the ordered scan is split in two levels:

1. rows are bucketed by time (``bucket_seconds``); a window over (key, bucket) gives each row the
   latest ``last`` and the latest session start before it inside its bucket;
2. a per-bucket summary (one row per key and bucket, bounded by the time span, not by the data)
   carries the same two values across buckets with a window over the key.

Combining both gives every row its predecessor and its session start; sessions are then an
ordinary aggregate, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, key: str, start: str, last: str, gap_seconds: int,
                    sums: Sequence[str] = (), bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of ``df``'s intervals per ``key``: ``session_start``, ``session_last`` and the
    sums of ``sums`` columns."""
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    rows = df.withColumn("_b", F.floor(F.unix_seconds(start) / bucket_seconds))
    order = [F.col(start), F.col(last)]
    local = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_local", F.max(last).over(local))
    summary = rows.groupBy(key, "_b").agg(F.max(last).alias("_bmax"))
    across = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carried_last", F.max("_bmax").over(across))
    rows = rows.join(summary.select(key, "_b", "_carried_last"), [key, "_b"], "left")
    prev = F.greatest(F.col("_prev_local"), F.col("_carried_last"))
    rows = rows.withColumn(
        "_opens", prev.isNull() | (F.col(start) > prev + gap))
    opening = F.when(F.col("_opens"), F.col(start))
    upto = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    rows = rows.withColumn("_start_local", F.max(opening).over(upto))
    starts = rows.groupBy(key, "_b").agg(F.max(opening).alias("_bstart"))
    starts = starts.withColumn("_carried_start", F.max("_bstart").over(across))
    rows = rows.join(starts.select(key, "_b", "_carried_start"), [key, "_b"], "left")
    rows = rows.withColumn("_session", F.coalesce("_start_local", "_carried_start"))
    return rows.groupBy(key, F.col("_session").alias("session_start")).agg(
        F.max(last).alias("session_last"),
        *[F.sum(c).alias(c) for c in sums],
    )
