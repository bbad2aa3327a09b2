"""Projections: audit stamps, staging views, conforming to a table's types, classification."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telco_lake.functions.dates import run_timestamp, shift_days


def stamp(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Set both audit columns, ``rec_created`` and ``rec_updated``, to the load time.

    With ``now=None`` the query's current timestamp is used, which Spark evaluates once per
    query, so every row of one load carries the same value.
    """
    ts = run_timestamp(now)
    return df.withColumns({"rec_created": ts, "rec_updated": ts})


def touch(df: DataFrame, now: dt.datetime | None = None, where: Column | None = None
          ) -> DataFrame:
    """Reset ``rec_updated`` to the run time (for the rows matching ``where``, else all rows)."""
    ts = run_timestamp(now)
    value = ts if where is None else F.when(where, ts).otherwise(F.col("rec_updated"))
    return df.withColumn("rec_updated", value)


def stage(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """A staging view: exactly the declared columns, in order, with no rename or cast."""
    return df.select(*columns)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to a table's types, in the table's column order (missing columns become NULL)."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def project(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Rename and add constants: output name -> source column name or expression."""
    return df.select(*[
        (F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()
    ])


def classify(condition: Column, yes: str, no: str) -> Column:
    """Two-way label; a NULL condition takes the ``no`` value, as SQL ``CASE`` does."""
    return F.when(condition, F.lit(yes)).otherwise(F.lit(no))


def since_last_load(source: DataFrame, mark, column: str = "rec_created",
                    lookback_days: int = 1) -> DataFrame:
    """Rows of ``source`` at or after ``mark`` minus ``lookback_days`` days (time of day kept).

    ``mark`` is the target's high-water mark (a scalar); ``None`` (first run or empty target)
    keeps every row. The comparison is a plain filter, so it reaches the source scan.
    """
    if mark is None:
        return source
    return source.where(F.col(column) >= shift_days(F.lit(mark), -lookback_days))


def union_batches(spark, frames, schema: T.StructType) -> DataFrame:
    """Positional union-all of ``frames`` conformed to ``schema``; no frame gives an empty
    table of that schema. For files, prefer one multi-file scan over a union of scans."""
    result = spark.createDataFrame([], schema)
    for frame in frames:
        result = result.union(frame.select(*[
            F.col(c).cast(f.dataType).alias(f.name)
            for c, f in zip(frame.columns, schema.fields)]))
    return result


def preview(df: DataFrame, columns: Iterable[str], n: int = 20) -> DataFrame:
    """Any ``n`` rows of the chosen columns (no order promised)."""
    return df.select(*columns).limit(n)
