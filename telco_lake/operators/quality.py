"""Data-quality operators. Each returns its violations; an empty result is a pass.

``check_report`` runs a suite of declared checks and returns one row per check with a failure
count and status. Counts come from one aggregate per table, so a suite costs one scan per table
plus one aggregate per grouped check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telco_lake.functions.dates import run_timestamp
from telco_lake.functions.parsing import as_column

LOAD_HOUR_PATTERN = "yyyy-MM-dd HH"


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their ``occurrences``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside ``values`` (exact, case-sensitive), with ``occurrences``. NULL passes."""
    return (df.where(~F.col(column).isin(list(values))).groupBy(column)
              .agg(F.count(F.lit(1)).alias("occurrences")))


def not_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL or empty text (a space passes)."""
    return df.where(F.coalesce(F.col(column), F.lit("")) == "")


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def load_hour(c: Column | str = "rec_created") -> Column:
    """A timestamp's hour as ``yyyy-MM-dd HH`` text (24-hour clock)."""
    return F.date_format(as_column(c), LOAD_HOUR_PATTERN)


def count_by_hour(df: DataFrame, column: str = "rec_created", name: str = "rows") -> DataFrame:
    """Rows per ``yyyy-MM-dd HH`` hour of ``column``; an hour with no rows has no row."""
    return count_by(df, load_hour(column).alias("load_hour"), name=name)


def hourly_floor(df: DataFrame, column: str = "rec_created", minimum: int = 100_000
                 ) -> DataFrame:
    """Load hours with at least one and fewer than ``minimum`` rows."""
    return count_by_hour(df, column).where(F.col("rows") < minimum)


def load_counts(rows: DataFrame, file_column: str = "file_path") -> DataFrame:
    """Rows loaded per file plus one total row (``file_column`` NULL), as ``rows_loaded``."""
    return rows.rollup(file_column).agg(F.count(F.lit(1)).alias("rows_loaded"))


def high_water_mark(df: DataFrame, column: str = "rec_created") -> Column:
    """Aggregate expression: the greatest value of ``column`` (NULL on empty input)."""
    return F.max(column)


def _freshness_status(newest: Column, now: dt.datetime | None, warn_after: dt.timedelta,
                      error_after: dt.timedelta) -> tuple[Column, Column]:
    """Age in whole seconds of ``newest`` at ``now``, and pass/warn/error."""
    age = F.floor((F.unix_micros(run_timestamp(now)) - F.unix_micros(newest))
                  / F.lit(1_000_000)).cast("bigint")
    status = (F.when(newest.isNull(), "error")
                .when(age > int(error_after.total_seconds()), "error")
                .when(age > int(warn_after.total_seconds()), "warn")
                .otherwise("pass"))
    return age, status


def freshness(df: DataFrame, column: str = "rec_created", now: dt.datetime | None = None,
              warn_after: dt.timedelta = dt.timedelta(hours=1),
              error_after: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """One row: the newest ``column`` value, its age in whole seconds and pass/warn/error."""
    newest = df.agg(F.max(column).alias("max_loaded_at"))
    age, status = _freshness_status(F.col("max_loaded_at"), now, warn_after, error_after)
    return newest.select("max_loaded_at", age.alias("age_seconds"), status.alias("status"))


@dataclass(frozen=True)
class Check:
    """A declared check on one table.

    ``kind`` is ``not_null``, ``not_blank``, ``unique``, ``accepted_values``,
    ``min_rows_per_hour`` or ``freshness``. ``failures`` counts failing rows for row checks,
    repeated values for ``unique``, distinct unexpected values for ``accepted_values``, hours
    below the minimum for ``min_rows_per_hour``, and is 0 or 1 for ``freshness``.
    """

    table: str
    name: str
    kind: str
    column: str
    values: tuple[str, ...] = ()
    minimum: int = 100_000


SINGLE_PASS_KINDS = ("not_null", "not_blank", "accepted_values", "freshness")


def check_report(tables: dict[str, DataFrame], checks: Sequence[Check],
                 now: dt.datetime | None = None,
                 warn_after: dt.timedelta = dt.timedelta(hours=1),
                 error_after: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Run ``checks`` over ``tables``: one row per check with ``failures`` and ``status``.

    Row checks, accepted values (distinct unexpected values) and freshness of one table share a
    single aggregate, so each table or model is computed once for them; uniqueness and hourly
    volume checks add one grouped aggregate each.
    """
    parts: list[DataFrame] = []
    for table in dict.fromkeys(chk.table for chk in checks):
        chks = [c for c in checks if c.table == table and c.kind in SINGLE_PASS_KINDS]
        if not chks:
            continue
        aggs = []
        for i, chk in enumerate(chks):
            col = F.col(chk.column)
            if chk.kind == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"c{i}"))
            elif chk.kind == "not_blank":
                aggs.append(F.count_if(F.coalesce(col, F.lit("")) == "").alias(f"c{i}"))
            elif chk.kind == "accepted_values":
                unexpected = F.when(col.isNotNull() & ~col.isin(list(chk.values)), col)
                aggs.append(F.count_distinct(unexpected).alias(f"c{i}"))
            else:
                aggs.append(F.max(col).alias(f"c{i}"))
        row = tables[table].agg(*aggs)
        entries = []
        for i, chk in enumerate(chks):
            if chk.kind == "freshness":
                _, status = _freshness_status(F.col(f"c{i}"), now, warn_after, error_after)
                failures = F.when(status == "pass", 0).otherwise(1).cast("bigint")
            else:
                failures = F.col(f"c{i}").cast("bigint")
                status = F.when(failures == 0, "pass").otherwise("fail")
            entries += [F.lit(chk.table), F.lit(chk.name), failures, status]
        parts.append(row.select(F.stack(F.lit(len(chks)), *entries).alias(
            "table_name", "check_name", "failures", "status")))
    for chk in checks:
        df = tables[chk.table]
        if chk.kind == "unique":
            found = unique(df, chk.column)
        elif chk.kind == "min_rows_per_hour":
            found = hourly_floor(df, chk.column, chk.minimum)
        else:
            continue
        counted = found.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        parts.append(counted.select(
            F.lit(chk.table).alias("table_name"), F.lit(chk.name).alias("check_name"),
            "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
