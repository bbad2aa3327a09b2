"""Layout jobs: refined usage tables in their partitioned layouts, partition overwrite,
bucketed storage, audit touch-ups and parse quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telco_lake.jobs.common import FIRST_LOAD_BEFORE, table, table_name, utc_job
from telco_lake.plans import pipelines
from telco_lake.plans.usage import usage_parse_quarantine as split_parseable
from telco_lake.schemas import USAGE_BRONZE_FIELDS, USAGE_TEXT_FIELDS
from telco_lake.sinks.tables import replace

REFINED_TEXT_SQL = ", ".join(
    "CAST(TRY_CAST(duration AS DOUBLE) AS VARCHAR) AS duration" if f == "duration" else f
    for f in USAGE_TEXT_FIELDS)
OPENED_SQL = ("(CASE WHEN regexp_full_match(record_opening_time, '[0-9]{14}') "
              "THEN try_strptime(record_opening_time, '%Y%m%d%H%M%S') END)")


def _refined(spark: SparkSession, data_dir: str, layout: str, name: str) -> DataFrame:
    target = table_name(spark, "refined", name)
    stored = pipelines.write_refined(table(spark, data_dir, "usage_records"), target, layout)
    return stored.select(*_refined_columns(layout))


def _refined_columns(layout: str) -> list[str]:
    extra = {"by_day": ["event_date"], "date_parts": ["year", "month", "day"],
             "by_timestamp": ["event_date"]}[layout]
    return list(USAGE_TEXT_FIELDS) + extra


@utc_job
def refine_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined usage partitioned by the opening day."""
    return _refined(spark, data_dir, "by_day", "usage_by_day")


REFINE_USAGE_BY_DAY_SQL = (
    f"SELECT {REFINED_TEXT_SQL}, CAST({OPENED_SQL} AS DATE) AS event_date FROM usage_records")


@utc_job
def refine_usage_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined usage partitioned by year, month and day text of the opening time."""
    return _refined(spark, data_dir, "date_parts", "usage_by_date_parts")


REFINE_USAGE_DATE_PARTS_SQL = (
    f"SELECT {REFINED_TEXT_SQL}, CAST(year({OPENED_SQL}) AS VARCHAR) AS year, "
    f"CAST(month({OPENED_SQL}) AS VARCHAR) AS month, "
    f"CAST(day({OPENED_SQL}) AS VARCHAR) AS day FROM usage_records")


@utc_job
def refine_usage_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined usage with the opening time as a timestamp, laid out by its day."""
    return _refined(spark, data_dir, "by_timestamp", "usage_by_timestamp")


REFINE_USAGE_BY_TIMESTAMP_SQL = (
    f"SELECT {REFINED_TEXT_SQL}, {OPENED_SQL} AS event_date FROM usage_records")


@utc_job
def overwrite_usage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the refined usage before the split time, then overwrite only the event days present
    in the later batch; returns the final table."""
    target = table_name(spark, "refined", "usage_days")
    usage = table(spark, data_dir, "usage_records")
    early = F.col("rec_created") < F.lit(FIRST_LOAD_BEFORE)
    pipelines.write_refined(usage.where(early), target, "by_day")
    pipelines.overwrite_refined_days(usage.where(~early), target)
    return spark.table(target).select(*_refined_columns("by_day"))


OVERWRITE_USAGE_DAYS_SQL = f"""
WITH r AS (SELECT {REFINED_TEXT_SQL}, CAST({OPENED_SQL} AS DATE) AS event_date,
                  rec_created < TIMESTAMPTZ '2026-03-20 00:00:00+00' AS early
           FROM usage_records),
batch_days AS (SELECT DISTINCT event_date FROM r WHERE NOT early)
SELECT * EXCLUDE (early) FROM r WHERE NOT early
UNION ALL
SELECT * EXCLUDE (early) FROM r WHERE early
  AND NOT EXISTS (SELECT 1 FROM batch_days b WHERE b.event_date IS NOT DISTINCT FROM r.event_date)
"""


BUCKETS = 16


@utc_job
def bucketed_usage_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze usage in 16 hash buckets of charging_id, partitioned by load day and
    record type, and read it back."""
    target = table_name(spark, "bronze", "usage_bucketed")
    usage = table(spark, data_dir, "usage_records")
    # Hash-partition on the bucket column into a multiple of the bucket count: every task then
    # holds rows of a single bucket and writes one file per (day, type) instead of one per
    # (day, type, bucket).
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(BUCKETS, -(-parts // BUCKETS) * BUCKETS)
    # A copy of record_type lays the table out: partition values cannot tell "" from NULL.
    laid_out = (usage.withColumn("load_day", F.col("rec_created").cast("date"))
                     .withColumn("record_kind", F.col("record_type"))
                     .repartition(parts, "charging_id"))
    replace(laid_out, target, partition_by=["load_day", "record_kind"],
            bucket_by=(BUCKETS, "charging_id"))
    return spark.table(target).select(*USAGE_BRONZE_FIELDS)


BUCKETED_USAGE_LAYOUT_SQL = "SELECT * FROM usage_records"


@utc_job
def usage_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unparseable usage rows to a quarantine table (with the reason) and the clean rows
    to the refined day table; returns the quarantined rows."""
    bad, clean = split_parseable(table(spark, data_dir, "usage_records"))
    quarantine = table_name(spark, "quarantine", "usage_records")
    replace(bad, quarantine)
    pipelines.write_refined(clean, table_name(spark, "refined", "usage_clean_by_day"), "by_day")
    return spark.table(quarantine)


USAGE_PARSE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, concat_ws(',',
           CASE WHEN {OPENED_SQL} IS NULL THEN 'record_opening_time' END,
           CASE WHEN TRY_CAST(duration AS DOUBLE) IS NULL THEN 'duration' END) AS reason
  FROM usage_records) WHERE reason <> ''
"""
