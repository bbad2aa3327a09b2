"""Streaming jobs run over the bronze usage table file as a stream source.

Each run keeps its checkpoint and sink under a fresh folder of the shared folder, processes the
available input and returns the sink's contents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from telco_lake.jobs.common import table, table_name, utc_job
from telco_lake.plans.pipelines import read_fct_data
from telco_lake.schemas import USAGE_BRONZE_FIELDS
from telco_lake.session import scratch_path
from telco_lake.streaming import usage_streams as streams

FACT_ORDER_SQL = ", ".join(
    ["rec_created DESC NULLS LAST", "TRY_CAST(id_dim_local AS BIGINT) DESC NULLS LAST"]
    + [f"{c} DESC NULLS LAST" for c in (
        "imsi_part_a", "msisdn_part_a", "id_dim_local", "volume_upload", "volume_download",
        "volume_total", "id_dim_antena", "id_dim_operator", "cdr_file_name")])
OPENED_SQL = ("(CASE WHEN regexp_full_match(record_opening_time, '[0-9]{14}') "
              "THEN try_strptime(record_opening_time, '%Y%m%d%H%M%S') END)")


def _run_suffix() -> str:
    """A suffix that keeps each run's sink table apart from earlier runs'."""
    return uuid.uuid4().hex[:12]


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = table(spark, data_dir, "usage_records").schema
    return streams.usage_stream(spark, f"{data_dir.rstrip('/')}/usage_records.parquet", schema)


@utc_job
def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming records and bytes per opening hour, written to an hourly sink table."""
    sink = table_name(spark, "gold", f"usage_hourly_{_run_suffix()}")
    streams.run_hourly_usage(_source(spark, data_dir), sink,
                             scratch_path(spark, "hourly-checkpoint"))
    return spark.table(sink).select("usage_hour", "records", "total_bytes")


STREAM_HOURLY_USAGE_SQL = f"""
SELECT date_trunc('hour', {OPENED_SQL}) AS usage_hour, count(*) AS records,
       CAST(coalesce(sum(TRY_CAST(total_volume AS BIGINT)), 0) AS BIGINT) AS total_bytes
FROM usage_records WHERE {OPENED_SQL} IS NOT NULL GROUP BY 1
"""


@utc_job
def stream_fct_data_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage fact kept current by upserting each micro-batch."""
    sink = table_name(spark, "silver", f"fct_data_stream_{_run_suffix()}")
    streams.run_fct_data_upsert(_source(spark, data_dir), sink,
                                scratch_path(spark, "fct-checkpoint"))
    return read_fct_data(spark, sink)


STREAM_FCT_DATA_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY natural_key ORDER BY {FACT_ORDER_SQL}) AS rn
  FROM (
    SELECT charging_id AS natural_key, imsi AS imsi_part_a, msisdn AS msisdn_part_a,
           local_sequence_number AS id_dim_local, volume_uplink AS volume_upload,
           volume_downlink AS volume_download, total_volume AS volume_total,
           lac_or_tac AS id_dim_antena, mccmnc AS id_dim_operator,
           output_filename AS cdr_file_name, rec_created
    FROM usage_records)) WHERE rn = 1
"""


@utc_job
def stream_usage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usage rows from a stream, appended to a Parquet sink."""
    sink, source = scratch_path(spark, "dedup-sink"), _source(spark, data_dir)
    streams.run_dedup(source, sink, scratch_path(spark, "dedup-checkpoint"))
    return spark.read.schema(source.schema).parquet(sink).select(*USAGE_BRONZE_FIELDS)


STREAM_USAGE_DEDUP_SQL = "SELECT DISTINCT * FROM usage_records"


@utc_job
def stream_subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per subscriber line (openings at most 30 minutes apart)."""
    sink = table_name(spark, "gold", f"sessions_{_run_suffix()}")
    streams.run_subscriber_sessions(_source(spark, data_dir), sink,
                                    scratch_path(spark, "sessions-checkpoint"))
    return spark.table(sink).select("msisdn", "session_start", "session_end", "records",
                                    "total_bytes")


STREAM_SUBSCRIBER_SESSIONS_SQL = f"""
WITH r AS (SELECT msisdn, {OPENED_SQL} AS opened,
                  TRY_CAST(total_volume AS BIGINT) AS bytes
           FROM usage_records WHERE msisdn IS NOT NULL AND {OPENED_SQL} IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(opened) OVER w IS NULL
                       OR opened - lag(opened) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
                  AS new_session
      FROM r WINDOW w AS (PARTITION BY msisdn ORDER BY opened)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY msisdn ORDER BY opened
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT msisdn, min(opened) AS session_start, max(opened) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS records, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM s GROUP BY msisdn, sid
"""
