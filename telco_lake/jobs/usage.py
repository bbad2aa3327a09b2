"""Usage jobs: per-line, per-cell, per-network and per-file reports, deduplication, session
assembly, approximate statistics, sampling and load monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telco_lake.jobs.common import FRESHNESS_NOW, RUN_TIME, table, utc_job
from telco_lake.plans import usage as plans
from telco_lake.schemas import USAGE_BRONZE_FIELDS


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "usage_records")


# DuckDB forms of the strict parsers, shared by the reference SQL below.
OPENED = ("(CASE WHEN regexp_full_match(record_opening_time, '[0-9]{14}') "
          "THEN try_strptime(record_opening_time, '%Y%m%d%H%M%S') END)")


# Ties on the load time are broken by every other column, as the Spark reduction does.
LATEST_RECORD_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("rec_created",) + tuple(
        c for c in USAGE_BRONZE_FIELDS
        if c not in ("node_id", "local_sequence_number", "rec_created")))


def _bytes(c: str) -> str:
    return f"CAST(coalesce(sum(TRY_CAST({c} AS BIGINT)), 0) AS BIGINT)"


@utc_job
def usage_per_subscriber_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records, sessions, bytes and seconds per subscriber line."""
    return plans.usage_per_subscriber_day(_usage(spark, data_dir))


USAGE_PER_SUBSCRIBER_DAY_SQL = f"""
SELECT msisdn, CAST({OPENED} AS DATE) AS usage_date, count(*) AS records,
       count(DISTINCT charging_id) AS sessions,
       {_bytes('volume_uplink')} AS uplink_bytes, {_bytes('volume_downlink')} AS downlink_bytes,
       {_bytes('total_volume')} AS total_bytes,
       coalesce(sum(TRY_CAST(duration AS DOUBLE)), 0) AS duration_seconds
FROM usage_records WHERE {OPENED} IS NOT NULL AND msisdn IS NOT NULL GROUP BY 1, 2
"""


@utc_job
def usage_per_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records, subscribers and bytes per radio cell."""
    return plans.usage_per_cell_hour(_usage(spark, data_dir))


USAGE_PER_CELL_HOUR_SQL = f"""
SELECT lac_or_tac, ci_or_eci, date_trunc('hour', {OPENED}) AS usage_hour, count(*) AS records,
       count(DISTINCT msisdn) AS subscribers, {_bytes('total_volume')} AS total_bytes
FROM usage_records WHERE {OPENED} IS NOT NULL GROUP BY 1, 2, 3
"""


@utc_job
def roaming_usage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily roaming usage per visited network."""
    return plans.roaming_usage_by_country(_usage(spark, data_dir))


ROAMING_USAGE_BY_COUNTRY_SQL = f"""
WITH roaming AS (SELECT * FROM usage_records WHERE mccmnc IS NOT NULL AND mccmnc <> '27801'),
names AS (
  SELECT mccmnc, regexp_replace(country_name, '^\\s+|\\s+$', '', 'g') AS name, count(*) AS n
  FROM roaming WHERE country_name IS NOT NULL GROUP BY 1, 2),
best AS (
  SELECT mccmnc, name AS country_name FROM (
    SELECT *, row_number() OVER (PARTITION BY mccmnc ORDER BY n DESC, name ASC) AS rn
    FROM names) WHERE rn = 1),
daily AS (
  SELECT mccmnc, CAST({OPENED} AS DATE) AS usage_date, count(*) AS records,
         count(DISTINCT msisdn) AS subscribers, {_bytes('total_volume')} AS total_bytes
  FROM roaming WHERE {OPENED} IS NOT NULL GROUP BY 1, 2)
SELECT d.mccmnc, d.usage_date, b.country_name, d.records, d.subscribers, d.total_bytes
FROM daily d LEFT JOIN best b ON b.mccmnc = d.mccmnc
"""


@utc_job
def usage_by_apn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per normalised access point name."""
    return plans.usage_by_apn(_usage(spark, data_dir))


USAGE_BY_APN_SQL = f"""
SELECT lower(regexp_replace(access_point_name_ni, '^\\s+|\\s+$', '', 'g')) AS apn,
       count(*) AS records, count(DISTINCT msisdn) AS subscribers,
       {_bytes('total_volume')} AS total_bytes
FROM usage_records GROUP BY 1
"""


@utc_job
def top_subscribers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest lines of each day, ties at the cut kept."""
    return plans.top_subscribers_by_volume(_usage(spark, data_dir), k=10)


TOP_SUBSCRIBERS_BY_VOLUME_SQL = f"""
WITH t AS (
  SELECT CAST({OPENED} AS DATE) AS usage_date, msisdn, {_bytes('total_volume')} AS total_bytes
  FROM usage_records WHERE {OPENED} IS NOT NULL AND msisdn IS NOT NULL GROUP BY 1, 2)
SELECT usage_date, msisdn, total_bytes, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY usage_date ORDER BY total_bytes DESC) AS rank FROM t)
WHERE rank <= 10
"""


@utc_job
def usage_by_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly usage labelled with Monday-to-Sunday calendar weeks."""
    return plans.usage_by_calendar_week(_usage(spark, data_dir))


USAGE_BY_CALENDAR_WEEK_SQL = f"""
SELECT strftime(date_trunc('week', {OPENED}), '%Y-%m-%d') AS week_start_date,
       strftime(date_trunc('week', {OPENED}) + INTERVAL 6 DAY, '%Y-%m-%d') AS week_end_date,
       count(*) AS records, count(DISTINCT msisdn) AS subscribers,
       {_bytes('total_volume')} AS total_bytes
FROM usage_records WHERE {OPENED} IS NOT NULL GROUP BY 1, 2
"""


@utc_job
def usage_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row contents loaded more than once."""
    return plans.usage_exact_duplicates(_usage(spark, data_dir))


USAGE_EXACT_DUPLICATES_SQL = """
SELECT node_id, local_sequence_number, charging_id, rec_created, output_filename, copies
FROM (SELECT *, count(*) AS copies FROM usage_records GROUP BY ALL) WHERE copies > 1
"""


@utc_job
def usage_latest_record_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per charging record: its latest load."""
    return plans.usage_latest_record_version(_usage(spark, data_dir))


USAGE_LATEST_RECORD_VERSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY node_id, local_sequence_number ORDER BY {LATEST_RECORD_ORDER}) AS rn
  FROM usage_records) WHERE rn = 1
"""


@utc_job
def usage_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation per decoded usage file."""
    return plans.usage_file_summary(_usage(spark, data_dir))


USAGE_FILE_SUMMARY_SQL = f"""
WITH d AS (SELECT output_filename, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * FROM usage_records) GROUP BY 1)
SELECT u.output_filename, max(node_id) AS node_id, count(*) AS rows,
       count(DISTINCT (node_id, local_sequence_number)) AS records,
       min(rec_created) AS first_loaded, max(rec_created) AS last_loaded,
       min({OPENED}) AS first_opening, max({OPENED}) AS last_opening,
       count(*) - any_value(d.distinct_rows) AS repeated_rows
FROM usage_records u JOIN d ON d.output_filename = u.output_filename
GROUP BY u.output_filename
"""


@utc_job
def usage_sessions_assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per charging id assembled from its partial records."""
    return plans.usage_sessions_assembled(_usage(spark, data_dir))


USAGE_SESSIONS_ASSEMBLED_SQL = f"""
WITH rec AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY node_id, local_sequence_number ORDER BY {LATEST_RECORD_ORDER}) AS rn
    FROM usage_records) WHERE rn = 1)
SELECT charging_id, count(*) AS partial_records, max(msisdn) AS msisdn,
       min({OPENED}) AS first_opening,
       max({OPENED} + to_microseconds(CAST(round(TRY_CAST(duration AS DOUBLE) * 1000000)
                                          AS BIGINT))) AS last_closing,
       {_bytes('total_volume')} AS total_bytes,
       coalesce(bool_or(cause_for_record_closing IS NOT NULL
                        AND cause_for_record_closing NOT IN ('16', '17', '18')), false) AS closed
FROM rec GROUP BY charging_id
"""


@utc_job
def usage_missing_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows with a NULL imsi or msisdn, one row per NULL column."""
    return plans.usage_missing_subscriber(_usage(spark, data_dir))


USAGE_MISSING_SUBSCRIBER_SQL = """
SELECT 'imsi' AS check_column, charging_id, local_sequence_number, node_id, rec_created
FROM usage_records WHERE imsi IS NULL
UNION ALL
SELECT 'msisdn', charging_id, local_sequence_number, node_id, rec_created
FROM usage_records WHERE msisdn IS NULL
"""


@utc_job
def hourly_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows per load hour."""
    return plans.hourly_load_counts(_usage(spark, data_dir))


HOURLY_LOAD_COUNTS_SQL = """
SELECT strftime(rec_created, '%Y-%m-%d %H') AS load_hour, count(*) AS rows
FROM usage_records GROUP BY 1
"""


@utc_job
def low_volume_load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hours below the default minimum of 100,000 rows."""
    return plans.low_volume_load_hours(_usage(spark, data_dir), 100_000)


LOW_VOLUME_LOAD_HOURS_SQL = """
SELECT strftime(rec_created, '%Y-%m-%d %H') AS load_hour, count(*) AS rows
FROM usage_records GROUP BY 1 HAVING count(*) < 100000
"""


@utc_job
def missing_load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between the first and last load hour with nothing loaded."""
    return plans.missing_load_hours(_usage(spark, data_dir))


MISSING_LOAD_HOURS_SQL = """
WITH b AS (SELECT date_trunc('hour', min(rec_created)) AS lo,
                  date_trunc('hour', max(rec_created)) AS hi FROM usage_records),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM b
         WHERE lo IS NOT NULL)
SELECT strftime(h, '%Y-%m-%d %H') AS load_hour FROM grid
WHERE NOT EXISTS (SELECT 1 FROM usage_records u WHERE date_trunc('hour', u.rec_created) = grid.h)
"""


@utc_job
def usage_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of the usage table at the fixed check time."""
    return plans.usage_freshness(_usage(spark, data_dir), FRESHNESS_NOW)


USAGE_FRESHNESS_SQL = """
WITH m AS (SELECT max(rec_created) AS max_loaded_at FROM usage_records),
a AS (SELECT max_loaded_at,
             CAST(floor((epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(max_loaded_at))
                        / 1000000) AS BIGINT) AS age_seconds FROM m)
SELECT max_loaded_at, age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error' WHEN age_seconds > 7200 THEN 'error'
            WHEN age_seconds > 3600 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""


@utc_job
def usage_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest load time and its one-day lookback start."""
    return plans.usage_high_water_mark(_usage(spark, data_dir))


USAGE_HIGH_WATER_MARK_SQL = """
SELECT max(rec_created) AS high_water_mark,
       max(rec_created) - INTERVAL 1 DAY AS lookback_start FROM usage_records
"""


@utc_job
def late_arriving_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day, records loaded over a day after they opened."""
    return plans.late_arriving_usage(_usage(spark, data_dir))


LATE_ARRIVING_USAGE_SQL = f"""
WITH u AS (SELECT CAST(rec_created AS DATE) AS load_date,
                  epoch_us(rec_created) - epoch_us(CAST({OPENED} AS TIMESTAMPTZ)) AS delay
           FROM usage_records)
SELECT load_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       count(*) FILTER (WHERE delay IS NULL) AS unparsed_rows,
       CAST(max(floor(delay / 3600000000)) AS BIGINT) AS max_delay_hours
FROM u GROUP BY load_date
"""


@utc_job
def approx_distinct_subscribers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct lines per opening hour."""
    return plans.approx_distinct_subscribers_per_hour(_usage(spark, data_dir))


@utc_job
def approx_volume_quantiles_by_rat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate volume percentiles per radio access type."""
    return plans.approx_volume_quantiles_by_rat(_usage(spark, data_dir))


@utc_job
def usage_sample_by_record_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample per record type."""
    return plans.usage_sample_by_record_type(_usage(spark, data_dir), 0.01, seed=42)


@utc_job
def usage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 20 rows of the default preview columns."""
    return plans.usage_preview(_usage(spark, data_dir))


@utc_job
def touch_updated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset rec_updated of the SGW03 gateway's rows to the run time."""
    return plans.touch_updated_rows(_usage(spark, data_dir), RUN_TIME, "SGW03")


TOUCH_UPDATED_ROWS_SQL = """
SELECT * REPLACE (CASE WHEN node_id = 'SGW03' THEN TIMESTAMPTZ '2026-04-01 00:00:00+00'
                       ELSE rec_updated END AS rec_updated)
FROM usage_records
"""


@utc_job
def subscriber_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments of subscriber lines (k-means over usage profiles)."""
    from telco_lake.plans.segments import subscriber_usage_segments as segment
    return segment(_usage(spark, data_dir))[0]


@utc_job
def usage_sessions_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per subscriber line over the whole usage table."""
    return plans.usage_sessions_by_line(_usage(spark, data_dir))


USAGE_SESSIONS_BY_LINE_SQL = f"""
WITH r AS (SELECT msisdn, {OPENED} AS opened, TRY_CAST(total_volume AS BIGINT) AS bytes
           FROM usage_records WHERE msisdn IS NOT NULL AND {OPENED} IS NOT NULL),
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


@utc_job
def usage_by_node_load_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes per gateway node and load hour."""
    return plans.usage_by_node_load_hour(_usage(spark, data_dir))


USAGE_BY_NODE_LOAD_HOUR_SQL = f"""
SELECT node_id, strftime(rec_created, '%Y-%m-%d %H') AS load_hour, count(*) AS rows,
       count(DISTINCT output_filename) AS files, {_bytes('total_volume')} AS total_bytes
FROM usage_records GROUP BY 1, 2
"""
