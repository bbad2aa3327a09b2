"""Jobs over usage together with the contracts that hold its numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telco_lake.jobs.common import table, table_name, utc_job
from telco_lake.plans import subscribers
from telco_lake.sinks.tables import replace

OPENED = ("CASE WHEN regexp_full_match(record_opening_time, '[0-9]{14}') "
          "THEN try_strptime(record_opening_time, '%Y%m%d%H%M%S') END")


@utc_job
def sim_use_on_two_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber identities whose records on two networks overlap in time."""
    return subscribers.sims_on_two_networks(table(spark, data_dir, "usage_records"))


SIM_USE_ON_TWO_NETWORKS_SQL = f"""
WITH opened AS (
  SELECT imsi, mccmnc, node_id, local_sequence_number, {OPENED} AS opened,
         CASE WHEN regexp_full_match(duration, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(duration AS DOUBLE) END AS seconds
  FROM usage_records WHERE imsi IS NOT NULL AND mccmnc IS NOT NULL),
used AS (
  SELECT *, opened + to_microseconds(CAST(round(seconds * 1000000) AS BIGINT)) AS closed
  FROM opened WHERE opened IS NOT NULL AND seconds > 0)
SELECT imsi, count(DISTINCT (node_id, local_sequence_number)) AS suspect_records,
       count(DISTINCT mccmnc) AS networks, min(opened) AS first_opening, max(opened) AS last_opening
FROM used a
WHERE EXISTS (SELECT 1 FROM used b WHERE b.imsi = a.imsi AND b.mccmnc <> a.mccmnc
              AND b.opened < a.closed AND a.opened < b.closed)
GROUP BY imsi
"""


@utc_job
def fct_customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the usage fact with the contract, customer and rate plan behind every record."""
    name = table_name(spark, "silver", "fct_customer_usage")
    replace(subscribers.customer_usage(*(table(spark, data_dir, n) for n in (
        "usage_records", "contract_lines", "contracts"))), name)
    return spark.table(name)


FCT_CUSTOMER_USAGE_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_id, {OPENED} AS opened_at FROM usage_records),
holders AS (
  SELECT row_id, l.co_id FROM numbered u JOIN contract_lines l
    ON l.msisdn = u.msisdn AND l.assigned_from <= u.opened_at
       AND (l.assigned_to IS NULL OR u.opened_at < l.assigned_to)
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY l.assigned_from DESC, l.co_id DESC) = 1),
details AS (
  SELECT co_id, customer_id, tmcode FROM contracts
  QUALIFY row_number() OVER (PARTITION BY co_id ORDER BY stg_record_load_date DESC NULLS LAST,
                             customer_id DESC NULLS LAST, tmcode DESC NULLS LAST) = 1)
SELECT charging_id AS natural_key, node_id, local_sequence_number, msisdn AS msisdn_part_a, opened_at,
       h.co_id, customer_id, tmcode, total_volume AS volume_total, rec_created
FROM numbered LEFT JOIN holders h USING (row_id) LEFT JOIN details d ON d.co_id = h.co_id
"""


@utc_job
def reconcile_lines_with_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers used while no contract held them, and numbers held but never used."""
    return subscribers.billing_gaps(*(table(spark, data_dir, n) for n in ("usage_records", "contract_lines")))


RECONCILE_LINES_WITH_BILLING_SQL = f"""
WITH opened AS (
  SELECT msisdn, node_id, local_sequence_number, rec_created, {OPENED} AS opened,
         coalesce(TRY_CAST(total_volume AS BIGINT), 0) AS volume
  FROM usage_records WHERE msisdn IS NOT NULL),
free AS (
  SELECT * FROM opened u WHERE opened IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM contract_lines l WHERE l.msisdn = u.msisdn AND l.assigned_from <= u.opened
      AND (l.assigned_to IS NULL OR u.opened < l.assigned_to))),
counted AS (
  SELECT *, row_number() OVER (PARTITION BY msisdn, node_id, local_sequence_number
                               ORDER BY rec_created DESC NULLS LAST, volume DESC) AS version FROM free),
owners AS (SELECT msisdn, count(DISTINCT co_id) AS contracts FROM contract_lines WHERE msisdn IS NOT NULL GROUP BY msisdn)
SELECT msisdn, 'unbilled' AS finding, coalesce(any_value(contracts), 0) AS contracts,
       count(*) FILTER (WHERE version = 1) AS records,
       CAST(sum(volume) FILTER (WHERE version = 1) AS BIGINT) AS total_bytes,
       min(opened) AS first_opening, max(opened) AS last_opening
FROM counted LEFT JOIN owners USING (msisdn) GROUP BY msisdn
UNION ALL
SELECT msisdn, 'unused', contracts, 0, 0, NULL, NULL FROM owners
WHERE msisdn NOT IN (SELECT msisdn FROM usage_records WHERE msisdn IS NOT NULL)
"""
