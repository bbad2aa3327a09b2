"""Warehouse jobs: the silver models, the gold aggregate, the one-shot refresh and the checks
over the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telco_lake.jobs.common import (
    FIRST_LOAD_BEFORE, FRESHNESS_NOW, RUN_DATE, table, table_name, utc_job,
)
from telco_lake.operators.quality import accepted_values, not_blank
from telco_lake.plans import activity, history, models, pipelines
from telco_lake.sinks.tables import replace

BILLING_INPUTS = ("cust_accounts", "contracts", "cust_contacts", "contract_services")
BRONZE_TABLES = ("cust_accounts", "cust_contacts", "contracts", "contract_services",
                 "service_catalog", "service_packages", "rate_plans", "usage_records")


def _dimension(spark: SparkSession, data_dir: str, open_first: bool = False) -> DataFrame:
    acc, con, cts, srv = (table(spark, data_dir, n) for n in BILLING_INPUTS)
    return models.dim_customer(acc, con, cts, srv, RUN_DATE, open_first)


@utc_job
def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension table and return its rows."""
    name = table_name(spark, "silver", "dim_customer")
    replace(_dimension(spark, data_dir), name)
    return spark.table(name)


DIM_CUSTOMER_SQL_TEMPLATE = """
WITH latest AS (
  SELECT co_id, cs_deactiv_date FROM (
    SELECT co_id, cs_deactiv_date,
           rank() OVER (PARTITION BY co_id ORDER BY cs_deactiv_date DESC NULLS {nulls}) AS r
    FROM contract_services) WHERE r = 1)
SELECT a.customer_id AS natural_key, a.custcode AS business_key,
       p.ccfname AS first_name, p.cclname AS last_name,
       CASE WHEN l.co_id IS NOT NULL AND l.cs_deactiv_date IS NULL
            THEN 'Active' ELSE 'Inactive' END AS status,
       'Y' AS registered_flg, '' AS registered_date, a.csactivated AS date_from,
       l.cs_deactiv_date AS date_to,
       DATE '2026-04-01' AS rec_creation, DATE '2026-04-01' AS rec_update
FROM cust_accounts a
LEFT JOIN contracts c ON c.customer_id = a.customer_id
JOIN cust_contacts p ON p.customer_id = a.customer_id AND p.ccseq = '1'
LEFT JOIN latest l ON l.co_id = c.co_id
"""
DIM_CUSTOMER_SQL = DIM_CUSTOMER_SQL_TEMPLATE.format(nulls="LAST")
DIM_CUSTOMER_ANY_OPEN_SERVICE_SQL = DIM_CUSTOMER_SQL_TEMPLATE.format(nulls="FIRST")


@utc_job
def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the account versions of all extracts but the newest, add that one, return the table."""
    accounts, name = table(spark, data_dir, "cust_accounts"), table_name(spark, "silver", "dim_customer_history")
    newest = F.col("stg_record_load_date").eqNullSafe(
        F.lit(accounts.agg(F.max("stg_record_load_date")).first()[0]))
    replace(history.customer_history(accounts.where(~newest)), name)
    replace(history.add_extract(spark.table(name), accounts.where(newest)), name)
    return spark.table(name)


DIM_CUSTOMER_HISTORY_SQL = """
WITH states AS (
  SELECT * FROM (
    SELECT customer_id, custcode, cstype, customer_dealer, csdeactivated, tmcode,
           stg_record_load_date AS valid_from,
           row_number() OVER (
             PARTITION BY customer_id, stg_record_load_date
             ORDER BY csmoddate DESC NULLS LAST, custcode DESC NULLS LAST, cstype DESC NULLS LAST,
                      customer_dealer DESC NULLS LAST, csdeactivated DESC NULLS LAST,
                      tmcode DESC NULLS LAST) AS rn
    FROM cust_accounts) WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER w AS extract_no,
         lag(custcode) OVER w IS DISTINCT FROM custcode OR lag(cstype) OVER w IS DISTINCT FROM cstype
         OR lag(customer_dealer) OVER w IS DISTINCT FROM customer_dealer
         OR lag(csdeactivated) OVER w IS DISTINCT FROM csdeactivated
         OR lag(tmcode) OVER w IS DISTINCT FROM tmcode AS changed
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
SELECT customer_id, custcode, cstype, customer_dealer, csdeactivated, tmcode, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(1) OVER v IS NULL AS is_current
FROM compared WHERE extract_no = 1 OR changed
WINDOW v AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""


@utc_job
def customer_activity_status_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active or Inactive for every customer, by usage in the 90 days before the run date."""
    return activity.customer_activity_status(*(table(spark, data_dir, n) for n in (
        "cust_accounts", "contracts", "contract_lines", "usage_records")), RUN_DATE)


CUSTOMER_ACTIVITY_STATUS_90D_SQL = """
WITH opened AS (
  SELECT msisdn, CASE WHEN regexp_full_match(record_opening_time, '[0-9]{14}')
                      THEN try_strptime(record_opening_time, '%Y%m%d%H%M%S') END AS opened
  FROM usage_records),
owner AS (
  SELECT co_id, customer_id FROM (
    SELECT co_id, customer_id, row_number() OVER (
             PARTITION BY co_id
             ORDER BY stg_record_load_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM contracts) WHERE rn = 1),
last AS (
  SELECT customer_id, max(opened) AS last_usage
  FROM opened u JOIN contract_lines l ON l.msisdn = u.msisdn AND l.assigned_from <= u.opened
       AND (l.assigned_to IS NULL OR u.opened < l.assigned_to)
  JOIN owner USING (co_id)
  WHERE u.opened >= TIMESTAMP '2026-01-01' AND u.opened < TIMESTAMP '2026-04-01'
  GROUP BY customer_id)
SELECT a.customer_id, CASE WHEN last_usage IS NULL THEN 'Inactive' ELSE 'Active' END AS status,
       last_usage
FROM (SELECT DISTINCT customer_id FROM cust_accounts) a LEFT JOIN last ON last.customer_id = a.customer_id
"""


@utc_job
def dim_customer_any_open_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension where any open service makes a contract Active."""
    return _dimension(spark, data_dir, open_first=True)


@utc_job
def latest_service_per_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract, the services with the latest deactivation date (text order), ties kept."""
    services = table(spark, data_dir, "contract_services")
    return models.latest_services(services).select(
        "co_id", "sncode", "seqno", "cs_activ_date", "cs_deactiv_date")


LATEST_SERVICE_PER_CONTRACT_SQL = """
SELECT co_id, sncode, seqno, cs_activ_date, cs_deactiv_date FROM (
  SELECT *, rank() OVER (PARTITION BY co_id ORDER BY cs_deactiv_date DESC NULLS LAST) AS r
  FROM contract_services) WHERE r = 1
"""


@utc_job
def agg_customers_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold status aggregate from the customer dimension."""
    name = table_name(spark, "gold", "agg_customers_status")
    replace(models.agg_customers_status(_dimension(spark, data_dir)), name)
    return spark.table(name)


AGG_CUSTOMERS_STATUS_SQL = (
    "SELECT status, count(*) AS no_customers FROM ("
    + DIM_CUSTOMER_SQL + ") GROUP BY status"
)


@utc_job
def fct_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the contract fact table and return its rows."""
    name = table_name(spark, "silver", "fct_contract")
    replace(models.fct_contract(table(spark, data_dir, "contracts"),
                                table(spark, data_dir, "contract_services")), name)
    return spark.table(name)


FCT_CONTRACT_SQL = """
SELECT 'BSCS' AS system_source, c.co_id AS natural_key, c.co_id AS identification,
       CASE WHEN c.type = 'S' THEN 'Determinate' ELSE 'Indeterminate' END AS type,
       CASE WHEN c.co_status IS NULL THEN 'Inactive' ELSE 'Active' END AS status,
       c.customer_id AS customer_natural_key,
       '' AS date_signature, '' AS date_activation, '' AS date_cancelation,
       '' AS date_expiration, '' AS seller_natural_key, '' AS product_natural_key
FROM contracts c LEFT JOIN contract_services s ON s.co_id = c.co_id
"""


@utc_job
def fct_data_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the usage fact from all bronze usage rows (laid out by load day)."""
    name = table_name(spark, "silver", "fct_data")
    pipelines.refresh_fct_data(spark, table(spark, data_dir, "usage_records"), name,
                               full_refresh=True)
    return pipelines.read_fct_data(spark, name)


FCT_DATA_SELECT = """
SELECT charging_id AS natural_key, imsi AS imsi_part_a, msisdn AS msisdn_part_a,
       local_sequence_number AS id_dim_local, volume_uplink AS volume_upload,
       volume_downlink AS volume_download, total_volume AS volume_total,
       lac_or_tac AS id_dim_antena, mccmnc AS id_dim_operator,
       output_filename AS cdr_file_name, rec_created
FROM usage_records"""
FCT_DATA_FULL_LOAD_SQL = FCT_DATA_SELECT


@utc_job
def fct_data_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load the usage rows before the split time, then merge all usage incrementally
    (one-day lookback from the fact's latest load) and return the fact."""
    name = table_name(spark, "silver", "fct_data_incremental")
    usage = table(spark, data_dir, "usage_records")
    first = usage.where(F.col("rec_created") < F.lit(FIRST_LOAD_BEFORE))
    pipelines.refresh_fct_data(spark, first, name, full_refresh=True)
    pipelines.refresh_fct_data(spark, usage, name)
    return pipelines.read_fct_data(spark, name)


FCT_DATA_INCREMENTAL_MERGE_SQL = """
WITH fact AS (""" + FCT_DATA_SELECT + """),
target AS (SELECT * FROM fact WHERE rec_created < TIMESTAMPTZ '2026-03-20 00:00:00+00'),
mark AS (SELECT max(rec_created) - INTERVAL 24 HOUR AS lo FROM target),
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY natural_key
      ORDER BY rec_created DESC NULLS LAST, TRY_CAST(id_dim_local AS BIGINT) DESC NULLS LAST,
               imsi_part_a DESC NULLS LAST, msisdn_part_a DESC NULLS LAST,
               id_dim_local DESC NULLS LAST, volume_upload DESC NULLS LAST,
               volume_download DESC NULLS LAST, volume_total DESC NULLS LAST,
               id_dim_antena DESC NULLS LAST, id_dim_operator DESC NULLS LAST,
               cdr_file_name DESC NULLS LAST) AS rn
    FROM fact WHERE rec_created >= (SELECT lo FROM mark)) WHERE rn = 1)
SELECT s.* FROM target t JOIN src s ON s.natural_key = t.natural_key
UNION ALL
SELECT t.* FROM target t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.natural_key = t.natural_key)
UNION ALL
SELECT s.* FROM src s WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.natural_key = s.natural_key)
"""


@utc_job
def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver and gold from the eight bronze tables; returns the status aggregate."""
    bronze = {n: table(spark, data_dir, n) for n in BRONZE_TABLES}
    tables = pipelines.WarehouseTables(
        dim_customer=table_name(spark, "silver", "dim_customer"),
        dim_date=table_name(spark, "silver", "dim_date"),
        fct_contract=table_name(spark, "silver", "fct_contract"),
        fct_data=table_name(spark, "silver", "fct_data"),
        agg_customers_status=table_name(spark, "gold", "agg_customers_status"),
    )
    return pipelines.build_warehouse(spark, bronze, tables, full_refresh=False, now=RUN_DATE)


BUILD_WAREHOUSE_SQL = AGG_CUSTOMERS_STATUS_SQL


@utc_job
def publish_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging views, models and the status aggregate in their layers; returns what was published."""
    layers = {layer: table_name(spark, layer, "x").removesuffix(".x") for layer in ("bronze", "silver", "gold")}
    sources = {name: f"parquet.`{data_dir.rstrip('/')}/{name}.parquet`" for name in BRONZE_TABLES}
    return pipelines.publish_layers(spark, sources, layers, RUN_DATE)


PUBLISH_WAREHOUSE_LAYERS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, 'stg_{name}' AS object_name, 'view' AS kind, count(*) AS rows FROM {name}"
     for name in BRONZE_TABLES]
    + [f"SELECT 'silver', 'dim_customer', 'table', count(*) FROM ({DIM_CUSTOMER_SQL})",
       "SELECT 'silver', 'dim_date', 'table', DATE '2027-01-01' - DATE '2024-01-01'",
       f"SELECT 'silver', 'fct_contract', 'table', count(*) FROM ({FCT_CONTRACT_SQL})",
       f"SELECT 'silver', 'fct_data', 'table', count(*) FROM ({FCT_DATA_FULL_LOAD_SQL})",
       f"SELECT 'gold', 'agg_customers_status', 'table', count(*) FROM ({AGG_CUSTOMERS_STATUS_SQL})"])


@utc_job
def model_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared lists in the dimension's status and the contract fact's
    type and status."""
    dim = _dimension(spark, data_dir)
    fact = models.fct_contract(table(spark, data_dir, "contracts"),
                               table(spark, data_dir, "contract_services"))
    checks = [("dim_customer", dim, "status", models.STATUS_VALUES),
              ("fct_contract", fact, "type", models.CONTRACT_TYPE_VALUES),
              ("fct_contract", fact, "status", models.STATUS_VALUES)]
    parts = [accepted_values(df, col, values).select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"),
        F.col(col).alias("value"), "occurrences") for model, df, col, values in checks]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


MODEL_UNEXPECTED_VALUES_SQL = """
SELECT 'dim_customer' AS model, 'status' AS column_name, status AS value,
       count(*) AS occurrences
FROM (""" + DIM_CUSTOMER_SQL + """)
WHERE status NOT IN ('Active', 'Inactive') GROUP BY status
UNION ALL
SELECT 'fct_contract', 'type', type, count(*) FROM (""" + FCT_CONTRACT_SQL + """)
WHERE type NOT IN ('Determinate', 'Indeterminate') GROUP BY type
UNION ALL
SELECT 'fct_contract', 'status', status, count(*) FROM (""" + FCT_CONTRACT_SQL + """)
WHERE status NOT IN ('Active', 'Inactive') GROUP BY status
"""


@utc_job
def registered_date_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows whose registered_date is NULL or empty."""
    return not_blank(_dimension(spark, data_dir), "registered_date").select(
        "natural_key", "registered_date")


REGISTERED_DATE_BLANK_SQL = (
    "SELECT natural_key, registered_date FROM (" + DIM_CUSTOMER_SQL
    + ") WHERE coalesce(registered_date, '') = ''"
)


@utc_job
def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared suite of 17 checks over bronze and the models."""
    bronze = {n: table(spark, data_dir, n) for n in BRONZE_TABLES}
    return pipelines.quality_report(bronze, now=FRESHNESS_NOW, run_date=RUN_DATE)
