"""Billing jobs: version reduction, hierarchy, per-customer and per-service reports,
referential checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telco_lake.jobs.common import table, utc_job
from telco_lake.plans import billing


@utc_job
def contracts_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contracts per customer, in total and per status code."""
    return billing.contracts_per_customer(table(spark, data_dir, "contracts"))


CONTRACTS_PER_CUSTOMER_SQL = """
SELECT customer_id,
       count(DISTINCT co_id) AS contracts,
       count(DISTINCT CASE WHEN co_status = 'a' THEN co_id END) AS active,
       count(DISTINCT CASE WHEN co_status = 's' THEN co_id END) AS suspended,
       count(DISTINCT CASE WHEN co_status = 'd' THEN co_id END) AS deactivated,
       count(DISTINCT CASE WHEN co_status IS NULL OR co_status NOT IN ('a', 's', 'd')
                           THEN co_id END) AS other
FROM contracts GROUP BY customer_id
"""


@utc_job
def active_contracts_by_rate_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active contracts and customers per rate plan with the plan's current version."""
    return billing.active_contracts_by_rate_plan(
        table(spark, data_dir, "contracts"), table(spark, data_dir, "rate_plans"))


ACTIVE_CONTRACTS_BY_RATE_PLAN_SQL = """
WITH plan AS (
  SELECT tmcode, des, vscode FROM (
    SELECT tmcode, des, vscode,
           row_number() OVER (PARTITION BY tmcode ORDER BY vscode DESC, des DESC) AS rn
    FROM rate_plans) WHERE rn = 1),
counts AS (
  SELECT tmcode, count(DISTINCT co_id) AS contracts, count(DISTINCT customer_id) AS customers
  FROM contracts WHERE co_status = 'a' GROUP BY tmcode)
SELECT c.tmcode, p.des AS plan_des, p.vscode AS plan_version, c.contracts, c.customers
FROM counts c LEFT JOIN plan p ON p.tmcode = c.tmcode
"""


@utc_job
def services_by_catalog_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and closed contracted services per catalogue service."""
    return billing.services_by_catalog_entry(
        table(spark, data_dir, "contract_services"), table(spark, data_dir, "service_catalog"))


SERVICES_BY_CATALOG_ENTRY_SQL = """
WITH counts AS (
  SELECT sncode,
         count(*) FILTER (WHERE cs_deactiv_date IS NULL) AS open_services,
         count(*) FILTER (WHERE cs_deactiv_date IS NOT NULL) AS closed_services,
         count(DISTINCT co_id) AS contracts
  FROM contract_services GROUP BY sncode)
SELECT c.sncode, s.des, s.shdes, c.open_services, c.closed_services, c.contracts
FROM counts c LEFT JOIN service_catalog s ON s.sncode = c.sncode
"""


@utc_job
def services_by_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracted services and contracts per service package."""
    return billing.services_by_package(
        table(spark, data_dir, "contract_services"), table(spark, data_dir, "service_packages"))


SERVICES_BY_PACKAGE_SQL = """
WITH counts AS (
  SELECT spcode, count(*) AS services,
         count(*) FILTER (WHERE cs_deactiv_date IS NULL) AS open_services,
         count(DISTINCT co_id) AS contracts
  FROM contract_services GROUP BY spcode)
SELECT c.spcode, p.des, c.services, c.open_services, c.contracts
FROM counts c LEFT JOIN service_packages p ON p.spcode = c.spcode
"""


# Output order of the current-version account table: integer fields first, then text.
CURRENT_ACCOUNT_COLUMNS = (
    "customer_id", "customer_id_high", "tmcode", "custcode", "cstype", "csactivated",
    "csdeactivated", "customer_dealer", "cslevel", "prgcode", "billcycle", "cscurbalance",
    "csclimit", "birthdate", "cssex", "passportno", "cslanguage", "marketing_flag", "csentdate",
    "csmoddate", "rec_version", "flg_error", "error_desc", "stg_record_load_date",
)


@utc_job
def customer_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each customer account."""
    return billing.current_accounts(table(spark, data_dir, "cust_accounts")).select(
        *CURRENT_ACCOUNT_COLUMNS)


CUSTOMER_LATEST_VERSION_SQL = f"""
SELECT {", ".join(CURRENT_ACCOUNT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY stg_record_load_date DESC NULLS LAST, csmoddate DESC NULLS LAST,
             customer_id_high DESC NULLS LAST, custcode DESC NULLS LAST,
             cstype DESC NULLS LAST, csactivated DESC NULLS LAST) AS rn
  FROM cust_accounts) WHERE rn = 1
"""


@utc_job
def contact_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each (customer, contact sequence)."""
    return billing.current_contacts(table(spark, data_dir, "cust_contacts"))


CONTACT_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id, ccseq
    ORDER BY stg_record_load_date DESC NULLS LAST, ccmoddate DESC NULLS LAST,
             cctitle DESC NULLS LAST, ccfname DESC NULLS LAST, cclname DESC NULLS LAST,
             ccstreet DESC NULLS LAST) AS rn
  FROM cust_contacts) WHERE rn = 1
"""


@utc_job
def account_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level parent account and depth of every current account."""
    return billing.account_hierarchy_roots(table(spark, data_dir, "cust_accounts"))


ACCOUNT_HIERARCHY_ROOTS_SQL = """
WITH RECURSIVE cur AS (
  SELECT customer_id, customer_id_high FROM (
    SELECT customer_id, customer_id_high, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY stg_record_load_date DESC NULLS LAST, csmoddate DESC NULLS LAST,
               customer_id_high DESC NULLS LAST) AS rn
    FROM cust_accounts) WHERE rn = 1),
node AS (
  SELECT c.customer_id, CASE WHEN p.customer_id IS NOT NULL THEN c.customer_id_high END AS parent
  FROM cur c LEFT JOIN cur p ON p.customer_id = c.customer_id_high),
walk(customer_id, cur_id, depth) AS (
  SELECT customer_id, customer_id, 0 FROM node
  UNION ALL
  SELECT w.customer_id, n.parent, w.depth + 1
  FROM walk w JOIN node n ON n.customer_id = w.cur_id
  WHERE n.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM node)),
ends AS (
  SELECT w.customer_id, w.cur_id, w.depth FROM walk w JOIN node n ON n.customer_id = w.cur_id
  WHERE n.parent IS NULL)
SELECT n.customer_id, e.cur_id AS root_customer_id, CAST(e.depth AS INTEGER) AS depth
FROM node n LEFT JOIN ends e ON e.customer_id = n.customer_id
"""


@utc_job
def customer_changes_between_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked account fields that changed between consecutive extracts."""
    return billing.customer_changes_between_extracts(table(spark, data_dir, "cust_accounts"))


CUSTOMER_CHANGES_BETWEEN_EXTRACTS_SQL = """
WITH per_extract AS (
  SELECT * FROM (
    SELECT customer_id, stg_record_load_date, cstype, customer_dealer, cscurbalance, csclimit,
           csdeactivated, CAST(tmcode AS VARCHAR) AS tmcode,
           row_number() OVER (
             PARTITION BY customer_id, stg_record_load_date
             ORDER BY csmoddate DESC NULLS LAST, customer_id_high DESC NULLS LAST,
                      tmcode DESC NULLS LAST, custcode DESC NULLS LAST, cstype DESC NULLS LAST,
                      csactivated DESC NULLS LAST, csdeactivated DESC NULLS LAST,
                      customer_dealer DESC NULLS LAST, cslevel DESC NULLS LAST,
                      prgcode DESC NULLS LAST, billcycle DESC NULLS LAST,
                      cscurbalance DESC NULLS LAST, csclimit DESC NULLS LAST) AS rn
    FROM cust_accounts) WHERE rn = 1),
paired AS (
  SELECT customer_id,
         lag(stg_record_load_date) OVER w AS load_date_before,
         stg_record_load_date AS load_date_after,
         lag(cstype) OVER w AS b_cstype, cstype,
         lag(customer_dealer) OVER w AS b_customer_dealer, customer_dealer,
         lag(cscurbalance) OVER w AS b_cscurbalance, cscurbalance,
         lag(csclimit) OVER w AS b_csclimit, csclimit,
         lag(csdeactivated) OVER w AS b_csdeactivated, csdeactivated,
         lag(tmcode) OVER w AS b_tmcode, tmcode
  FROM per_extract WINDOW w AS (PARTITION BY customer_id ORDER BY stg_record_load_date))
SELECT customer_id, column_name, load_date_before, load_date_after, value_before, value_after
FROM (
  SELECT customer_id, load_date_before, load_date_after, 'cstype' AS column_name,
         b_cstype AS value_before, cstype AS value_after FROM paired
  UNION ALL SELECT customer_id, load_date_before, load_date_after, 'customer_dealer',
         b_customer_dealer, customer_dealer FROM paired
  UNION ALL SELECT customer_id, load_date_before, load_date_after, 'cscurbalance',
         b_cscurbalance, cscurbalance FROM paired
  UNION ALL SELECT customer_id, load_date_before, load_date_after, 'csclimit',
         b_csclimit, csclimit FROM paired
  UNION ALL SELECT customer_id, load_date_before, load_date_after, 'csdeactivated',
         b_csdeactivated, csdeactivated FROM paired
  UNION ALL SELECT customer_id, load_date_before, load_date_after, 'tmcode',
         b_tmcode, tmcode FROM paired)
WHERE load_date_before IS NOT NULL AND value_before IS DISTINCT FROM value_after
"""


@utc_job
def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts per normalised segment and account status."""
    return billing.customer_segment_summary(table(spark, data_dir, "cust_accounts"))


CUSTOMER_SEGMENT_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT customer_dealer, cstype, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY stg_record_load_date DESC NULLS LAST, csmoddate DESC NULLS LAST,
               customer_id_high DESC NULLS LAST, tmcode DESC NULLS LAST,
               custcode DESC NULLS LAST, cstype DESC NULLS LAST,
               csactivated DESC NULLS LAST, csdeactivated DESC NULLS LAST,
               customer_dealer DESC NULLS LAST) AS rn
    FROM cust_accounts) WHERE rn = 1)
SELECT upper(regexp_replace(customer_dealer, '^\\s+|\\s+$', '', 'g')) AS segment, cstype,
       count(*) AS accounts
FROM cur GROUP BY 1, 2
"""


@utc_job
def service_tenure_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure of closed services per catalogue service."""
    return billing.service_tenure_by_service(table(spark, data_dir, "contract_services"))


SERVICE_TENURE_BY_SERVICE_SQL = """
WITH t AS (
  SELECT sncode,
         date_diff('day',
           CASE WHEN regexp_full_match(cs_activ_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(cs_activ_date, '%Y-%m-%d') END,
           coalesce(
             CASE WHEN regexp_full_match(cs_deactiv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(cs_deactiv_date, '%Y-%m-%d') END,
             CASE WHEN regexp_full_match(cs_deactiv_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN try_strptime(cs_deactiv_date, '%m/%d/%Y') END)) AS tenure
  FROM contract_services)
SELECT sncode, count(*) AS closed_services, avg(tenure) AS avg_tenure_days,
       CAST(min(tenure) AS INTEGER) AS min_tenure_days,
       CAST(max(tenure) AS INTEGER) AS max_tenure_days
FROM t WHERE tenure IS NOT NULL GROUP BY sncode
"""


@utc_job
def orphan_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts whose owning customer has no account row."""
    return billing.orphan_contracts(table(spark, data_dir, "contracts"),
                                    table(spark, data_dir, "cust_accounts"))


ORPHAN_CONTRACTS_SQL = """
SELECT co_id, customer_id, count(*) AS rows FROM contracts c
WHERE NOT EXISTS (SELECT 1 FROM cust_accounts a WHERE a.customer_id = c.customer_id)
GROUP BY co_id, customer_id
"""


@utc_job
def orphan_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracted services naming an unknown contract, service or package."""
    return billing.orphan_services(
        table(spark, data_dir, "contract_services"), table(spark, data_dir, "contracts"),
        table(spark, data_dir, "service_catalog"), table(spark, data_dir, "service_packages"))


ORPHAN_SERVICES_SQL = """
SELECT problem, value, count(*) AS rows FROM (
  SELECT 'unknown_contract' AS problem, co_id AS value FROM contract_services s
  WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.co_id = s.co_id)
  UNION ALL
  SELECT 'unknown_service', sncode FROM contract_services s
  WHERE NOT EXISTS (SELECT 1 FROM service_catalog c WHERE c.sncode = s.sncode)
  UNION ALL
  SELECT 'unknown_package', spcode FROM contract_services s
  WHERE spcode IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM service_packages p WHERE p.spcode = s.spcode))
GROUP BY problem, value
"""


@utc_job
def contact_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids occurring in more than one contact row."""
    return billing.contact_duplicate_ids(table(spark, data_dir, "cust_contacts"))


CONTACT_DUPLICATE_IDS_SQL = """
SELECT customer_id, count(*) AS occurrences FROM cust_contacts
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""


@utc_job
def account_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the identifying fields of accounts and contacts."""
    return billing.account_missing_keys(table(spark, data_dir, "cust_accounts"),
                                        table(spark, data_dir, "cust_contacts"))


ACCOUNT_MISSING_KEYS_SQL = """
SELECT 'cust_accounts' AS table_name, 'customer_id' AS column_name,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM cust_accounts
UNION ALL
SELECT 'cust_accounts', 'custcode', count(*) FILTER (WHERE custcode IS NULL) FROM cust_accounts
UNION ALL
SELECT 'cust_contacts', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL)
FROM cust_contacts
"""
