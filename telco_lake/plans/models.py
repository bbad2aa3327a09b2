"""The silver and gold models: customer and calendar dimensions, contract and usage facts, and
the customer-status aggregate.

Join planning for skew: an account may own a third of all contracts. The customer dimension
therefore joins accounts to contracts with an inner join (Spark's adaptive execution can split a
skewed partition on either side of an inner join) and adds accounts without contracts with an
anti-join against the distinct contract owners (collapsed map-side), instead of a left outer join
whose skewed side could not be split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telco_lake.functions.dates import date_label, date_spine, run_date, week_bounds
from telco_lake.operators.projection import classify
from telco_lake.operators.versions import latest_per_key
from telco_lake.schemas import FCT_DATA_MAPPING

DIM_CUSTOMER_COLUMNS = (
    "natural_key", "business_key", "first_name", "last_name", "status", "registered_flg",
    "registered_date", "date_from", "date_to", "rec_creation", "rec_update",
)
FCT_CONTRACT_COLUMNS = (
    "system_source", "natural_key", "identification", "type", "status", "customer_natural_key",
    "date_signature", "date_activation", "date_cancelation", "date_expiration",
    "seller_natural_key", "product_natural_key",
)
# Calendar bounds of the date dimension: 2024-01-01 up to (not including) 2027-01-01.
DIM_DATE_START = dt.date(2024, 1, 1)
DIM_DATE_END = dt.date(2027, 1, 1)
# Label of the billing system the contract fact's rows come from.
SOURCE_SYSTEM = "BSCS"
STATUS_VALUES = ("Active", "Inactive")
CONTRACT_TYPE_VALUES = ("Determinate", "Indeterminate")


def latest_services(services: DataFrame, open_first: bool = False) -> DataFrame:
    """Per contract, the services with the latest deactivation date (text order), ties kept.

    NULL (still open) dates rank last by default, so a contract counts as open only when all of
    its services are open; ``open_first`` ranks them first ("any open service").
    """
    date = F.col("cs_deactiv_date")
    order = date.desc_nulls_first() if open_first else date.desc_nulls_last()
    return latest_per_key(services, ["co_id"], order)


def with_contracts(customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per (account row, contract row) with the same customer_id, plus one row with a
    NULL ``co_id`` for each account row without contracts."""
    owned = customers.join(contracts, "customer_id", "inner")
    owners = contracts.select("customer_id").distinct()
    alone = customers.join(owners, "customer_id", "left_anti").withColumn(
        "co_id", F.lit(None).cast(contracts.schema["co_id"].dataType))
    return owned.unionByName(alone)


def with_primary_contact(rows: DataFrame, contacts: DataFrame) -> DataFrame:
    """Attach the primary contact (``ccseq`` exactly ``"1"``); rows without one are dropped."""
    primary = contacts.where(F.col("ccseq") == "1").select("customer_id", "ccfname", "cclname")
    return rows.join(primary, "customer_id", "inner")


def with_latest_service(rows: DataFrame, services: DataFrame, open_first: bool = False
                        ) -> DataFrame:
    """Attach each contract's rank-1 services (ties repeat the row; none gives one row with
    ``_has_service`` NULL)."""
    latest = latest_services(services.select("co_id", "cs_deactiv_date"), open_first) \
        .withColumn("_has_service", F.lit(True))
    return rows.join(latest, "co_id", "left")


def with_services(contracts: DataFrame, services: DataFrame) -> DataFrame:
    """Repeat each contract once per service of it, and at least once."""
    return contracts.join(services.select("co_id"), "co_id", "left")


def dim_customer(customers: DataFrame, contracts: DataFrame, contacts: DataFrame,
                 services: DataFrame, now: dt.date | None = None,
                 open_first: bool = False) -> DataFrame:
    """The customer dimension, rebuilt without history.

    One row per account row x contract row (or none) x primary contact row (``ccseq`` exactly
    ``"1"``; accounts without one are left out) x rank-1 service row of the contract (or none).
    ``status`` is Active when a rank-1 service exists and is open.
    """
    accounts = customers.select("customer_id", "custcode", "csactivated")
    owned = with_contracts(accounts, contracts.select("customer_id", "co_id"))
    rows = with_latest_service(with_primary_contact(owned, contacts), services, open_first)
    active = F.col("_has_service") & F.col("cs_deactiv_date").isNull()
    today = run_date(now)
    return rows.select(
        F.col("customer_id").alias("natural_key"),
        F.col("custcode").alias("business_key"),
        F.col("ccfname").alias("first_name"),
        F.col("cclname").alias("last_name"),
        classify(active, "Active", "Inactive").alias("status"),
        F.lit("Y").alias("registered_flg"),
        F.lit("").alias("registered_date"),
        F.col("csactivated").alias("date_from"),
        F.col("cs_deactiv_date").alias("date_to"),
        today.alias("rec_creation"),
        today.alias("rec_update"),
    )


def agg_customers_status(dim: DataFrame) -> DataFrame:
    """Dimension rows per status (rows, not distinct customers)."""
    return dim.groupBy("status").agg(F.count(F.lit(1)).alias("no_customers"))


def fct_contract(contracts: DataFrame, services: DataFrame) -> DataFrame:
    """The source-neutral contract fact: one row per contract row and service row of that
    contract (one row when it has none), with type and status labels."""
    per_service = with_services(contracts, services)
    blank = F.lit("")
    return per_service.select(
        F.lit(SOURCE_SYSTEM).alias("system_source"),
        F.col("co_id").alias("natural_key"),
        F.col("co_id").alias("identification"),
        classify(F.col("type") == "S", "Determinate", "Indeterminate").alias("type"),
        classify(F.col("co_status").isNull(), "Inactive", "Active").alias("status"),
        F.col("customer_id").alias("customer_natural_key"),
        blank.alias("date_signature"),
        blank.alias("date_activation"),
        blank.alias("date_cancelation"),
        blank.alias("date_expiration"),
        blank.alias("seller_natural_key"),
        blank.alias("product_natural_key"),
    )


def fct_data_rows(usage: DataFrame) -> DataFrame:
    """Usage rows mapped to the usage fact's columns (text unchanged)."""
    return usage.select(*[F.col(src).alias(out) for out, src in FCT_DATA_MAPPING])


def dim_date(spark: SparkSession, start: dt.date = DIM_DATE_START,
             end: dt.date = DIM_DATE_END) -> DataFrame:
    """The calendar: one row per day in ``[start, end)`` with its labels and week bounds."""
    days = date_spine(spark, start, end)
    week_start, week_end = week_bounds("date_day")
    return days.select(
        date_label("date_day", "%Y%m%d").alias("key"),
        "date_day",
        date_label("date_day", "%d").alias("day_of_month"),
        date_label("date_day", "%m").alias("month_no"),
        date_label("date_day", "%Y").alias("year_no"),
        date_label(week_start, "%Y-%m-%d").alias("week_start_date"),
        date_label(week_end, "%Y-%m-%d").alias("week_end_date"),
        date_label("date_day", "%M").alias("month_desc"),
    )
