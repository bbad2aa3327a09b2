"""Billing reports over the customer, contact, contract and service extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telco_lake.operators.hierarchy import resolve_roots
from telco_lake.operators.joins import lookup_join
from telco_lake.operators.quality import unique
from telco_lake.operators.versions import latest_version

ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
WHITESPACE_EDGES = r"^\s+|\s+$"
# Account fields compared between consecutive extracts.
TRACKED_ACCOUNT_FIELDS = (
    "cstype", "customer_dealer", "cscurbalance", "csclimit", "csdeactivated", "tmcode",
)


def current_accounts(accounts: DataFrame) -> DataFrame:
    """The current version of each account: greatest extract date, then modification time."""
    return latest_version(accounts, ["customer_id"], ["stg_record_load_date", "csmoddate"])


def current_contacts(contacts: DataFrame) -> DataFrame:
    """The current version of each (customer, contact sequence); ``ccseq`` is exact text."""
    return latest_version(contacts, ["customer_id", "ccseq"],
                          ["stg_record_load_date", "ccmoddate"])


def contracts_per_customer(contracts: DataFrame) -> DataFrame:
    """Distinct contracts per customer, in total and per status code (a/s/d/other).

    Contracts are first reduced per (customer, contract) and then counted per customer; both
    steps aggregate map-side, so an account owning a third of all contracts is no hot spot.
    """
    status = F.col("co_status")
    per_contract = contracts.groupBy("customer_id", "co_id").agg(
        F.max(status == "a").alias("a"),
        F.max(status == "s").alias("s"),
        F.max(status == "d").alias("d"),
        F.max(status.isNull() | ~status.isin("a", "s", "d")).alias("o"),
    )
    return per_contract.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if("a").alias("active"),
        F.count_if("s").alias("suspended"),
        F.count_if("d").alias("deactivated"),
        F.count_if("o").alias("other"),
    )


def current_rate_plans(rate_plans: DataFrame) -> DataFrame:
    """Each plan's latest version (greatest ``vscode``)."""
    return latest_version(rate_plans.select("tmcode", "vscode", "des"), ["tmcode"], ["vscode"])


def active_contracts_by_rate_plan(contracts: DataFrame, rate_plans: DataFrame) -> DataFrame:
    """Active contracts (status exactly ``a``) and their customers per rate plan, labelled with
    the plan's current version."""
    active = contracts.where(F.col("co_status") == "a")
    counts = active.groupBy("tmcode").agg(
        F.count_distinct("co_id").alias("contracts"),
        F.count_distinct("customer_id").alias("customers"),
    )
    plans = current_rate_plans(rate_plans).select(
        "tmcode", F.col("des").alias("plan_des"), F.col("vscode").alias("plan_version"))
    return lookup_join(counts, plans, "tmcode", "left").select(
        "tmcode", "plan_des", "plan_version", "contracts", "customers")


def services_by_catalog_entry(services: DataFrame, catalog: DataFrame) -> DataFrame:
    """Open and closed contracted services and distinct contracts per catalogue service."""
    closed = F.col("cs_deactiv_date").isNotNull()
    counts = services.groupBy("sncode").agg(
        F.count_if(~closed).alias("open_services"),
        F.count_if(closed).alias("closed_services"),
        F.count_distinct("co_id").alias("contracts"),
    )
    return lookup_join(counts, catalog.select("sncode", "des", "shdes"), "sncode", "left") \
        .select("sncode", "des", "shdes", "open_services", "closed_services", "contracts")


def services_by_package(services: DataFrame, packages: DataFrame) -> DataFrame:
    """Contracted services, open services and distinct contracts per service package."""
    counts = services.groupBy("spcode").agg(
        F.count(F.lit(1)).alias("services"),
        F.count_if(F.col("cs_deactiv_date").isNull()).alias("open_services"),
        F.count_distinct("co_id").alias("contracts"),
    )
    return lookup_join(counts, packages.select("spcode", "des"), "spcode", "left") \
        .select("spcode", "des", "services", "open_services", "contracts")


def account_hierarchy_roots(accounts: DataFrame) -> DataFrame:
    """Each current account's top-level parent and its depth below it."""
    nodes = current_accounts(accounts).select("customer_id", "customer_id_high")
    roots = resolve_roots(nodes, "customer_id", "customer_id_high")
    return roots.select("customer_id", F.col("root").alias("root_customer_id"), "depth")


def customer_changes_between_extracts(accounts: DataFrame) -> DataFrame:
    """Tracked account fields that changed between consecutive extracts of an account."""
    per_extract = latest_version(accounts, ["customer_id", "stg_record_load_date"],
                                 ["csmoddate"])
    fields = [F.col(c).cast("string").alias(c) for c in TRACKED_ACCOUNT_FIELDS]
    per_extract = per_extract.select("customer_id", "stg_record_load_date", *fields)
    w = Window.partitionBy("customer_id").orderBy("stg_record_load_date")
    paired = per_extract.select(
        "customer_id",
        F.lag("stg_record_load_date").over(w).alias("load_date_before"),
        F.col("stg_record_load_date").alias("load_date_after"),
        *[F.lag(c).over(w).alias(f"{c}__before") for c in TRACKED_ACCOUNT_FIELDS],
        *TRACKED_ACCOUNT_FIELDS,
    ).where(F.col("load_date_before").isNotNull())
    changes = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__before").alias("value_before"),
                 F.col(c).alias("value_after"),
                 (~F.col(f"{c}__before").eqNullSafe(F.col(c))).alias("changed"))
        for c in TRACKED_ACCOUNT_FIELDS
    ])).alias("_c")
    return (paired.select("customer_id", "load_date_before", "load_date_after", changes)
                  .where("_c.changed")
                  .select("customer_id", "_c.column_name", "load_date_before", "load_date_after",
                          "_c.value_before", "_c.value_after"))


def normalized_segment(c: str = "customer_dealer"):
    """Segment with surrounding white space removed and upper-cased (NULL stays NULL)."""
    return F.upper(F.regexp_replace(F.col(c), WHITESPACE_EDGES, ""))


def customer_segment_summary(accounts: DataFrame) -> DataFrame:
    """Current accounts per normalised segment and account status."""
    return (current_accounts(accounts)
            .groupBy(normalized_segment().alias("segment"), "cstype")
            .agg(F.count(F.lit(1)).alias("accounts")))


def service_tenure_by_service(services: DataFrame) -> DataFrame:
    """Tenure in days of closed services per catalogue service."""
    act = F.col("cs_activ_date")
    deact = F.col("cs_deactiv_date")
    activated = F.when(act.rlike(ISO_DATE_REGEX), F.try_to_date(act, "yyyy-MM-dd"))
    deactivated = F.coalesce(
        F.when(deact.rlike(ISO_DATE_REGEX), F.try_to_date(deact, "yyyy-MM-dd")),
        F.when(deact.rlike(US_DATE_REGEX), F.try_to_date(deact, "M/d/yyyy")),
    )
    tenure = (services.select("sncode", F.datediff(deactivated, activated).alias("tenure"))
                      .where(F.col("tenure").isNotNull()))
    return tenure.groupBy("sncode").agg(
        F.count(F.lit(1)).alias("closed_services"),
        F.avg("tenure").alias("avg_tenure_days"),
        F.min("tenure").cast("int").alias("min_tenure_days"),
        F.max("tenure").cast("int").alias("max_tenure_days"),
    )


def orphan_contracts(contracts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Contracts whose owner has no account row (NULL owners included), with their row counts."""
    owners = accounts.select("customer_id").distinct()
    return (contracts.join(owners, "customer_id", "left_anti")
                     .groupBy("co_id", "customer_id").agg(F.count(F.lit(1)).alias("rows")))


def orphan_services(services: DataFrame, contracts: DataFrame, catalog: DataFrame,
                    packages: DataFrame) -> DataFrame:
    """Service rows pointing at an unknown contract, catalogue service or package."""
    known_contracts = contracts.select("co_id").distinct()
    problems = [
        services.join(known_contracts, "co_id", "left_anti")
                .select(F.lit("unknown_contract").alias("problem"), F.col("co_id").alias("value")),
        lookup_join(services.select("sncode"), catalog.select("sncode").distinct(), "sncode",
                    "left_anti")
        .select(F.lit("unknown_service").alias("problem"), F.col("sncode").alias("value")),
        lookup_join(services.where(F.col("spcode").isNotNull()).select("spcode"),
                    packages.select("spcode").distinct(), "spcode", "left_anti")
        .select(F.lit("unknown_package").alias("problem"), F.col("spcode").alias("value")),
    ]
    found = problems[0].unionByName(problems[1]).unionByName(problems[2])
    return found.groupBy("problem", "value").agg(F.count(F.lit(1)).alias("rows"))


def contact_duplicate_ids(contacts: DataFrame) -> DataFrame:
    """Contact customer ids occurring in more than one row (NULL ids ignored)."""
    return unique(contacts, "customer_id")


def account_missing_keys(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """NULL counts of the identifying fields of accounts and contacts: three rows."""
    acc = accounts.agg(F.count_if(F.col("customer_id").isNull()).alias("a"),
                       F.count_if(F.col("custcode").isNull()).alias("b"))
    con = contacts.agg(F.count_if(F.col("customer_id").isNull()).alias("c"))
    acc_rows = acc.select(F.stack(
        F.lit(2), F.lit("cust_accounts"), F.lit("customer_id"), F.col("a"),
        F.lit("cust_accounts"), F.lit("custcode"), F.col("b"),
    ).alias("table_name", "column_name", "null_rows"))
    con_rows = con.select(F.lit("cust_contacts").alias("table_name"),
                          F.lit("customer_id").alias("column_name"),
                          F.col("c").alias("null_rows"))
    return acc_rows.unionByName(con_rows).withColumn("null_rows", F.col("null_rows").cast("bigint"))
