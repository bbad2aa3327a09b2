"""End-to-end jobs: landing files to bronze, bronze to silver and gold.

Each function reads its inputs, writes its tables with the sinks and returns what it loaded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telco_lake.functions.parsing import to_long
from telco_lake.operators.projection import since_last_load, stage, stamp
from telco_lake.operators.quality import Check, check_report, load_counts
from telco_lake.plans import models
from telco_lake.plans.landing import RUN_COLUMN, load_new_files
from telco_lake.plans.refine import PARTITION_COLUMNS, refine_usage
from telco_lake.schemas import FeedContract, STAGED_COLUMNS, USAGE_BRONZE_FIELDS
from telco_lake.sinks.merge import merge_into, read_high_water_mark
from telco_lake.sinks.tables import append, materialize, overwrite_partitions, replace, table_exists
from telco_lake.sources.feeds import (
    GateResult, gate_rows, read_extract, read_feed, read_header_skipped_lines, read_usage_files,
)

FCT_DATA_PARTITION = "load_day"


@dataclass
class LoadResult:
    """A finished load: the table's rows, rows loaded per file, the rejected files, and the
    number of rows written, observed while the write ran (no second pass)."""

    table: DataFrame
    per_file: DataFrame
    rejects: DataFrame
    rows_written: int | None = None


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation("rows_written")
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def _per_file_counts(rows: DataFrame) -> DataFrame:
    return load_counts(rows, "file_path")


def load_snapshot(spark: SparkSession, contract: FeedContract, path: str, table: str,
                  now: dt.datetime | None = None) -> LoadResult:
    """Rebuild a billing table from every extract file under ``path``.

    Files failing the width check are left out and returned as rejects. The new rows are staged
    before the old table is dropped; a missing folder fails before anything is written.
    """
    gate: GateResult = read_extract(spark, path, contract)
    rows = stamp(gate.rows, now)
    staged, seen = _observed(
        rows.select(*contract.fields, "rec_created", "rec_updated", "file_path"))
    replace(staged, table)
    stored = spark.table(table)
    return LoadResult(stored.drop("file_path"), _per_file_counts(stored), gate.rejects,
                      seen.get["rows"])


def load_snapshot_rows(spark: SparkSession, contract: FeedContract, path: str, table: str, quarantine: str,
                       now: dt.datetime | None = None) -> DataFrame:
    """Rebuild a billing table from the good lines of every extract file under ``path``; returns its rows.

    The bad lines replace the table ``quarantine`` with their file and text, so a file isn't lost for one bad line.
    Both tables come from one listing of the files.
    """
    gate = gate_rows(read_header_skipped_lines(spark, path, contract.header), contract)
    replace(stamp(gate.rejects, now).drop("rec_updated"), quarantine)
    replace(stamp(gate.rows, now).drop("rec_updated"), table)
    return spark.table(table)


def load_usage(spark: SparkSession, path: str, table: str, mode: str = "append",
               now: dt.datetime | None = None, glob: str | None = "*.{cdr,cdr.gz}",
               contract: FeedContract | None = None) -> LoadResult:
    """Load usage files (plain or gzip) into the bronze usage table, each row once.

    ``mode`` is ``append`` or ``replace``. By default files are landing files (split on ``;``
    without quoting; 47 or 48 fields per line); pass ``USAGE_BATCH_FEED`` for the quoted batch
    export. Files failing the width check are returned as rejects and load nothing.
    """
    gate = (read_usage_files(spark, path, glob) if contract is None
            else read_feed(spark, path, contract, glob))
    rows = stamp(gate.rows, now)
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    written, seen = _observed(rows.select(*USAGE_BRONZE_FIELDS))
    (replace if mode == "replace" else append)(written, table)
    return LoadResult(spark.table(table), _per_file_counts(rows), gate.rejects,
                      seen.get["rows"])


def stage_bronze(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staging projections of the bronze tables (declared columns only)."""
    return {name: stage(df, STAGED_COLUMNS[name]) for name, df in bronze.items()
            if name in STAGED_COLUMNS}


def fct_data_table_rows(usage: DataFrame) -> DataFrame:
    rows = models.fct_data_rows(usage)
    return rows.withColumn(FCT_DATA_PARTITION, F.col("rec_created").cast("date"))


def fact_order(col) -> list:
    """Order of usage-fact versions of one key: load time, then the local sequence number."""
    return [col("rec_created"), to_long(col("id_dim_local"))]


def refresh_fct_data(spark: SparkSession, usage: DataFrame, table: str,
                     full_refresh: bool = False, lookback_days: int = 1) -> None:
    """Rebuild the usage fact (first run, full refresh or empty table) or merge it.

    The incremental run takes bronze rows at or after the fact's latest load time minus
    ``lookback_days`` days, keeps the latest row per key, and upserts on ``natural_key``,
    rewriting only the load days it touches.
    """
    empty = (not table_exists(spark, table)) or spark.table(table).limit(1).count() == 0
    if full_refresh or empty:
        replace(fct_data_table_rows(usage), table, partition_by=[FCT_DATA_PARTITION])
        return
    mark = read_high_water_mark(spark, table, "rec_created", FCT_DATA_PARTITION)
    source = since_last_load(models.fct_data_rows(usage), mark, "rec_created", lookback_days)
    merge_into(source, table, "natural_key", FCT_DATA_PARTITION,
               F.col("rec_created").cast("date"), reduce_by=fact_order(F.col))


def read_fct_data(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop(FCT_DATA_PARTITION)


def write_refined(usage: DataFrame, table: str, layout: str = "by_day") -> DataFrame:
    """Refine bronze usage and replace ``table`` in the layout's partitioning."""
    refined = refine_usage(usage, layout)
    replace(refined, table, partition_by=list(PARTITION_COLUMNS[layout]))
    return usage.sparkSession.table(table)


def overwrite_refined_days(usage_batch: DataFrame, table: str) -> None:
    """Replace only the event days present in a refined batch; other days stay."""
    overwrite_partitions(refine_usage(usage_batch, "by_day"), table)


@dataclass
class WarehouseTables:
    dim_customer: str
    dim_date: str
    fct_contract: str
    fct_data: str
    agg_customers_status: str


def build_warehouse(spark: SparkSession, bronze: dict[str, DataFrame], tables: WarehouseTables,
                    full_refresh: bool = False, now: dt.date | None = None) -> DataFrame:
    """Refresh silver and gold: stage bronze, rebuild the dimensions and the contract fact,
    merge (or rebuild) the usage fact, then rebuild the status aggregate from the stored
    dimension."""
    stg = stage_bronze(bronze)
    dim = models.dim_customer(stg["cust_accounts"], stg["contracts"], stg["cust_contacts"],
                              stg["contract_services"], now)
    replace(dim, tables.dim_customer)
    replace(models.dim_date(spark), tables.dim_date)
    replace(models.fct_contract(stg["contracts"], stg["contract_services"]), tables.fct_contract)
    refresh_fct_data(spark, stg["usage_records"], tables.fct_data, full_refresh)
    replace(models.agg_customers_status(spark.table(tables.dim_customer)),
            tables.agg_customers_status)
    return spark.table(tables.agg_customers_status)


@dataclass
class NightlyTables:
    bronze_usage: str
    ledger: str
    fct_data: str
    dim_customer: str
    fct_contract: str
    agg_customers_status: str


def nightly_refresh(spark: SparkSession, landing_root: str, bronze: dict[str, DataFrame], tables: NightlyTables,
                    started: dt.datetime) -> DataFrame:
    """The scheduled run: load the usage files landed before ``started``, merge them into the usage fact, and
    rebuild the customers, the contracts and, last, the status aggregate for that date.

    Returns one row for each table: run_date, table_name and rows. Repeating a run, or running again without
    new files, changes no number.
    """
    load_new_files(spark, landing_root, tables.bronze_usage, tables.ledger, started, before=started)
    refresh_fct_data(spark, spark.table(tables.bronze_usage).drop(RUN_COLUMN), tables.fct_data)
    stg = stage_bronze(bronze)
    replace(models.dim_customer(stg["cust_accounts"], stg["contracts"], stg["cust_contacts"], stg["contract_services"],
                                started.date()), tables.dim_customer)
    replace(models.fct_contract(stg["contracts"], stg["contract_services"]), tables.fct_contract)
    replace(models.agg_customers_status(spark.table(tables.dim_customer)), tables.agg_customers_status)
    names = ("bronze_usage", "fct_data", "dim_customer", "fct_contract", "agg_customers_status")
    return spark.createDataFrame([(started.date(), name, spark.table(getattr(tables, name)).count()) for name in names],
                                 "run_date date, table_name string, rows bigint")


def publish_layers(spark: SparkSession, sources: dict[str, str], layers: dict[str, str],
                   now: dt.date | None = None) -> DataFrame:
    """Publish the whole warehouse by layer, with a full refresh of its tables.

    ``sources`` gives the relation (as written after FROM) of each bronze table, ``layers`` the namespaces of
    ``bronze``, ``silver`` and ``gold``. Bronze gets a staging view ``stg_<table>`` of every source, which shows its
    rows as they are when read. Returns one row for each object: layer, object_name, kind and rows.
    """
    published = [("bronze", f"stg_{name}", "view") for name in sources]
    views = {name: materialize(spark, f"SELECT * FROM {relation}", f"{layers['bronze']}.stg_{name}", "view")
             for name, relation in sources.items()}
    tables = {name: f"{layers['silver']}.{name}" for name in ("dim_customer", "dim_date", "fct_contract", "fct_data")}
    tables["agg_customers_status"] = f"{layers['gold']}.agg_customers_status"
    build_warehouse(spark, views, WarehouseTables(**tables), full_refresh=True, now=now)
    published += [("gold" if name == "agg_customers_status" else "silver", name, "table") for name in tables]
    return spark.createDataFrame(
        [(layer, name, kind, spark.table(f"{layers[layer]}.{name}").count()) for layer, name, kind in published],
        "layer string, object_name string, kind string, rows bigint")


# The declared quality suite (17 checks).
def declared_checks(minimum: int = 100_000) -> list[Check]:
    return [
        Check("cust_contacts", "source_not_null_customer_id", "not_null", "customer_id"),
        Check("cust_contacts", "not_null_customer_id", "not_null", "customer_id"),
        Check("cust_contacts", "unique_customer_id", "unique", "customer_id"),
        Check("cust_accounts", "not_null_customer_id", "not_null", "customer_id"),
        Check("cust_accounts", "not_null_custcode", "not_null", "custcode"),
        Check("usage_records", "freshness_rec_created", "freshness", "rec_created"),
        Check("usage_records", "not_null_imsi", "not_null", "imsi"),
        Check("usage_records", "not_null_msisdn", "not_null", "msisdn"),
        Check("usage_records", "min_rows_per_hour", "min_rows_per_hour", "rec_created",
              minimum=minimum),
        Check("dim_customer", "not_null_natural_key", "not_null", "natural_key"),
        Check("dim_customer", "not_null_business_key", "not_null", "business_key"),
        Check("dim_customer", "accepted_status", "accepted_values", "status",
              values=models.STATUS_VALUES),
        Check("dim_customer", "not_blank_registered_date", "not_blank", "registered_date"),
        Check("fct_contract", "accepted_type", "accepted_values", "type",
              values=models.CONTRACT_TYPE_VALUES),
        Check("fct_contract", "accepted_status", "accepted_values", "status",
              values=models.STATUS_VALUES),
        Check("fct_data", "not_null_msisdn_part_a", "not_null", "msisdn_part_a"),
        Check("fct_data", "not_null_id_dim_local", "not_null", "id_dim_local"),
    ]


def quality_report(bronze: dict[str, DataFrame], now: dt.datetime | None = None,
                   minimum: int = 100_000, run_date: dt.date | None = None) -> DataFrame:
    """Run the declared suite over bronze and the models built from it."""
    stg = stage_bronze(bronze)
    dim = models.dim_customer(stg["cust_accounts"], stg["contracts"], stg["cust_contacts"],
                              stg["contract_services"], run_date)
    tables = {
        "cust_contacts": stg["cust_contacts"],
        "cust_accounts": stg["cust_accounts"],
        "usage_records": stg["usage_records"],
        "dim_customer": dim,
        "fct_contract": models.fct_contract(stg["contracts"], stg["contract_services"]),
        "fct_data": models.fct_data_rows(stg["usage_records"]),
    }
    return check_report(tables, declared_checks(minimum), now)
