"""Erases customers from the stored tables, with everything that hangs on their contracts.

Which contracts and numbers are theirs can only be told while their contracts are stored. So these are
written to a ledger first; then each table loses its rows. A run that stopped anywhere can be
repeated: the ledger still knows the contracts and numbers of the rows that are already gone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telco_lake.functions.parsing import opening_time
from telco_lake.operators.periods import disjoint_periods, holder_at
from telco_lake.session import conf
from telco_lake.sinks.tables import append, replace

TABLES = ("cust_accounts", "cust_contacts", "contracts", "contract_services", "contract_lines", "usage_records")
HELD = ("msisdn", "assigned_from", "assigned_to")


@dataclass
class CustomerTables:
    """Catalog names of the tables that hold customers' data. Usage is partitioned by ``usage_partition``."""

    cust_accounts: str
    cust_contacts: str
    contracts: str
    contract_services: str
    contract_lines: str
    usage_records: str
    usage_partition: str = "load_day"


def _remove(spark: SparkSession, table: str, column: str, keys: DataFrame) -> int:
    """Remove the rows whose ``column`` is among ``keys``; the table is written anew only if it has any."""
    rows = spark.table(table)
    removed = rows.select(column).join(keys, column, "left_semi").count()
    if removed:
        replace(rows.join(keys, column, "left_anti").select(*rows.columns), table)
    return removed


def _marked(usage: DataFrame, held: DataFrame) -> DataFrame:
    """The usage rows of the numbers in ``held``, with ``_erased``: opened while the number was held, or at an
    unknown time."""
    theirs = usage.join(held.select("msisdn").distinct(), "msisdn", "left_semi").withColumn("_at", opening_time())
    periods = disjoint_periods(held.withColumn("_one", F.lit(1)), *HELD, "_one")
    return holder_at(theirs, "msisdn", "_at", periods, "_held").withColumn(
        "_erased", F.col("_held").isNotNull() | F.col("_at").isNull())


def _remove_usage(spark: SparkSession, table: str, partition: str, held: DataFrame) -> int:
    """Remove the usage of numbers while held, rewriting only the partitions that have such rows."""
    usage = spark.table(table)
    found = {r[0]: r["count"] for r in _marked(usage.select(partition, "msisdn", "record_opening_time"), held)
             .where("_erased").groupBy(partition).count().collect()}
    if not found:
        return 0
    touched = usage.where(F.col(partition).isin([v for v in found if v is not None])
                          | (F.lit(None in found) & F.col(partition).isNull()))
    sizes = {r[0]: r["count"] for r in touched.groupBy(partition).count().collect()}
    others = touched.join(held.select("msisdn").distinct(), "msisdn", "left_anti")
    kept = others.select(*usage.columns).union(_marked(touched, held).where("NOT _erased").select(*usage.columns))
    with conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        kept.hint("rebalance", partition).write.insertInto(table, overwrite=True)
    for value, removed in found.items():
        if removed == sizes[value]:  # no row was written for it, so its old files are still there
            spec = "null" if value is None else f"'{value}'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition} = {spec})")
    spark.catalog.refreshTable(table)
    return sum(found.values())


def forget_customers(spark: SparkSession, customers: DataFrame, tables: CustomerTables, ledger: str) -> DataFrame:
    """Remove the rows of ``customers`` (column customer_id) from all six tables.

    Accounts, contacts and contracts go by customer, services and lines by the contracts removed, and usage
    by the numbers of those lines: records that opened while such a contract held the number, and records
    without a valid opening time if it ever did. ``ledger`` names this request's table of contracts and
    numbers; repeat a stopped run with the same name, and drop the table when the request is closed.
    Returns one row for each table: rows_before, rows_removed and rows_after. A repeated run removes nothing.
    """
    before = {name: spark.table(getattr(tables, name)).count() for name in TABLES}
    customers = customers.select("customer_id").distinct()
    owned = spark.table(tables.contracts).join(customers, "customer_id", "left_semi").select("co_id").distinct()
    append(owned.join(spark.table(tables.contract_lines).select("co_id", *HELD), "co_id", "left").distinct(), ledger)
    known = spark.table(ledger).distinct()
    contracts, held = known.select("co_id").distinct(), known.select(*HELD).where("msisdn IS NOT NULL")
    removed = {
        "usage_records": _remove_usage(spark, tables.usage_records, tables.usage_partition, held),
        "contract_lines": _remove(spark, tables.contract_lines, "co_id", contracts),
        "contract_services": _remove(spark, tables.contract_services, "co_id", contracts),
        "cust_contacts": _remove(spark, tables.cust_contacts, "customer_id", customers),
        "cust_accounts": _remove(spark, tables.cust_accounts, "customer_id", customers),
        "contracts": _remove(spark, tables.contracts, "customer_id", customers),
    }
    return spark.createDataFrame(
        [(name, before[name], removed[name], spark.table(getattr(tables, name)).count()) for name in TABLES],
        "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
