"""Erasing customers and merging small files: small stored tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import SparkSession

from telco_lake.plans import erasure
from telco_lake.sinks.compaction import compact, partition_files
from telco_lake.sinks.tables import replace


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day)


# Customer 1 is to be forgotten: contract 10 held number "a" until the 10th, then contract 20 of customer 2.
ROWS = {
    "cust_accounts": ("customer_id long", [(1,), (1,), (2,)], [(2,)]),
    "cust_contacts": ("customer_id long", [(2,)], [(2,)]),
    "contracts": ("co_id long, customer_id long", [(10, 1), (20, 2), (30, 1)], [(20, 2)]),
    "contract_services": ("co_id long", [(10,), (10,), (20,), (99,)], [(20,), (99,)]),
    "contract_lines": ("co_id long, msisdn string, assigned_from timestamp, assigned_to timestamp",
                       [(10, "a", at(1), at(10)), (20, "a", at(10), None), (30, None, at(1), None)], [(20, "a", at(10), None)]),
    "usage_records": ("id long, msisdn string, record_opening_time string, load_day date",
                      [(1, "a", "20260305000000", at(5)), (2, "a", "20260310000000", at(10)), (3, "a", "never", at(10)),
                       (4, "b", "20260305000000", at(10)), (5, None, "20260305000000", at(11)), (6, "a", None, None)],
                      [(2, "a", "20260310000000", at(10)), (4, "b", "20260305000000", at(10)), (5, None, "20260305000000", at(11))]),
}


def stored(spark, prefix):
    names = {}
    for name, (schema, rows, _) in ROWS.items():
        names[name] = f"telco_test.{prefix}_{name}"
        replace(spark.createDataFrame([tuple(v.date() if "day date" in schema and i == 3 and v else v for i, v in enumerate(r))
                                       for r in rows], schema), names[name], ["load_day"] if name == "usage_records" else None)
    return erasure.CustomerTables(**names)


def assert_forgotten(spark, tables):
    for name, (_, _, left) in ROWS.items():
        got = [tuple(r)[:3] if name == "usage_records" else tuple(r) for r in spark.table(getattr(tables, name)).collect()]
        assert sorted(got, key=str) == sorted([r[:3] if name == "usage_records" else r for r in left], key=str), name


def test_customers_are_forgotten_everywhere(spark):
    tables, customers = stored(spark, "once"), spark.createDataFrame([(1,), (7,)], "customer_id long")
    counts = {r[0]: tuple(r)[1:] for r in erasure.forget_customers(spark, customers, tables, "telco_test.ledger_once").collect()}
    assert counts == {name: (len(rows), len(rows) - len(left), len(left)) for name, (_, rows, left) in ROWS.items()}
    assert_forgotten(spark, tables)
    again = erasure.forget_customers(spark, customers, tables, "telco_test.ledger_once")
    assert {r.rows_removed for r in again.collect()} == {0}


@pytest.mark.parametrize("last", ["contract_lines", "contracts"])
def test_stopped_erasure_can_be_repeated(spark, monkeypatch, last):
    tables, customers = stored(spark, f"stop_{last}"), spark.createDataFrame([(1,)], "customer_id long")
    remove = erasure._remove

    def stop_after(session, table, *args):
        removed = remove(session, table, *args)
        if table.endswith(last):
            raise KeyboardInterrupt
        return removed

    monkeypatch.setattr(erasure, "_remove", stop_after)
    with pytest.raises(KeyboardInterrupt):
        erasure.forget_customers(spark, customers, tables, f"telco_test.ledger_{last}")
    monkeypatch.undo()
    erasure.forget_customers(spark, customers, tables, f"telco_test.ledger_{last}")
    assert_forgotten(spark, tables)


def test_only_partitions_with_too_many_files_are_rewritten(spark):
    name = "telco_test.small_files"
    rows = [(i % 7, None if i % 5 == 0 else "x", ["d1", "d1", "d2", None][i % 4]) for i in range(80)]
    df = spark.createDataFrame(rows, "v int, t string, day string")
    replace(df.where("false"), name, ["day"])
    df.where("day = 'd2'").coalesce(1).write.insertInto(name)
    for part in df.where("day = 'd1' OR day IS NULL").randomSplit([1.0] * 3, seed=1):
        part.coalesce(1).write.insertInto(name)

    def files():
        return {r.file for r in spark.table(name).selectExpr("_metadata.file_path AS file").distinct().collect()}

    first = files()
    got = {r.day: tuple(r)[1:] for r in compact(spark, name, "day").collect()}
    assert got == {"d1": (40, 3, 1), "d2": (20, 1, 1), None: (20, 3, 1)}
    assert sorted(map(tuple, spark.table(name).collect()), key=str) == sorted(rows, key=str)
    second = files()
    assert len(first & second) == 1
    assert all(r.files_before == r.files_after for r in compact(spark, name, "day").collect()) and files() == second
    # A partition larger than the given size keeps a file for every started size.
    size = {r.day: r.bytes for r in partition_files(spark, name, "day").collect()}["d1"]
    for part in spark.table(name).where("day = 'd1'").randomSplit([1.0] * 4, seed=2):
        part.coalesce(1).write.insertInto(name)
    assert {r.day: r.files_after for r in compact(spark, name, "day", 3 * size).collect()}["d1"] == 2


class Stopped(Exception):
    """Stands for a run that ends between two steps."""


@pytest.mark.parametrize("stop_at", range(5))
def test_full_refresh_stopped_anywhere_leaves_old_or_new_rows(spark, monkeypatch, stop_at):
    name = f"telco_test.refreshed_{stop_at}"
    replace(spark.range(3), name)
    plain, changes = SparkSession.sql, []

    def sql(self, query, *args, **more):
        if query.startswith(("ALTER", "DROP")):
            if len(changes) == stop_at:
                raise Stopped
            changes.append(query)
        return plain(self, query, *args, **more)

    with monkeypatch.context() as patched:
        patched.setattr(SparkSession, "sql", sql)
        if stop_at < 4:
            with pytest.raises(Stopped):
                replace(spark.range(10, 15), name)
        else:
            replace(spark.range(10, 15), name)
    ids = [r.id for r in spark.table(name).orderBy("id").collect()]
    assert ids == ([0, 1, 2] if stop_at < 2 else [10, 11, 12, 13, 14])
    # What the stopped run left can be dropped without harm, and the next refresh works as usual.
    for left in spark.catalog.listTables("telco_test"):
        if left.name.startswith(f"refreshed_{stop_at}__staging"):
            spark.sql(f"DROP TABLE telco_test.{left.name}")
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == len(ids)
    replace(spark.table(name).where("id % 2 = 0"), name)
    assert [r.id for r in spark.table(name).collect() if r.id % 2] == []


def test_full_refresh_with_other_columns_or_partitions(spark):
    name = "telco_test.reshaped"
    for rows, parts in ((spark.range(3), None), (spark.range(4).selectExpr("id", "id % 2 AS day"), None),
                        (spark.range(6).selectExpr("id", "id % 2 AS day"), ["day"]), (spark.range(5), None)):
        replace(rows, name, parts)
        assert (spark.table(name).columns, spark.table(name).count()) == (rows.columns, rows.count())
