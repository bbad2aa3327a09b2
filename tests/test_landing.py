"""Scheduled loads of landing files that stop anywhere: nothing is lost, nothing is loaded twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from telco_lake.plans import pipelines
from telco_lake.schemas import USAGE_TEXT_FIELDS

NOW = dt.datetime(2026, 3, 16, tzinfo=dt.UTC)


def land(folder, name, charging_ids, day=1, width=47):
    """A usage file with one record for each charging id, made up for the test."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    at = USAGE_TEXT_FIELDS.index("charging_id")
    with open(path, "w", encoding="utf-8") as fh:
        for charging_id in charging_ids:
            fh.write(";".join(charging_id if i == at else "v" for i in range(width)) + "\n")
    moment = dt.datetime(2026, 3, day, tzinfo=dt.UTC).timestamp()
    os.utime(path, (moment, moment))


def stored(spark, table):
    return sorted(r.charging_id for r in spark.table(table).select("charging_id").collect())


def places(df):
    return {r.file_path: (r.outcome, r.rows_loaded, r.in_landing, r.in_archive) for r in df.collect()}


def test_nightly_runs_take_each_file_once(spark, scratch_dir):
    bronze = {
        "cust_accounts": spark.createDataFrame([(1, "c1", None)], "customer_id long, custcode string, csactivated string"),
        "cust_contacts": spark.createDataFrame([(1, "1", "a", "b")], "customer_id long, ccseq string, ccfname string, cclname string"),
        "contracts": spark.createDataFrame([(10, 1, "S", "a")], "co_id long, customer_id long, type string, co_status string"),
        "contract_services": spark.createDataFrame([(10, None), (10, None)], "co_id long, cs_deactiv_date string")}
    columns = {name: df.columns for name, df in bronze.items()}
    land(scratch_dir, "a.cdr", ["1", "2"], day=10)
    land(scratch_dir, "b.cdr", ["2", "3"], day=20)
    land(scratch_dir, "bad.cdr", ["9"], day=20, width=49)
    tables = pipelines.NightlyTables(*[f"telco_test.night_{i}" for i in range(6)])

    def counts(day):
        started = dt.datetime(2026, 3, day, 0, 5, tzinfo=dt.UTC)
        rows = pipelines.nightly_refresh(spark, scratch_dir, bronze, tables, started).collect()
        assert {r.run_date for r in rows} == {dt.date(2026, 3, day)}
        return [r.rows for r in rows]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pipelines, "STAGED_COLUMNS", columns)
        assert counts(16) == [2, 2, 2, 2, 1]
        assert counts(21) == [4, 3, 2, 2, 1]   # charging id 2 is updated, not added
        assert counts(22) == [4, 3, 2, 2, 1]
