"""Every job with a reference ``*_SQL`` constant returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import telco_lake.jobs
from tests.compare import assert_same, duckdb_for


def _pairs():
    found = []
    for info in pkgutil.iter_modules(telco_lake.jobs.__path__):
        module = importlib.import_module(f"telco_lake.jobs.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.endswith("_TEMPLATE"):
                job = getattr(module, attr[:-4].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=attr[:-4].lower()))
    return found


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder, sf01, odd):
    data_dir = sf01 if folder == "sf0.01" else odd
    assert_same(job(spark, data_dir), duckdb_for(data_dir), sql)


TIME_SENSITIVE = {"hourly_load_counts", "late_arriving_usage", "refine_usage_by_timestamp",
                  "usage_per_cell_hour", "missing_load_hours", "usage_freshness"}


@pytest.mark.parametrize("job,sql", [p for p in _pairs() if p.id in TIME_SENSITIVE])
def test_jobs_ignore_the_callers_time_zone(spark, job, sql, sf01):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, sf01), duckdb_for(sf01), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
