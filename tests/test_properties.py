"""Jobs without a fixed result, checked against brute-force computations and their laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from telco_lake.functions.parsing import opening_time, to_long
from telco_lake.jobs import usage as usage_jobs
from telco_lake.jobs import warehouse
from telco_lake.plans import usage as usage_plans


def _usage(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/usage_records.parquet")


def test_approx_distinct_within_bounds(spark, sf01):
    got = {r["usage_hour"]: r["approx_subscribers"]
           for r in usage_jobs.approx_distinct_subscribers_per_hour(spark, sf01).collect()}
    exact = {r["h"]: r["n"] for r in _usage(spark, sf01)
             .withColumn("t", opening_time()).where(F.col("t").isNotNull())
             .groupBy(F.date_trunc("hour", "t").alias("h"))
             .agg(F.count_distinct("msisdn").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for hour, n in exact.items():
        if n < 20:
            assert abs(got[hour] - n) <= 1
        else:
            assert abs(got[hour] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, sf01):
    rows = usage_jobs.approx_volume_quantiles_by_rat(spark, sf01).collect()
    vols = _usage(spark, sf01).select("rat_type", to_long("total_volume").alias("v")) \
        .where(F.col("v").isNotNull()).toPandas()
    for r in rows:
        group = vols[vols["rat_type"].isna()] if r["rat_type"] is None else \
            vols[vols["rat_type"] == r["rat_type"]]
        values = np.sort(group["v"].to_numpy())
        n = len(values)
        assert r["records"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_bounds_and_reproducible(spark, sf01):
    usage = _usage(spark, sf01)
    a = usage_plans.usage_sample_by_record_type(usage, 0.1, seed=3)
    b = usage_plans.usage_sample_by_record_type(usage, 0.1, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sizes = {r[0]: r[1] for r in usage.groupBy("record_type").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("record_type").count().collect()}
    for stratum, n in sizes.items():
        bound = 4 * math.sqrt(n * 0.1 * 0.9) + 1
        assert abs(kept.get(stratum, 0) - n * 0.1) <= bound
    assert a.exceptAll(usage).count() == 0


def test_preview_is_sub_multiset(spark, sf01):
    cols = list(usage_plans.DEFAULT_PREVIEW_COLUMNS)
    preview = usage_jobs.usage_preview(spark, sf01)
    assert preview.columns == cols
    assert preview.count() == 20
    assert preview.exceptAll(_usage(spark, sf01).select(*cols)).count() == 0


def test_quality_report_counts(spark, sf01):
    report = {(r["table_name"], r["check_name"]): r for r in
              warehouse.quality_report(spark, sf01).collect()}
    assert len(report) == 17
    usage = _usage(spark, sf01)
    assert report[("usage_records", "not_null_imsi")]["failures"] == \
        usage.where(F.col("imsi").isNull()).count()
    dim_rows = warehouse.dim_customer(spark, sf01).count()
    assert report[("dim_customer", "not_blank_registered_date")]["failures"] == dim_rows
    assert report[("dim_customer", "not_blank_registered_date")]["status"] == "fail"
    assert report[("usage_records", "freshness_rec_created")]["status"] == "error"
    contacts = spark.read.parquet(f"{sf01}/cust_contacts.parquet")
    repeated = contacts.groupBy("customer_id").count().where("count > 1").count()
    assert report[("cust_contacts", "unique_customer_id")]["failures"] == repeated
