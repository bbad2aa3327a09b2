"""Streaming jobs over several deliveries with restarts equal their batch counterparts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from telco_lake.functions.parsing import opening_time, to_long
from telco_lake.jobs import streams as jobs
from telco_lake.plans import models
from telco_lake.plans import usage as usage_plans
from telco_lake.plans.pipelines import read_fct_data
from telco_lake.sinks.merge import reduce_to_latest
from telco_lake.streaming import usage_streams as streams

DELIVERIES = 4


def _deliveries(spark, data_dir, root):
    """Split usage rows into files by load time; return (schema, list of file paths)."""
    usage = spark.read.parquet(f"{data_dir}/usage_records.parquet")
    loaded = usage.withColumn("_u", F.unix_micros("rec_created"))
    cuts = loaded.approxQuantile("_u", [i / DELIVERIES for i in range(1, DELIVERIES)], 0.0)
    part = F.lit(0)
    for cut in cuts:
        part = part + (F.col("_u") > F.lit(int(cut))).cast("int")
    paths = []
    for i in range(DELIVERIES):
        path = os.path.join(root, f"part-{i}")
        loaded.where(part == i).drop("_u").write.parquet(path)
        paths.append(path)
    return usage.schema, paths


def _deliver(paths, watched, upto):
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(watched, f"d{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def _run_in_rounds(spark, data_dir, start):
    root = tempfile.mkdtemp(prefix="telco-lake-stream-")
    schema, paths = _deliveries(spark, data_dir, root)
    watched = os.path.join(root, "watched")
    os.makedirs(watched)
    for upto in range(1, DELIVERIES + 1):
        _deliver(paths, watched, upto)
        start(streams.usage_stream(spark, watched, schema, max_files_per_trigger=2))
    return spark.read.parquet(f"{data_dir}/usage_records.parquet")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sessions_stream_equals_batch(spark, sf001):
    table = "telco_test.sessions_stream"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    usage = _run_in_rounds(spark, sf001,
                           lambda s: streams.run_subscriber_sessions(s, table, ckpt))
    got = spark.table(table).select("msisdn", "session_start", "session_end", "records",
                                    "total_bytes")
    _same(got, usage_plans.usage_sessions_by_line(usage))


def test_replayed_session_batch_changes_nothing(spark, sf001):
    table, root = "telco_test.sessions_replayed", tempfile.mkdtemp(prefix="replay-")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    usage = spark.read.parquet(f"{sf001}/usage_records.parquet")
    streams.run_subscriber_sessions(
        streams.usage_stream(spark, f"{sf001}/usage_records.parquet", usage.schema), table, root)
    for _ in range(2):
        streams.apply_session_batch(usage, 0, table, f"{root}/openings")
        _same(spark.table(table).drop("session_day"), usage_plans.usage_sessions_by_line(usage))


def test_hourly_stream_equals_batch(spark, sf001):
    table = "telco_test.hourly_stream"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    usage = _run_in_rounds(spark, sf001, lambda s: streams.run_hourly_usage(s, table, ckpt))
    want = (usage.withColumn("t", opening_time()).where(F.col("t").isNotNull())
            .groupBy(F.date_trunc("hour", "t").alias("usage_hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(to_long("total_volume")), F.lit(0)).alias("total_bytes")))
    _same(spark.table(table).select("usage_hour", "records", "total_bytes"), want)


def test_fact_upsert_stream_equals_latest_per_key(spark, sf001):
    table = "telco_test.fct_stream"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    usage = _run_in_rounds(spark, sf001, lambda s: streams.run_fct_data_upsert(s, table, ckpt))
    rows = models.fct_data_rows(usage)
    want = reduce_to_latest(rows, "natural_key",
                            [F.col("rec_created"), to_long("id_dim_local")])
    _same(read_fct_data(spark, table), want)


def test_dedup_stream_equals_distinct(spark, sf001):
    sink = tempfile.mkdtemp(prefix="dedup-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    usage = _run_in_rounds(spark, sf001, lambda s: streams.run_dedup(s, sink, ckpt))
    _same(spark.read.parquet(sink).select(*usage.columns), usage.distinct())


def test_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    usage = spark.read.parquet(f"{sf001}/usage_records.parquet")
    usage.repartition(3).write.parquet(str(tmp_path / "usage_records.parquet"))
    _same(jobs.stream_usage_dedup(spark, str(tmp_path)), usage.distinct())


def test_dedup_of_an_empty_table_is_empty(spark, sf001, tmp_path):
    usage = spark.read.parquet(f"{sf001}/usage_records.parquet")
    usage.limit(0).write.parquet(str(tmp_path / "usage_records.parquet"))
    got = jobs.stream_usage_dedup(spark, str(tmp_path))
    assert got.count() == 0 and got.columns == usage.columns
