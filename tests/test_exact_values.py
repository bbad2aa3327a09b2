"""Legal input that is easily lost or changed: odd numbers, quotes, microseconds, late files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from telco_lake.functions.parsing import to_number, typed_date_text
from telco_lake.operators.fingerprint import row_fingerprint
from telco_lake.plans import history
from telco_lake.plans.usage import usage_sample_by_record_type
from telco_lake.schemas import CONTRACT_EXTRACT_FEED
from telco_lake.sinks.merge import merge_into
from telco_lake.sources.feeds import split_by_contract
from telco_lake.streaming import usage_streams


def test_numbers_and_dates_are_plain(spark):
    rows = [("60.5", "2024-01-05 10:00:00"), ("-1", "2024-01-05"), ("5d", "2024-01-05 junk"), ("NaN", ""), ("Infinity", None)]
    got = spark.createDataFrame(rows, "n string, d string").select(to_number("n"), typed_date_text("d")).collect()
    assert [tuple(r) for r in got] == [(60.5, "2024-01-05"), (-1.0, "2024-01-05"), (None, None), (None, None), (None, None)]


def test_fingerprint_tells_microseconds_apart(spark):
    times = [dt.datetime(2026, 3, 1, 0, 0, 0, us) for us in (123456, 123789)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    assert df.select(row_fingerprint(df)).distinct().count() == 2


def test_doubled_quotes_are_undone(spark):
    width = CONTRACT_EXTRACT_FEED.width
    line = ",".join(['"he said ""hi"""'] * width)
    got = split_by_contract(spark.createDataFrame([("f", line)], "file_path string, line string"), CONTRACT_EXTRACT_FEED)
    assert 'he said "hi"' in got.rows.first().asDict().values()


def test_sample_does_not_depend_on_task_sizes(spark, sf001):
    draw = lambda: sorted(r[0] for r in usage_sample_by_record_type(
        spark.read.parquet(f"{sf001}/usage_records.parquet"), 0.2).select(F.xxhash64("*")).collect())
    first = draw()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert first and draw() == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_merge_removes_an_emptied_null_day(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS exact_values")
    spark.createDataFrame([("a", None, None)], "k string, t timestamp, day date").write.mode("overwrite").partitionBy(
        "day").saveAsTable("exact_values.merged")
    merge_into(spark.createDataFrame([("a", dt.datetime(2026, 3, 1))], "k string, t timestamp"), "exact_values.merged", "k",
               "day", F.col("t").cast("date"))
    assert [r.t for r in spark.table("exact_values.merged").collect()] == [dt.datetime(2026, 3, 1)]


def test_old_files_and_far_future_openings_lose_nothing(spark, sf001, scratch_dir):
    usage = spark.read.parquet(f"{sf001}/usage_records.parquet").where("record_opening_time IS NOT NULL").limit(3)
    rows = usage.collect()
    spark.sql("CREATE DATABASE IF NOT EXISTS exact_values")
    for n, (row, opened) in enumerate(zip(rows, ("20990101000000", "20260301000000", "20260302000000"))):
        folder = f"{scratch_dir}/in/{n}"
        spark.createDataFrame([row], usage.schema).withColumn("record_opening_time", F.lit(opened)).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):  # each delivery looks ten days older than the one before
            age = dt.datetime.now().timestamp() - n * 864_000
            os.utime(f"{folder}/{name}", (age, age))
        stream = usage_streams.usage_stream(spark, f"{scratch_dir}/in/*", usage.schema)
        usage_streams.run_hourly_usage(stream, "exact_values.hourly", f"{scratch_dir}/checkpoint")
    assert spark.table("exact_values.hourly").agg(F.sum("records")).first()[0] == 3


def test_customer_history_extract_by_extract(spark):
    """A value that changes and returns gives three versions, also when extracts come one by one."""
    schema = ("customer_id long, custcode string, cstype string, customer_dealer string, "
              "csdeactivated string, tmcode long, csmoddate string, stg_record_load_date string")
    row = lambda i, status, day, changed="m": (i, "1.1", status, None, None, 7, changed, day)
    accounts = spark.createDataFrame([
        row(1, "a", "d1"), row(1, "a", "d1"), row(1, "s", "d2", "n"), row(1, "a", "d2"), row(1, "a", "d3"),
        row(1, "a", "d4"), row(2, None, "d1"), row(2, None, "d3"), row(3, "d", "d4")], schema)
    want = {(1, "a", "d1", "d2", False), (1, "s", "d2", "d3", False), (1, "a", "d3", None, True),
            (2, None, "d1", None, True), (3, "d", "d4", None, True)}
    found = lambda df: sorted(map(tuple, df.select(
        "customer_id", "cstype", "valid_from", "valid_to", "is_current").collect()), key=repr)
    assert found(history.customer_history(accounts)) == sorted(want, key=repr)
    stored = history.customer_history(accounts.limit(0))
    for day in ("d1", "d2", "d3", "d3", "d4"):
        stored = history.add_extract(stored, accounts.where(accounts.stg_record_load_date == day))
    assert found(stored) == sorted(want, key=repr)
