"""Operator edge cases on small rows built by the tests (odd rows included)."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from telco_lake.functions.dates import date_spine
from telco_lake.operators.hierarchy import resolve_roots
from telco_lake.operators.sessions import merge_intervals
from telco_lake.plans import models
from telco_lake.schemas import FeedContract
from telco_lake.sinks.merge import DuplicateKeyError, merge_into
from telco_lake.sinks.tables import overwrite_partitions, replace
from telco_lake.sources.feeds import read_extract, read_usage_files

D = dt.date(2026, 4, 1)


def _services(spark, rows):
    return spark.createDataFrame(rows, "co_id bigint, cs_deactiv_date string")


def test_dim_customer_edge_cases(spark):
    customers = spark.createDataFrame(
        [(1, "c1", "2020-01-01"), (2, "c2", None), (3, "c3", None), (4, "c4", None),
         (5, "c5", None), (6, "c6", None)],
        "customer_id bigint, custcode string, csactivated string")
    contacts = spark.createDataFrame(
        [(1, "1", "a", "b"), (2, "2", "x", "y"), (3, "01", "x", "y"), (4, "1", "d", "e"),
         (5, "1", "f", "g"), (6, "1", "h", "i")],
        "customer_id bigint, ccseq string, ccfname string, cclname string")
    contracts = spark.createDataFrame([(10, 4), (11, 5), (12, 6), (13, 1)],
                                      "co_id bigint, customer_id bigint")
    services = _services(spark, [(11, None), (11, "2024-01-01"), (12, None), (12, None),
                                 (13, "9/1/2023"), (13, "10/1/2024")])
    dim = models.dim_customer(customers, contracts, contacts, services, D)
    rows = sorted((r["natural_key"], r["status"], r["date_to"]) for r in dim.collect())
    # 2 and 3 have no primary contact; 4's contract has no service; 5 mixes open and closed;
    # 6 has two open services (two rows); 1 ranks "9/1/2023" above "10/1/2024" as text.
    assert rows == [(1, "Inactive", "9/1/2023"), (4, "Inactive", None),
                    (5, "Inactive", "2024-01-01"), (6, "Active", None), (6, "Active", None)]
    any_open = models.dim_customer(customers, contracts, contacts, services, D, open_first=True)
    assert {(r["natural_key"], r["status"]) for r in any_open.collect()} >= {(5, "Active")}


def test_fct_contract_repeats_per_service(spark):
    contracts = spark.createDataFrame([(1, 7, None, None), (2, 8, "S", "a")],
                                      "co_id bigint, customer_id bigint, type string, "
                                      "co_status string")
    services = _services(spark, [(2, None), (2, None), (2, "x")])
    rows = models.fct_contract(contracts, services).collect()
    assert sorted((r["natural_key"], r["type"], r["status"]) for r in rows) == [
        (1, "Indeterminate", "Inactive"), (2, "Determinate", "Active"),
        (2, "Determinate", "Active"), (2, "Determinate", "Active")]


def test_dim_date_bounds(spark):
    cal = models.dim_date(spark).collect()
    assert len(cal) == 1096
    leap = [r for r in cal if r["key"] == "20240229"]
    assert leap and leap[0]["month_desc"] == "February"
    march3 = [r for r in cal if r["key"] == "20240303"][0]
    assert (march3["week_start_date"], march3["week_end_date"]) == ("2024-02-26", "2024-03-03")
    assert date_spine(spark, D, D).count() == 0


def _fact_table(spark, name, rows):
    df = spark.createDataFrame(rows, "k string, v string, ts timestamp").withColumn(
        "day", F.col("ts").cast("date"))
    replace(df, name, partition_by=["day"])


def test_merge_updates_inserts_moves_and_drops_days(spark):
    t = "telco_test.merge_a"
    _fact_table(spark, t, [("a", "1", dt.datetime(2026, 3, 1, 10)),
                           ("a", "1", dt.datetime(2026, 3, 1, 11)),
                           ("b", "2", dt.datetime(2026, 3, 2, 10)),
                           ("c", "3", dt.datetime(2026, 3, 3, 10))])
    src = spark.createDataFrame([("a", "9", dt.datetime(2026, 3, 4, 1)),
                                 ("d", "4", dt.datetime(2026, 3, 4, 2)),
                                 (None, "n", dt.datetime(2026, 3, 4, 3))],
                                "k string, v string, ts timestamp")
    merge_into(src, t, "k", "day", F.col("ts").cast("date"))
    got = sorted((r["k"] or "", r["v"]) for r in spark.table(t).collect())
    assert got == [("", "n"), ("a", "9"), ("a", "9"), ("b", "2"), ("c", "3"), ("d", "4")]
    days = {r["day"] for r in spark.table(t).select("day").distinct().collect()}
    assert dt.date(2026, 3, 1) not in days  # its only rows moved to 2026-03-04


def test_merge_rejects_duplicate_source_keys_before_writing(spark):
    t = "telco_test.merge_b"
    _fact_table(spark, t, [("a", "1", dt.datetime(2026, 3, 1, 10))])
    src = spark.createDataFrame([("a", "2", dt.datetime(2026, 3, 2)),
                                 ("a", "3", dt.datetime(2026, 3, 3))],
                                "k string, v string, ts timestamp")
    with pytest.raises(DuplicateKeyError):
        merge_into(src, t, "k", "day", F.col("ts").cast("date"))
    assert [r["v"] for r in spark.table(t).collect()] == ["1"]
    merge_into(src, t, "k", "day", F.col("ts").cast("date"), reduce_by=[F.col("ts")])
    assert [r["v"] for r in spark.table(t).collect()] == ["3"]
    nulls = spark.createDataFrame([(None, "n1", dt.datetime(2026, 3, 3)),
                                   (None, "n2", dt.datetime(2026, 3, 3))],
                                  "k string, v string, ts timestamp")
    merge_into(nulls, t, "k", "day", F.col("ts").cast("date"), reduce_by=[F.col("ts")])
    assert sorted(r["v"] for r in spark.table(t).collect()) == ["3", "n1", "n2"]


def test_merge_keep_newer_ignores_older_rows(spark):
    t = "telco_test.merge_c"
    _fact_table(spark, t, [("a", "new", dt.datetime(2026, 3, 5))])
    src = spark.createDataFrame([("a", "old", dt.datetime(2026, 3, 1))],
                                "k string, v string, ts timestamp")
    for _ in range(2):
        merge_into(src, t, "k", "day", F.col("ts").cast("date"), reduce_by=[F.col("ts")],
                   keep_newer=lambda col: [col("ts")])
    assert [r["v"] for r in spark.table(t).collect()] == ["new"]


def test_partition_overwrite_leaves_other_days(spark):
    t = "telco_test.days"
    df = spark.createDataFrame([(1, "d1"), (2, "d2"), (3, "d3")], "x int, day string")
    replace(df, t, partition_by=["day"])
    overwrite_partitions(spark.createDataFrame([(9, "d2")], "x int, day string"), t)
    assert sorted((r["x"], r["day"]) for r in spark.table(t).collect()) == [
        (1, "d1"), (3, "d3"), (9, "d2")]


def test_usage_width_gate_plain_gzip_short_long(spark, scratch_dir):
    good47 = ";".join(["x"] * 47)
    good48 = ";".join(["y"] * 47 + ["2026-03-01 10:00:00"])
    files = {"a.cdr": [good47, good48], "b.cdr.gz": [good48], "c.cdr": [good47, "x;y"],
             "d.cdr": [good48 + ";extra"]}
    for name, lines in files.items():
        data = ("\n".join(lines) + "\n").encode()
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(gzip.compress(data) if name.endswith(".gz") else data)
    gate = read_usage_files(spark, scratch_dir)
    rows = gate.rows.collect()
    assert len(rows) == 3
    assert sum(r["event_date"] is None for r in rows) == 1
    rejects = {os.path.basename(r["file_path"]): (r["bad_lines"], r["min_fields"],
                                                  r["max_fields"]) for r in gate.rejects.collect()}
    assert rejects == {"c.cdr": (1, 2, 47), "d.cdr": (1, 49, 49)}


def test_extract_header_by_position_quotes_and_typed_fields(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "e1.csv"), "w") as fh:
        fh.write('c,b,a\n007,"x,y",""\n012.50,,05-JAN-24\n')
    with open(os.path.join(scratch_dir, "e2.csv"), "w") as fh:
        fh.write("a,b,c\n1,2\n")
    contract = FeedContract("t", ("a", "b", "c"), typed={"a": "decimal", "c": "date"})
    gate = read_extract(spark, scratch_dir, contract)
    assert sorted((r["a"], r["b"], r["c"]) for r in gate.rows.collect()) == [
        ("13", None, None), ("7", "x,y", None)]
    assert [os.path.basename(r["file_path"]) for r in gate.rejects.collect()] == ["e2.csv"]


# Lines made up for the test: fields, or None where the line is bad.
LINES = [("1,a", ["1", "a"]), ('"1,5","say ""hi"""', ["1,5", 'say "hi"']), (",", [None, None]), ('"",b', [None, "b"]),
         ('a"b,c', ['a"b', "c"]), (" ,x ", [" ", "x "]), ("", None), ("   ", None), ("1", None), ("1,2,3", None), ('"open,1', None),
         ('"a"b,c', None), ('1,"', None), ("x" * 30_000 + ',"' + '""' * 3_000 + '"', ["x" * 30_000, '"' * 3_000])]


def test_good_lines_load_and_bad_ones_are_set_aside(spark, scratch_dir):
    from telco_lake.plans.pipelines import load_snapshot_rows
    feed = FeedContract("pairs", ("k", "v"))
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(["only one header field", *[line for line, _ in LINES]]) + "\n")
    open(os.path.join(scratch_dir, "empty.csv"), "w").close()
    rows = load_snapshot_rows(spark, feed, scratch_dir, "telco_test.pairs", "telco_test.bad_pairs")
    want = [fields for _, fields in LINES if fields] * 2
    assert sorted(([r.k, r.v] for r in rows.collect()), key=str) == sorted(want, key=str)
    bad = [r.line for r in spark.table("telco_test.bad_pairs").collect()]
    assert sorted(bad) == sorted([line for line, fields in LINES if not fields] * 2)
    # Gated by file, a single blank line rejects the whole file.
    with open(os.path.join(scratch_dir, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("k,v\n1,2\n\n3,4\n")
    with open(os.path.join(scratch_dir, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("k,v\n5,6\n")
    gate = read_extract(spark, scratch_dir, feed)
    assert [(r.k, r.v) for r in gate.rows.collect()] == [("5", "6")] and gate.rejects.count() == 1


def test_hierarchy_chains_cycles_and_unknown_parents(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6)]
    rows += [(100 + i, 100 + i - 1 if i else None) for i in range(40)]
    nodes = spark.createDataFrame(rows, "id bigint, parent bigint")
    got = {r["id"]: (r["root"], r["depth"]) for r in resolve_roots(nodes).collect()}
    assert got[4] == (1, 3) and got[1] == (1, 0) and got[5] == (5, 0)
    assert got[6] == got[7] == got[8] == (None, None)
    assert got[139] == (100, 39)


def test_sessions_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    events = []
    for line in ("hot", "a", "b"):
        n = 400 if line == "hot" else 30
        for _ in range(n):
            events.append((line, base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 3))))
    df = spark.createDataFrame(events, "m string, t timestamp").select(
        "m", F.col("t").alias("start"), F.col("t").alias("last"),
        F.lit(1).cast("bigint").alias("n"))
    got = sorted((r["m"], r["session_start"], r["session_last"], r["n"])
                 for r in merge_intervals(df, "m", "start", "last", 1800, ["n"],
                                          bucket_seconds=600).collect())
    want = []
    for line in ("hot", "a", "b"):
        ts = sorted(t for m, t in events if m == line)
        start = prev = ts[0]
        count = 1
        for t in ts[1:]:
            if t - prev > dt.timedelta(minutes=30):
                want.append((line, start, prev, count))
                start, count = t, 0
            prev = t
            count += 1
        want.append((line, start, prev, count))
    assert got == sorted(want)


def test_since_last_load_keeps_boundary_row(spark):
    from telco_lake.operators.projection import since_last_load
    mark = dt.datetime(2026, 3, 10, 12, 0, 0)
    rows = spark.createDataFrame([(dt.datetime(2026, 3, 9, 12, 0, 0),),
                                  (dt.datetime(2026, 3, 9, 11, 59, 59, 999999),)],
                                 "rec_created timestamp")
    kept = since_last_load(rows, mark).collect()
    assert [r[0] for r in kept] == [dt.datetime(2026, 3, 9, 12, 0, 0)]
    assert since_last_load(rows, None).count() == 2


def test_freshness_pass_warn_error(spark):
    from telco_lake.operators.quality import freshness
    now = dt.datetime(2026, 5, 1, 12, 0, 0)
    for minutes, status in ((30, "pass"), (90, "warn"), (150, "error")):
        df = spark.createDataFrame([(now - dt.timedelta(minutes=minutes),)],
                                   "rec_created timestamp")
        row = freshness(df, "rec_created", now).first()
        assert (row["status"], row["age_seconds"]) == (status, minutes * 60)
    empty = spark.createDataFrame([], "rec_created timestamp")
    assert freshness(empty, "rec_created", now).first()["status"] == "error"


def test_union_batches_empty_and_positional(spark):
    from pyspark.sql import types as T
    from telco_lake.operators.projection import union_batches
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])
    assert union_batches(spark, [], schema).count() == 0
    frames = [spark.createDataFrame([("x", 1)], "p string, q long"),
              spark.createDataFrame([("y", 2)], "r string, s long")]
    assert sorted(tuple(r) for r in union_batches(spark, frames, schema).collect()) == [
        ("x", 1), ("y", 2)]


def test_manifest_suffix_and_hidden_files(spark, scratch_dir):
    from telco_lake.sources.feeds import manifest
    folder = os.path.join(scratch_dir, "landing", "usage")
    os.makedirs(folder)
    for name in ("a.cdr", "b.cdr.gz", "_partial.cdr", ".hidden.cdr"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("x\n")
    every = {r["file_path"] for r in manifest(spark, scratch_dir).collect()}
    assert every == {"landing/usage/a.cdr", "landing/usage/b.cdr.gz"}
    only_cdr = {r["file_path"] for r in manifest(spark, scratch_dir, suffix=".cdr").collect()}
    assert only_cdr == {"landing/usage/a.cdr"}


def test_materialize_kinds(spark):
    from telco_lake.sinks.tables import materialize
    replace(spark.range(1), "telco_test.source")
    query = "SELECT id AS x FROM telco_test.source"
    ephemeral = materialize(spark, query, "telco_test.eph", "ephemeral")
    view = materialize(spark, query, "telco_test.as_view", "view")
    stored = materialize(spark, query, "telco_test.as_table")
    assert [df.count() for df in (ephemeral, view, stored)] == [1, 1, 1]
    spark.range(2).write.insertInto("telco_test.source")
    assert spark.table("telco_test.as_view").count() == 3 and spark.table("telco_test.as_table").count() == 1
    assert not spark.catalog.tableExists("telco_test.eph")
    with pytest.raises(ValueError):
        materialize(spark, query, "telco_test.bad", "index")


def test_ingest_each_file_once_across_restarts(spark, scratch_dir):
    from telco_lake.streaming.ingest import ingest_new_files, read_bronze
    watched = os.path.join(scratch_dir, "watched")
    os.makedirs(watched)
    line = ";".join(["v"] * 47)
    table, rejects = "telco_test.arrivals", "telco_test.arrival_rejects"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"DROP TABLE IF EXISTS {rejects}")
    ckpt = os.path.join(scratch_dir, "ckpt")
    counts = []
    for step in range(3):
        if step < 2:
            with open(os.path.join(watched, f"f{step}.cdr"), "w") as fh:
                fh.write(line + "\n")
        if step == 2:  # the first file delivered again under its name
            with open(os.path.join(watched, "f0.cdr"), "w") as fh:
                fh.write(line + "\n")
        ingest_new_files(spark, watched, table, rejects, ckpt)
        counts.append(read_bronze(spark, table).count())
    assert counts == [1, 2, 2]


def test_snapshot_load_missing_and_empty_folders(spark, scratch_dir):
    from telco_lake.plans.pipelines import load_snapshot
    contract = FeedContract("t", ("a", "b"))
    folder = os.path.join(scratch_dir, "extracts")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.csv"), "w") as fh:
        fh.write("a,b\n1,2\n3,4\n")
    table = "telco_test.snapshot"
    first = load_snapshot(spark, contract, folder, table)
    assert first.table.count() == 2 and first.rows_written == 2
    assert load_snapshot(spark, contract, folder, table).table.count() == 2
    with pytest.raises(Exception):
        load_snapshot(spark, contract, os.path.join(scratch_dir, "missing"), table)
    assert spark.table(table).count() == 2
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    assert load_snapshot(spark, contract, empty, table).table.count() == 0


def test_usage_load_append_doubles_and_replace_keeps(spark, scratch_dir):
    from telco_lake.plans.pipelines import load_usage
    folder = os.path.join(scratch_dir, "usage")
    os.makedirs(folder)
    for i in range(3):
        with open(os.path.join(folder, f"f{i}.cdr"), "w") as fh:
            fh.write(";".join([str(i)] * 48) + "\n")
    for mode, expected in (("append", [3, 6]), ("replace", [3, 3])):
        table = f"telco_test.usage_{mode}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        counts = [load_usage(spark, folder, table, mode).table.count() for _ in range(2)]
        assert counts == expected


def test_merging_the_same_source_twice_changes_nothing(spark):
    t = "telco_test.merge_idem"
    _fact_table(spark, t, [("a", "1", dt.datetime(2026, 3, 1, 10)),
                           ("b", "2", dt.datetime(2026, 3, 2, 10))])
    src = spark.createDataFrame([("a", "5", dt.datetime(2026, 3, 3)),
                                 ("c", "6", dt.datetime(2026, 3, 4))],
                                "k string, v string, ts timestamp")
    merge_into(src, t, "k", "day", F.col("ts").cast("date"))
    once = sorted(tuple(r) for r in spark.table(t).collect())
    merge_into(src, t, "k", "day", F.col("ts").cast("date"))
    assert sorted(tuple(r) for r in spark.table(t).collect()) == once


def test_accepted_plus_rejected_lines_equal_all_lines(spark, scratch_dir):
    good = ";".join(["g"] * 48)
    files = {"ok1.cdr": [good] * 3, "ok2.cdr.gz": [good] * 2, "bad.cdr": [good, "a;b;c"],
             "worse.cdr": ["x"]}
    for name, lines in files.items():
        data = ("\n".join(lines) + "\n").encode()
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(gzip.compress(data) if name.endswith(".gz") else data)
    gate = read_usage_files(spark, scratch_dir)
    accepted = gate.rows.count()
    rejected = gate.rejects.agg(F.sum("lines")).first()[0]
    assert accepted == 5 and accepted + rejected == sum(len(v) for v in files.values())


def test_closing_time_never_fails_on_odd_durations(spark):
    from telco_lake.functions.parsing import to_number
    from telco_lake.plans.usage import closing_time
    opened = dt.datetime(2026, 3, 1, 10, 0, 0)
    rows = spark.createDataFrame([(opened, d) for d in ("60.5", "NaN", "Infinity", "x", None)],
                                 "t timestamp, d string")
    got = [r[0] for r in rows.select(closing_time(F.col("t"), to_number("d"))).collect()]
    assert got == [opened + dt.timedelta(seconds=60.5), None, None, None, None]


def test_incremental_fact_run_repeated_changes_nothing(spark, sf001):
    from telco_lake.plans.pipelines import read_fct_data, refresh_fct_data
    usage = spark.read.parquet(f"{sf001}/usage_records.parquet")
    table = "telco_test.fct_repeat"
    refresh_fct_data(spark, usage.where(F.col("rec_created") < F.lit(dt.datetime(2026, 3, 20))),
                     table, full_refresh=True)
    refresh_fct_data(spark, usage, table)
    once = read_fct_data(spark, table)
    once_rows = sorted(map(str, once.collect()))
    refresh_fct_data(spark, usage, table)
    assert sorted(map(str, read_fct_data(spark, table).collect())) == once_rows
