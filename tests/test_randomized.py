"""Randomized checks of the merge and the hierarchy resolution against plain-Python models."""

from __future__ import annotations

import datetime as dt
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telco_lake.operators.hierarchy import resolve_roots
from telco_lake.sinks.merge import merge_into
from telco_lake.sinks.tables import replace

BASE = dt.datetime(2026, 3, 1)
KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"]))
ROW = st.tuples(KEYS, st.integers(0, 9), st.integers(0, 5 * 24))
_counter = itertools.count()


def _rows(raw):
    return [(k, str(v), BASE + dt.timedelta(hours=h)) for k, v, h in raw]


def _model(target, source, keep_newer):
    """Plain-Python upsert: the source is first reduced to the latest row per non-NULL key."""
    latest = {}
    nulls = []
    for row in source:
        if row[0] is None:
            nulls.append(row)
        elif row[0] not in latest or (row[2], row[1]) > (latest[row[0]][2], latest[row[0]][1]):
            latest[row[0]] = row
    out = []
    for row in target:
        src = latest.get(row[0]) if row[0] is not None else None
        if src is not None and (not keep_newer or src[2] > row[2]):
            out.append(src)
        else:
            out.append(row)
    matched = {row[0] for row in target if row[0] is not None}
    out += [row for k, row in latest.items() if k not in matched] + nulls
    return sorted(out, key=str)


@settings(max_examples=6, deadline=None)
@given(st.lists(ROW, max_size=12), st.lists(ROW, min_size=1, max_size=8), st.booleans())
def test_merge_matches_model(spark, target, source, keep_newer):
    table = f"telco_test.random_merge_{next(_counter)}"
    tgt, src = _rows(target), _rows(source)
    schema = "k string, v string, ts timestamp"
    replace(spark.createDataFrame(tgt, schema).withColumn("day", F.col("ts").cast("date")),
            table, partition_by=["day"])
    merge_into(spark.createDataFrame(src, schema), table, "k", "day",
               F.col("ts").cast("date"), reduce_by=[F.col("ts"), F.col("v")],
               keep_newer=(lambda col: [col("ts")]) if keep_newer else None)
    got = sorted(((r["k"], r["v"], r["ts"]) for r in spark.table(table).collect()), key=str)
    assert got == _model(tgt, src, keep_newer)
    days = {r["day"] for r in spark.table(table).select("day").distinct().collect()}
    assert days == {ts.date() for _, _, ts in got}


def _roots(edges):
    nodes = dict(edges)
    out = {}
    for node in nodes:
        seen, cur, depth = set(), node, 0
        while True:
            parent = nodes.get(cur)
            if parent is None or parent not in nodes:
                out[node] = (cur, depth)
                break
            if cur in seen:
                out[node] = (None, None)
                break
            seen.add(cur)
            cur, depth = parent, depth + 1
    return out


@settings(max_examples=5, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.one_of(st.none(), st.integers(1, 45)),
                       min_size=1, max_size=40))
def test_hierarchy_matches_walk(spark, parents):
    df = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    got = {r["id"]: (r["root"], r["depth"]) for r in resolve_roots(df).collect()}
    assert got == _roots(parents)


INTERVAL = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 3000),
                     st.integers(0, 120))


def _sessions(intervals, gap):
    out = []
    for key in sorted({k for k, _, _ in intervals}):
        spans = sorted((s, s + d) for k, s, d in intervals if k == key)
        start, last, n = spans[0][0], spans[0][1], 1
        for s, e in spans[1:]:
            if s > last + gap:
                out.append((key, start, last, n))
                start, last, n = s, e, 0
            last = max(last, e)
            n += 1
        out.append((key, start, last, n))
    return sorted(out)


@settings(max_examples=6, deadline=None)
@given(st.lists(INTERVAL, min_size=1, max_size=60), st.sampled_from([60, 300, 1800]),
       st.sampled_from([60, 600, 3600, 86400]))
def test_merge_intervals_matches_sweep(spark, intervals, gap, bucket):
    from telco_lake.operators.sessions import merge_intervals
    rows = [(k, BASE + dt.timedelta(minutes=s), BASE + dt.timedelta(minutes=s + d))
            for k, s, d in intervals]
    df = spark.createDataFrame(rows, "k string, start timestamp, last timestamp") \
        .withColumn("n", F.lit(1).cast("bigint"))
    got = sorted((r["k"], r["session_start"], r["session_last"], r["n"]) for r in
                 merge_intervals(df, "k", "start", "last", gap, ["n"], bucket).collect())
    want = [(k, BASE + dt.timedelta(minutes=s), BASE + dt.timedelta(minutes=e), n)
            for k, s, e, n in _sessions(intervals, gap / 60)]
    assert got == want
