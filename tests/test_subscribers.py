"""Overlapping intervals, holders over time and the reports built on them: small rows with known answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from telco_lake.operators.overlaps import overlapping_groups
from telco_lake.operators.periods import disjoint_periods, holder_at
from telco_lake.plans import subscribers

SECOND = 1_000_000
USAGE = ("charging_id string, imsi string, msisdn string, mccmnc string, record_opening_time string, duration string, "
         "node_id string, local_sequence_number string, total_volume string, rec_created timestamp")


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


@pytest.mark.parametrize("slice_seconds", [3, 17, 10_000])
def test_overlaps_equal_all_pairs(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    rows = [(key, rng.choice("ABC"), start * SECOND, (start + rng.choice([1, 2, 5, 60])) * SECOND)
            for key in ("hot", "hot", "hot", "x", "y") for start in rng.sample(range(200), 25)]
    rows += [rows[0], (None, "A", 0, SECOND), ("x", None, 0, SECOND), ("z", "A", 0, SECOND), ("z", "B", SECOND, 2 * SECOND)]
    want = [r for r in rows if None not in r and any(
        q[0] == r[0] and q[1] not in (None, r[1]) and q[2] < r[3] and r[2] < q[3] for q in rows)]
    df = spark.createDataFrame(rows, "k string, g string, s long, e long")
    got = overlapping_groups(df, "k", "g", "s", "e", slice_seconds)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert overlapping_groups(df.where("false"), "k", "g", "s", "e").count() == 0


@pytest.mark.parametrize("slice_seconds", [2 * 86_400, 3_600])
def test_holder_is_the_latest_of_all_that_hold(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    periods = []
    for co_id in range(60):
        start = at(rng.randint(1, 25), rng.choice([0, 12]))
        stop = None if co_id % 7 == 0 else start + dt.timedelta(hours=rng.choice([-12, 0, 12, 60, 300]))
        periods.append((rng.choice(["hot", "hot", "a", "b"]), start, stop, co_id))
    periods += [periods[0], (None, at(1), None, 1), ("a", at(1), None, None), ("b", None, None, 5)]
    rows = [(i, rng.choice(["hot", "hot", "hot", "a", "b", "c", None]), at(rng.randint(1, 28), rng.choice([0, 6, 12])))
            for i in range(300)] + [(300, "hot", None), (0, "hot", at(9))]

    def holder(number, time):
        held = [(start, co_id) for key, start, stop, co_id in periods if None not in (key, start, co_id, time)
                and key == number and start <= time and (stop is None or time < stop)]
        return max(held)[1] if held else None

    known = disjoint_periods(spark.createDataFrame(periods, "msisdn string, f timestamp, t timestamp, co_id long"),
                             "msisdn", "f", "t", "co_id")
    got = holder_at(spark.createDataFrame(rows, "id long, key string, at timestamp"), "key", "at", known,
                    slice_seconds=slice_seconds).select("id", "key", "at", "holder.holder").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(*r, holder(r[1], r[2])) for r in rows], key=str)


def test_cloned_sims(spark):
    rows = [("A", "22201", "20260301100000", "3600", "n1", "1"),   # a long record ...
            ("A", "27801", "20260301101500", "60.5", "n1", "2"),   # ... with another inside it
            ("A", "27801", "20260301101500", "60.5", "n1", "2"),   # the same again
            ("A", "27801", "20260301110000", "60", "n1", "3"),     # begins when the long one ends
            ("B", "22201", "20260301100000", "x", "n2", "1"), ("B", "27801", "20260301100000", "60", "n2", "2"),
            ("C", "22201", "20260301100000", "60", "n3", "1"), ("C", "22201", "20260301100000", "60", "n3", "2"),
            (None, "22201", "20260301100000", "60", "n4", "1"), ("D", None, "20260301100000", "60", "n4", "2"),
            ("D", "27801", "20260301100000", "60", "n4", "3"), ("D", "22201", "20260231100000", "60", "n4", "4")]
    usage = spark.createDataFrame([("c", i, "m", net, t, d, node, seq, "1", at(1)) for i, net, t, d, node, seq in rows], USAGE)
    assert [tuple(r) for r in subscribers.sims_on_two_networks(usage).collect()] == [
        ("A", 2, 2, dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 15))]


@pytest.fixture()
def billing(spark):
    """Usage of one number that passes from one contract to another, of a free and of an unused number."""
    usage = [("u1", "1", "20260302000000", "5", 1), ("u2", "1", "20260310000000", "7", 1), ("u3", "1", "20260320000000", "9", 1),
             ("u3", "1", "20260320000000", "11", 2), ("u4", "2", "20260305000000", "n/a", 1), ("u5", "1", "later", "1", 1),
             ("u6", None, "20260302000000", "1", 1)]
    lines = [(10, "1", at(1), at(10)), (10, "1", at(1), at(10)), (11, "1", at(10), at(20)), (12, "1", at(10), at(12)), (13, "3", at(1), None)]
    contracts = [(10, 100, 7, "2026-01-01"), (10, 101, 8, "2026-02-01"), (11, 102, 9, "2026-01-01")]
    return (spark.createDataFrame([(c, "i", m, "n", t, "1", "node", c, v, at(d)) for c, m, t, v, d in usage], USAGE),
            spark.createDataFrame(lines, "co_id long, msisdn string, assigned_from timestamp, assigned_to timestamp"),
            spark.createDataFrame(contracts, "co_id long, customer_id long, tmcode long, stg_record_load_date string"))


def test_customer_of_every_record(billing):
    got = subscribers.customer_usage(*billing).select("natural_key", "co_id", "customer_id", "tmcode").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("u1", 10, 101, 8), ("u2", 12, None, None), ("u3", None, None, None), ("u3", None, None, None),
        ("u4", None, None, None), ("u5", None, None, None), ("u6", None, None, None)]


def test_gaps_between_use_and_billing(billing):
    usage, lines, _ = billing
    assert sorted(map(tuple, subscribers.billing_gaps(usage, lines).collect())) == [
        ("1", "unbilled", 3, 1, 11, at(20), at(20)), ("2", "unbilled", 0, 1, 0, at(5), at(5)),
        ("3", "unused", 1, 0, 0, None, None)]
