"""Usage seen with the contracts that hold its numbers, and the checks that follow from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telco_lake.functions.parsing import opening_time, to_long, to_number
from telco_lake.operators.overlaps import overlapping_groups
from telco_lake.operators.periods import disjoint_periods, holder_at
from telco_lake.operators.versions import latest_version

LONGEST_SECONDS = 1e11   # longer durations count as this one, about 3,000 years


def sims_on_two_networks(usage: DataFrame) -> DataFrame:
    """Subscriber identities with records on two networks at once, as a cloned SIM card has.

    A record lasts from its opening for its duration; records that lack identity, network or either
    time don't count. Per identity: the distinct records that overlap one on another network, their
    networks, and their first and last opening.
    """
    opened, duration = opening_time(), to_number("duration")
    seconds = F.when(duration > 0, F.least(duration, F.lit(LONGEST_SECONDS)))
    rows = usage.select("imsi", "mccmnc", "node_id", "local_sequence_number", F.unix_micros(opened).alias("start"),
                        (F.unix_micros(opened) + F.round(seconds * 1_000_000).cast("long")).alias("stop"))
    found = overlapping_groups(rows.where("start < stop"), "imsi", "mccmnc", "start", "stop")
    return found.groupBy("imsi").agg(
        F.count_distinct(F.struct("node_id", "local_sequence_number")).alias("suspect_records"),
        F.count_distinct("mccmnc").alias("networks"), F.timestamp_micros(F.min("start")).alias("first_opening"),
        F.timestamp_micros(F.max("start")).alias("last_opening"))


def held_numbers(lines: DataFrame) -> DataFrame:
    """Which contract holds each number when; of several at once, the one that got it last."""
    return disjoint_periods(lines, "msisdn", "assigned_from", "assigned_to", "co_id")


def customer_usage(usage: DataFrame, lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every usage row with the contract, customer and rate plan that held its number when it opened.

    Contract details join the few periods, not the usage. Usage without holder keeps nulls, and so does
    a holder that has no contract row.
    """
    details = latest_version(contracts.select("co_id", "stg_record_load_date", "customer_id", "tmcode"),
                             ["co_id"], ["stg_record_load_date", "customer_id", "tmcode"])
    periods = held_numbers(lines).withColumnRenamed("holder", "co_id").join(
        details.drop("stg_record_load_date"), "co_id", "left")
    rows = usage.select(
        F.col("charging_id").alias("natural_key"), "node_id", "local_sequence_number",
        F.col("msisdn").alias("msisdn_part_a"), opening_time().alias("opened_at"),
        F.col("total_volume").alias("volume_total"), "rec_created")
    return holder_at(rows, "msisdn_part_a", "opened_at", periods).select(
        "natural_key", "node_id", "local_sequence_number", "msisdn_part_a", "opened_at", "holder.co_id",
        "holder.customer_id", "holder.tmcode", "volume_total", "rec_created")


def billing_gaps(usage: DataFrame, lines: DataFrame) -> DataFrame:
    """Numbers used while no contract held them (``unbilled``), and numbers held but never used (``unused``).

    Several loads of a record count once, with the volume of its latest load.
    """
    rows = usage.select("msisdn", "node_id", "local_sequence_number", opening_time().alias("opened"), "rec_created",
                        F.coalesce(to_long("total_volume"), F.lit(0)).alias("volume"))
    free = holder_at(rows.dropna(subset=["msisdn", "opened"]), "msisdn", "opened", held_numbers(lines)).where(
        "holder IS NULL")
    records = free.groupBy("msisdn", "node_id", "local_sequence_number").agg(
        F.max(F.struct("rec_created", "volume"))["volume"].alias("volume"), F.min("opened").alias("first"),
        F.max("opened").alias("last"))
    unbilled = records.groupBy("msisdn").agg(
        F.count(F.lit(1)).alias("records"), F.sum("volume").alias("total_bytes"),
        F.min("first").alias("first_opening"), F.max("last").alias("last_opening"))
    owners = lines.where("msisdn IS NOT NULL").groupBy("msisdn").agg(F.count_distinct("co_id").alias("contracts"))
    unused = owners.join(usage.select("msisdn").distinct(), "msisdn", "left_anti").select(
        "msisdn", F.lit("unused").alias("finding"), "contracts", F.lit(0).cast("long").alias("records"),
        F.lit(0).cast("long").alias("total_bytes"))
    return unbilled.join(owners, "msisdn", "left").select(
        "msisdn", F.lit("unbilled").alias("finding"), F.coalesce("contracts", F.lit(0)).alias("contracts"), "records",
        "total_bytes", "first_opening", "last_opening").unionByName(unused, allowMissingColumns=True)
