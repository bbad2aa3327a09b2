"""The customer dimension with history: one row per version of an account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telco_lake.operators.versions import latest_version

STATE = ("custcode", "cstype", "customer_dealer", "csdeactivated", "tmcode")


def _versions(states: DataFrame) -> DataFrame:
    """Versions from states of accounts at ``valid_from``: equal neighbours are one version."""
    account = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.struct(*STATE)
    begins = states.withColumn("_begins", ~F.coalesce(
        F.lag(state).over(account).eqNullSafe(state), F.lit(False))).where("_begins")
    return begins.select(
        "customer_id", *STATE, "valid_from", F.lead("valid_from").over(account).alias("valid_to"),
        F.lead(F.lit(1)).over(account).isNull().alias("is_current"))


def customer_history(accounts: DataFrame) -> DataFrame:
    """Versions of every account over its extracts, with the period in which each was valid.

    Within one extract the row modified last counts. An account missing from later extracts stays
    current.
    """
    states = latest_version(
        accounts.select("customer_id", F.col("stg_record_load_date").alias("valid_from"), "csmoddate", *STATE),
        ["customer_id", "valid_from"], ["csmoddate"])
    return _versions(states.drop("csmoddate"))


def add_extract(history: DataFrame, extract: DataFrame) -> DataFrame:
    """``history`` with a later extract added; adding the same extract again changes nothing."""
    columns = ["customer_id", *STATE, "valid_from"]
    return _versions(history.select(*columns).unionByName(
        customer_history(extract).select(*columns)).distinct())
