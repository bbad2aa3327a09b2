"""Customer status from use of the network rather than from billing dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telco_lake.functions.parsing import opening_time
from telco_lake.operators.versions import latest_version


def customer_activity_status(accounts: DataFrame, contracts: DataFrame, lines: DataFrame, usage: DataFrame,
                             run_date: dt.date, days: int = 90) -> DataFrame:
    """Active for customers with usage in the ``days`` before ``run_date``, else Inactive.

    Usage counts for every contract that held the number when the record opened. Openings are
    reduced to one row per number and second first, so a busy line is no burden to the join.
    """
    until = F.lit(run_date).cast("timestamp")
    opened = usage.select("msisdn", opening_time().alias("opened")).where(
        (F.col("opened") >= F.date_sub(F.lit(run_date), days).cast("timestamp")) & (F.col("opened") < until)
        & F.col("msisdn").isNotNull()).distinct()
    held = lines.select("co_id", "msisdn", "assigned_from", "assigned_to").distinct()
    used = opened.join(held, "msisdn").where(
        (F.col("assigned_from") <= F.col("opened"))
        & (F.col("assigned_to").isNull() | (F.col("opened") < F.col("assigned_to")))
    ).groupBy("co_id").agg(F.max("opened").alias("last_usage"))
    owners = latest_version(contracts.select("co_id", "customer_id", "stg_record_load_date"),
                            ["co_id"], ["stg_record_load_date"])
    last = used.join(owners, "co_id").groupBy("customer_id").agg(F.max("last_usage").alias("last_usage"))
    return accounts.select("customer_id").distinct().join(last, "customer_id", "left").select(
        "customer_id", F.when(F.col("last_usage").isNull(), "Inactive").otherwise("Active").alias("status"),
        "last_usage")
