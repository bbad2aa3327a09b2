"""Shared plumbing for the jobs: input tables, run times and the catalog namespaces they write."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from telco_lake.session import conf, shared_dir
from telco_lake.sinks.tables import ensure_namespace
from telco_lake.sources.feeds import read_table

# Fixed run time of the reproducible jobs (the models stamp run dates; freshness needs a clock).
RUN_DATE = dt.date(2026, 4, 1)
RUN_TIME = dt.datetime(2026, 4, 1, tzinfo=dt.UTC)
FRESHNESS_NOW = dt.datetime(2026, 5, 1, tzinfo=dt.UTC)
# Split point between a first load and a later batch for the incremental jobs.
FIRST_LOAD_BEFORE = dt.datetime(2026, 3, 20, tzinfo=dt.UTC)

LAYER_NAMESPACES = {
    "bronze": "telco_bronze",
    "silver": "telco_silver",
    "gold": "telco_gold",
    "quarantine": "telco_quarantine",
    "refined": "telco_refined",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def table_name(spark: SparkSession, layer: str, name: str) -> str:
    """Catalog name of a job's output table, creating its namespace when missing.

    A new namespace is placed under the shared folder, one location per Spark application, so
    jobs of separate applications on a session-local catalog never collide on disk.
    """
    namespace = LAYER_NAMESPACES[layer]
    if not spark.catalog.databaseExists(namespace):
        app = spark.sparkContext.applicationId
        location = f"{shared_dir(spark)}/warehouse/{app}/{namespace}.db"
        ensure_namespace(spark, f"{namespace}.x", location)
    return f"{namespace}.{name}"


def utc_job(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str],
                                                                       DataFrame]:
    """Build and run a job with UTC as the session time zone, then restore the caller's.

    The feeds carry UTC wall-clock times and no job converts zones. Spark binds the session
    time zone into time expressions when a DataFrame is analysed, so the returned DataFrame
    keeps UTC semantics when it is executed later. While a job writes its tables, joins on a heavy
    account or line are split even where a later step would reuse their partitioning.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        with conf(spark, spark__sql__session__timeZone="UTC",
                  spark__sql__adaptive__forceOptimizeSkewedJoin="true"):
            return job(spark, data_dir)
    return run
