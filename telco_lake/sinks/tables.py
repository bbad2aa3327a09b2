"""Table writers.

Tables are Parquet tables in the session catalog (``namespace.table``). Every writer creates the
namespace when missing. ``replace`` writes the new rows to a folder of their own and then points the
table at it by one change in the catalog, so a stop at any point leaves the old or the new rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telco_lake.session import conf


def ensure_namespace(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the table's namespace when it does not exist yet."""
    if "." not in table:
        return
    namespace = table.rsplit(".", 1)[0]
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def clustered(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    """Cluster rows by their partition values before a partitioned write (``REBALANCE``):
    adaptive execution splits large partition values and coalesces small ones to the advisory
    size, so each partition gets few, well-sized files instead of one file per input task."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _writer(df: DataFrame, partition_by: Sequence[str] | None,
            bucket_by: tuple[int, str] | None):
    if not bucket_by:
        df = clustered(df, partition_by)
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(bucket_by[0], bucket_by[1])
    return w


def append(df: DataFrame, table: str, partition_by: Sequence[str] | None = None,
           bucket_by: tuple[int, str] | None = None) -> None:
    """Add rows without deduplication; creates the table (and its layout) when missing."""
    spark = df.sparkSession
    ensure_namespace(spark, table)
    if table_exists(spark, table):
        columns = spark.table(table).columns
        df.select(*columns).write.insertInto(table)
    else:
        _writer(df, partition_by, bucket_by).mode("append").saveAsTable(table)


def _same_layout(spark: SparkSession, one: str, other: str) -> bool:
    """Whether both are unpartitioned Parquet tables with equal columns and no buckets."""
    def layout(table: str):
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        plain = (details.get("Type") == "MANAGED" and details.get("Provider", "").lower() == "parquet"
                 and "# Partition Information" not in details and "Num Buckets" not in details)
        return [(f.name, f.dataType) for f in spark.table(table).schema] if plain else None
    found = layout(one)
    return found is not None and found == layout(other)


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[-1].data_type


def _switch(spark: SparkSession, table: str, staging: str) -> None:
    """Point ``table`` at the folder of ``staging`` and drop the old rows under the staging name.

    The staging table first gives up its folder, so whatever is left of it after a stop never
    shares a folder with the table, and dropping it removes no live rows.
    """
    old, new = _location(spark, table), _location(spark, staging)
    spark.sql(f"ALTER TABLE {staging} SET LOCATION '{new}__left'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    spark.sql(f"ALTER TABLE {staging} SET LOCATION '{old}'")
    spark.sql(f"DROP TABLE {staging}")


def replace(df: DataFrame, table: str, partition_by: Sequence[str] | None = None,
            bucket_by: tuple[int, str] | None = None) -> None:
    """Fill ``table`` anew; ``df`` may read the table it replaces.

    The new rows are fully written first. A table without partitions whose columns stay the same
    then switches to them in one step. Partitions have locations of their own, and other columns
    need another table entry: there the old table is dropped and the new one takes its name, and a
    stop between the two leaves the new rows under their staging name.
    """
    spark = df.sparkSession
    ensure_namespace(spark, table)
    staging = f"{table}__staging_{uuid.uuid4().hex[:12]}"
    _writer(df, partition_by, bucket_by).mode("overwrite").saveAsTable(staging)
    if table_exists(spark, table) and _same_layout(spark, table, staging):
        _switch(spark, table, staging)
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")
    if partition_by:
        # Partition entries keep their pre-rename locations; re-register them from the folder.
        spark.catalog.recoverPartitions(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions that ``df`` has rows for; other partitions stay.

    ``df`` must not read ``table`` itself; stage such input first (see ``merge_into``).
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    with conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        clustered(df.select(*columns), partitions).write.insertInto(table, overwrite=True)


def insert_rows(spark: SparkSession, table: str, rows: Iterable[dict]) -> None:
    """Append literal rows given as ``{column: value}``; absent columns are NULL."""
    schema: T.StructType = spark.table(table).schema
    records = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    append(spark.createDataFrame(records, schema), table)


def materialize(spark: SparkSession, query: str, name: str, kind: str = "table",
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Publish a SQL query under ``name`` as a ``view`` or a ``table`` (full refresh), or leave it ``ephemeral``.

    A view stays in the catalog and runs its query anew whenever it is read.
    """
    if kind == "ephemeral":
        return spark.sql(query)
    if kind == "view":
        ensure_namespace(spark, name)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    elif kind == "table":
        replace(spark.sql(query), name, partition_by)
    else:
        raise ValueError(f"unknown materialisation {kind!r}")
    return spark.table(name)
