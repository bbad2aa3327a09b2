"""Merges small files of a partitioned table, rewriting only the partitions that have too many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telco_lake.session import conf

FILE_BYTES = 128 << 20


def partition_files(spark: SparkSession, table: str, partition_column: str) -> DataFrame:
    """Files, bytes and rows of each partition, from file metadata; no column of the rows is read."""
    files = spark.table(table).groupBy(partition_column, F.col("_metadata.file_path").alias("file")).agg(
        F.first("_metadata.file_size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return files.groupBy(partition_column).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))


def compact(spark: SparkSession, table: str, partition_column: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite each partition with more files than one for every started ``file_bytes``.

    Rows stay as they are. A partition's new files replace its old ones when all are written, so a stop
    leaves every partition whole and a repeated run does what is left. Returns one row for each
    partition: its value, ``rows``, ``files_before`` and ``files_after``. Raises ``RuntimeError`` if a partition has
    more or fewer rows than before.
    """
    before = {r[0]: r for r in partition_files(spark, table, partition_column).collect()}
    plan, first = [], 0   # value, number of its first new file, number of new files
    for value, found in before.items():
        needed = max(1, -(-found["bytes"] // file_bytes))
        if found["files"] > needed:
            plan.append((value, first, needed))
            first += needed
    after = before
    if plan:
        _rewrite(spark, table, partition_column, plan, first)
        after = {r[0]: r for r in partition_files(spark, table, partition_column).collect()}
        changed = [v for v, found in before.items() if v not in after or after[v]["rows"] != found["rows"]]
        if changed:
            raise RuntimeError(f"rows of {table} changed while it was compacted, in {changed}")
    kind = spark.table(table).schema[partition_column].dataType.simpleString()
    return spark.createDataFrame(
        [(v, found["rows"], before[v]["files"] if v in before else 0, found["files"]) for v, found in after.items()],
        f"{partition_column} {kind}, rows bigint, files_before bigint, files_after bigint")


def _rewrite(spark: SparkSession, table: str, partition_column: str, plan: list[tuple], files: int) -> None:
    """Write the planned partitions anew; each new file is the whole output of one task."""
    rows = spark.table(table)
    kind = rows.schema[partition_column].dataType.simpleString()
    planned = spark.createDataFrame(plan, f"_value {kind}, _first int, _files int")
    values = [v for v, _, _ in plan]
    pruned = rows.where(F.col(partition_column).isin([v for v in values if v is not None])
                        | (F.lit(None in values) & F.col(partition_column).isNull()))
    spread = F.xxhash64(*[c for c in rows.columns if c != partition_column])
    placed = pruned.join(F.broadcast(planned), F.col(partition_column).eqNullSafe(F.col("_value"))).withColumn(
        "_file", (F.col("_first") + F.pmod(spread, F.col("_files"))).cast("int"))
    with conf(spark, spark__sql__sources__partitionOverwriteMode="dynamic"):
        placed.repartitionById(files, "_file").select(*rows.columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
