"""Keyed merge (upsert) into a day-partitioned Parquet table.

Plain Parquet tables have no MERGE, so the merge is planned as joins and rewrites only the
partitions it touches:

1. Scan the target's key and partition columns only and semi-join them with the source keys:
   this finds the matched rows' partitions without reading whole rows.
2. The affected partitions are those of matched rows plus those the source rows fall in. Their
   list is bounded by the number of partitions (days) and is the only thing brought to the
   driver.
3. Read the affected partitions (partition pruning), left-join them with the source on the key,
   take the source row where it matches (or where it is newer, for ``keep_newer``), and add the
   source rows whose key the target lacks.
4. Stage the result in the shared folder, then overwrite the affected partitions from the staged
   copy and drop affected partitions that end up empty.

Step 4 is not atomic across partitions, so a table has a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telco_lake.session import scratch_path
from telco_lake.sinks.tables import overwrite_partitions


class DuplicateKeyError(ValueError):
    """Several source rows share a key and no reduction was requested."""


def read_high_water_mark(spark: SparkSession, table: str, column: str,
                         partition_column: str | None = None):
    """The greatest ``column`` value of ``table``, or None when it is empty.

    When the table is partitioned by the day of ``column``, only the latest partition is scanned
    for the value itself.
    """
    df = spark.table(table)
    if partition_column:
        latest_day = df.agg(F.max(partition_column)).first()[0]
        if latest_day is None:
            return df.agg(F.max(column)).first()[0]
        df = df.where(F.col(partition_column) == F.lit(latest_day))
    return df.agg(F.max(column)).first()[0]


def reduce_to_latest(source: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One source row per non-NULL key: the greatest by ``order``, then by the other columns
    (NULL lowest); rows with a NULL key never match anything and are all kept. The
    ``row_number() == 1`` filter is limited per task before the shuffle."""
    rest = [c for c in source.columns if c != key]
    w = Window.partitionBy(key).orderBy(*[o.desc_nulls_last() for o in order],
                                        *[F.col(c).desc_nulls_last() for c in rest])
    keyed = (source.where(F.col(key).isNotNull())
                   .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                   .drop("_rn"))
    return keyed.unionByName(source.where(F.col(key).isNull()))


def assert_unique_keys(source: DataFrame, key: str) -> None:
    """Raise before any write when two source rows share a non-NULL key."""
    dup = (source.where(F.col(key).isNotNull()).groupBy(key).count()
                 .where(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateKeyError(f"several source rows share {key}={dup[0][0]!r}")


def merge_into(source: DataFrame, table: str, key: str, partition_column: str,
               partition_value: Column, reduce_by: Sequence[Column] | None = None,
               keep_newer: Callable[[Callable[[str], Column]], Sequence[Column]] | None = None
               ) -> None:
    """Upsert ``source`` into ``table`` on ``key``.

    Every target row whose key is in the source becomes the source row (duplicated target keys
    stay duplicated); source keys absent from the target are inserted once. NULL keys never match
    and are always inserted. ``reduce_by`` first keeps one source row per key (the greatest by
    those expressions); without it, a duplicated source key raises ``DuplicateKeyError``.
    ``keep_newer`` builds an ordering from a column accessor (``lambda col: [col("ts")]``); a
    target row is replaced only when the source row's ordering is greater, so an older,
    late-arriving row never overwrites a newer one.
    ``partition_value`` derives the table's partition column from a row.
    """
    spark = source.sparkSession
    columns = [c for c in spark.table(table).columns if c != partition_column]
    if reduce_by is not None:
        source = reduce_to_latest(source.select(*columns), key, reduce_by)
    else:
        source = source.select(*columns)
    source = source.withColumn(partition_column, partition_value)

    # Stage the reduced source so the merge reads one fixed input.
    staged_source_path = scratch_path(spark, "merge-source")
    source.write.parquet(staged_source_path)
    src = spark.read.parquet(staged_source_path)
    if reduce_by is None:
        assert_unique_keys(src, key)

    target = spark.table(table)
    src_keys = src.where(F.col(key).isNotNull()).select(key)
    hits = target.select(key, partition_column).join(src_keys, key, "left_semi")
    affected = [r[0] for r in hits.select(partition_column)
                .union(src.select(partition_column)).distinct().collect()]
    if not affected:
        return
    in_affected = F.col(partition_column).isin([d for d in affected if d is not None])
    if any(d is None for d in affected):
        in_affected = in_affected | F.col(partition_column).isNull()
    part = target.where(in_affected)

    renamed = src.select(*[F.col(c).alias(f"_s_{c}") for c in src.columns])
    joined = part.join(renamed, part[key] == renamed[f"_s_{key}"], "left")
    take_source = F.col(f"_s_{key}").isNotNull()
    if keep_newer is not None:
        t_order = F.struct(*[e.alias(f"o{i}") for i, e in
                             enumerate(keep_newer(lambda c: part[c]))])
        s_order = F.struct(*[e.alias(f"o{i}") for i, e in
                             enumerate(keep_newer(lambda c: F.col(f"_s_{c}")))])
        take_source = take_source & (s_order > t_order)
    merged = joined.select(*[
        F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
        for c in columns + [partition_column]
    ])
    matched_keys = part.select(key).join(src_keys, key, "left_semi").distinct()
    inserted = src.join(matched_keys, key, "left_anti").select(*columns, partition_column)

    staged_path = scratch_path(spark, "merge-result")
    merged.unionByName(inserted).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    overwrite_partitions(staged, table)

    kept = {r[0] for r in staged.select(partition_column).distinct().collect()}
    for day in affected:
        if day not in kept:
            value = "null" if day is None else f"'{day}'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_column} = {value})")
    spark.catalog.refreshTable(table)

