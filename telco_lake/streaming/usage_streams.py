"""Streaming jobs over a stream of bronze usage rows.

Sources are file streams (a folder that receives Parquet files of bronze rows, or a single
table file read as one batch). Every job keeps its progress in a checkpoint folder and writes a
sink that is the same when a micro-batch is replayed after a restart:

* hourly totals are absolute values per hour, merged into the sink by hour;
* the usage fact is merged keeping the newer row per key;
* exact-row dedup keeps each batch in folders of its own, which a replay replaces;
* subscriber sessions keep each batch's openings in a folder of its own, which a replay replaces,
  and derive the sessions of the lines in a batch from all their openings.

No job uses a watermark: a row is never dropped for coming late, nor for others being early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telco_lake.functions.parsing import opening_time, to_long
from telco_lake.operators.fingerprint import row_fingerprint
from telco_lake.operators.sessions import merge_intervals
from telco_lake.plans import models
from telco_lake.plans.pipelines import FCT_DATA_PARTITION, fact_order
from telco_lake.session import scratch_path
from telco_lake.sinks.merge import merge_into
from telco_lake.sinks.tables import ensure_namespace, overwrite_partitions, table_exists
from telco_lake.streaming.ingest import ANY_AGE

SESSION_GAP_MINUTES = 30


def usage_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze usage rows from Parquet files arriving under ``path``, or of the table ``path`` names
    if it ends in ``.parquet``: one file, or a folder of files."""
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # Spark takes a single file as a stream only where a pattern names it.
        return reader.load(f"{path[:-1]}[{path[-1]}]")
    return reader.load(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _create_empty(spark: SparkSession, table: str, schema: str, partition_by: list[str]) -> None:
    if not table_exists(spark, table):
        ensure_namespace(spark, table)
        (spark.createDataFrame([], schema).write.format("parquet")
              .partitionBy(*partition_by).saveAsTable(table))


# Hourly totals -------------------------------------------------------------------------------

HOURLY_SCHEMA = "usage_hour timestamp, records bigint, total_bytes bigint, usage_day date"


def hourly_usage_updates(stream: DataFrame) -> DataFrame:
    """Running records and bytes per opening hour (update mode emits changed hours).

    The state is one row for each hour ever used, so nothing has to expire and no row is too late.
    """
    rows = (stream.select(opening_time().alias("opened"),
                          to_long("total_volume").alias("bytes"))
                  .where(F.col("opened").isNotNull()))
    return rows.groupBy(F.window("opened", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    ).select(F.col("w.start").alias("usage_hour"), "records", "total_bytes")


def run_hourly_usage(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep ``table`` (one row per opening hour) current from the stream, until the available
    input is processed."""
    spark = stream.sparkSession
    _create_empty(spark, table, HOURLY_SCHEMA, ["usage_day"])

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_into(batch, table, "usage_hour", "usage_day",
                   F.col("usage_hour").cast("date"))

    _run(hourly_usage_updates(stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(upsert)
         .trigger(availableNow=True).start())


# Usage fact upsert ---------------------------------------------------------------------------

def _fct_schema() -> str:
    text = ", ".join(f"{out} string" for out, _ in models.FCT_DATA_MAPPING if out != "rec_created")
    return f"{text}, rec_created timestamp, {FCT_DATA_PARTITION} date"


def run_fct_data_upsert(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge each micro-batch of bronze rows into the usage fact on ``natural_key``.

    Within a batch the latest row per key wins (load time, then local sequence number); across
    batches a row replaces the stored one only when it is newer, so replays and late arrivals
    of older rows change nothing.
    """
    spark = stream.sparkSession
    _create_empty(spark, table, _fct_schema(), [FCT_DATA_PARTITION])

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_into(models.fct_data_rows(batch), table, "natural_key", FCT_DATA_PARTITION,
                   F.col("rec_created").cast("date"), reduce_by=fact_order(F.col),
                   keep_newer=fact_order)

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
         .trigger(availableNow=True).start())


# Exact-row dedup -----------------------------------------------------------------------------

def run_dedup(stream: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Append first-seen rows (all columns; NULL equals NULL) to Parquet files under ``sink_path``.

    Rows are compared by fingerprint within their batch and with what is stored for the same load
    days, so no state has to expire and a copy is found however late it comes. Each batch owns its
    folder and replaces it when it is replayed.
    """
    spark = stream.sparkSession
    stored_schema = T.StructType([*stream.schema.fields, T.StructField("_row", T.StringType()),
                                  T.StructField("_batch", T.LongType()), T.StructField("_day", T.DateType())])
    spark.createDataFrame([], stored_schema).write.mode("append").partitionBy("_batch", "_day").parquet(sink_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_row", row_fingerprint(batch)).withColumn(
            "_batch", F.lit(batch_id).cast("bigint")).withColumn("_day", F.col("rec_created").cast("date"))
        days = [r[0] for r in rows.select("_day").distinct().collect()]
        stored = batch.sparkSession.read.schema(stored_schema).parquet(sink_path).where(
            (F.col("_batch") != batch_id)
            & (F.col("_day").isin([d for d in days if d is not None]) | F.col("_day").isNull()))
        (rows.dropDuplicates(["_row"]).join(stored.select("_row"), "_row", "left_anti")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_batch", "_day").parquet(sink_path))

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
         .trigger(availableNow=True).start())


# Subscriber sessions -------------------------------------------------------------------------

# session_day is the day the session ends (the layout column).
SESSION_SCHEMA = ("msisdn string, session_start timestamp, session_end timestamp, "
                  "records bigint, total_bytes bigint, session_day date")


def session_points(rows: DataFrame) -> DataFrame:
    """Records and bytes of each line and opening second, as intervals of one instant."""
    return (rows.select("msisdn", opening_time().alias("start"), to_long("total_volume").alias("bytes"))
                .where(F.col("start").isNotNull() & F.col("msisdn").isNotNull())
                .groupBy("msisdn", "start").agg(
                    F.count(F.lit(1)).alias("records"),
                    F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))
                .withColumn("last", F.col("start")))


def apply_session_batch(batch: DataFrame, batch_id: int, table: str, points_path: str,
                        gap_minutes: int = SESSION_GAP_MINUTES) -> None:
    """Bring the sessions of the lines in one micro-batch up to date in ``table``.

    The batch's openings are stored under ``points_path`` by batch id. The sessions of its lines
    are found anew from all their stored openings, so a late record may bridge two sessions, and
    applying a batch again changes nothing. ``table`` is partitioned by the day a session ends;
    only days on which these lines have or had sessions are rewritten.
    """
    spark = batch.sparkSession
    own_path = f"{points_path}/batch={batch_id}"
    session_points(batch).write.mode("overwrite").parquet(own_path)
    own = spark.read.parquet(own_path)
    lines = own.select("msisdn").distinct()
    points = spark.read.schema(own.schema).parquet(points_path).join(lines, "msisdn", "left_semi")
    gap_s = gap_minutes * 60
    ends = F.col("session_last") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_s))
    merged_path = scratch_path(spark, "session-merged")
    merge_intervals(points, "msisdn", "start", "last", gap_s, ["records", "total_bytes"]).select(
        "msisdn", "session_start", ends.alias("session_end"), F.col("records").cast("bigint"),
        F.col("total_bytes").cast("bigint"), ends.cast("date").alias("session_day"),
    ).write.parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    superseded = spark.table(table).join(lines, "msisdn", "left_semi")
    affected = [r[0] for r in superseded.select("session_day").union(
        merged.select("session_day")).distinct().collect()]
    kept = spark.table(table).where(F.col("session_day").isin(affected)).join(
        lines, "msisdn", "left_anti")
    final_path = scratch_path(spark, "session-result")
    kept.unionByName(merged).write.parquet(final_path)
    result = spark.read.parquet(final_path)
    overwrite_partitions(result, table)
    present = {r[0] for r in result.select("session_day").distinct().collect()}
    for day in affected:
        if day not in present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (session_day = '{day}')")
    spark.catalog.refreshTable(table)


def run_subscriber_sessions(stream: DataFrame, table: str, checkpoint: str,
                            gap_minutes: int = SESSION_GAP_MINUTES) -> None:
    """Keep ``table`` holding the sessions of every line; each session row is final once no
    later record falls within one gap of it. Openings are kept beside the stream's progress."""
    spark = stream.sparkSession
    _create_empty(spark, table, SESSION_SCHEMA, ["session_day"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_session_batch(batch, batch_id, table, f"{checkpoint}/openings", gap_minutes)

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
         .trigger(availableNow=True).start())
