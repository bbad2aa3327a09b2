"""Load usage files as they land, each file once, surviving stops and restarts.

The file stream source records every file it has handed to a micro-batch in the checkpoint, so
a restarted job resumes after the last committed batch and never takes a file (by path) twice;
a file delivered again under the same name is not read again. A file arrives whole in one
micro-batch, so the width gate can judge it inside the batch. Each batch writes its accepted
rows into its own partition of the bronze table (``ingest_batch``) with a partition overwrite,
so a batch replayed after a failure replaces its own rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telco_lake.operators.projection import stamp
from telco_lake.schemas import USAGE_BRONZE_FIELDS
from telco_lake.sinks.tables import ensure_namespace, overwrite_partitions, table_exists
from telco_lake.sources.feeds import width_gate_usage

BATCH_COLUMN = "ingest_batch"
# Files are loaded however late they arrive; the source would skip those a week older than the newest.
ANY_AGE = "36500d"
USAGE_GLOB = "*.{cdr,cdr.gz}"


REJECTS_SCHEMA = ("file_path string, lines bigint, bad_lines bigint, min_fields int, max_fields int, "
                  f"{BATCH_COLUMN} bigint")


def _bronze_schema() -> str:
    cols = [f"{c} timestamp" if c in ("event_date", "rec_created", "rec_updated") else
            f"{c} string" for c in USAGE_BRONZE_FIELDS]
    return ", ".join(cols + [f"{BATCH_COLUMN} bigint"])


def ingest_new_files(spark: SparkSession, watched: str, table: str, rejects_table: str,
                     checkpoint: str, glob: str = USAGE_GLOB, once: bool = True) -> StreamingQuery:
    """Load every usage file that has landed under ``watched`` and was not loaded before.

    With ``once`` the job processes what is available and stops (schedule it, or loop it);
    otherwise it keeps running and polls the folder; the query is returned for stopping it. Rejected files (a line with a width other
    than 47 or 48 fields) go to ``rejects_table`` with their line statistics.
    """
    for name, schema in ((table, _bronze_schema()), (rejects_table, REJECTS_SCHEMA)):
        if not table_exists(spark, name):
            ensure_namespace(spark, name)
            (spark.createDataFrame([], schema).write.format("parquet")
                  .partitionBy(BATCH_COLUMN).saveAsTable(name))
    lines = (spark.readStream.format("text").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
             .load(watched)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("value").alias("line")))

    def load(batch: DataFrame, batch_id: int) -> None:
        gate = width_gate_usage(batch)
        rows = stamp(gate.rows).select(*USAGE_BRONZE_FIELDS) \
            .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        overwrite_partitions(rows, table)
        rejected = gate.rejects.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        overwrite_partitions(rejected, rejects_table)

    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(load))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime="5 minutes")
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """The bronze usage rows, without the ingest layout column."""
    return spark.table(table).select(*USAGE_BRONZE_FIELDS)
