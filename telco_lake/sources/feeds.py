"""Landing-file readers.

Files are read by Spark's file sources on the executors: plain and gzip-compressed files mix
freely (the codec follows the file extension), a folder is scanned recursively in one scan, and
every row keeps the path of the file it came from (``_metadata.file_path``).

The width gate checks the real field count of every line against the feed contract. A file with
one line of the wrong width is rejected whole: the rejected files come from one aggregate over
the lines (one row per rejected file) and the accepted lines are an anti-join with that list, so
no file is ever gathered into one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telco_lake.functions.parsing import integer_text, decimal_text, typed_date_text
from telco_lake.operators.joins import lookup_join
from telco_lake.schemas import FeedContract, USAGE_FEED
from telco_lake.session import cut_lineage

EVENT_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"


@dataclass
class GateResult:
    """Rows of accepted files, and one row per rejected file with its line statistics."""

    rows: DataFrame
    rejects: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored bronze table: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _path_only(root: str) -> str:
    """The path part of a root given as a path or URI (``file:/x`` and ``/x`` give ``/x``)."""
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")


def relative_path(path: Column, root: str) -> Column:
    """A file URI made relative to ``root`` (the text after ``<root>/``)."""
    marker = _path_only(root) + "/"
    return F.substring(path, F.locate(marker, path) + F.lit(len(marker)), 1 << 30)


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of every file under ``path`` (recursively), as ``file_path``, ``line``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def width_gate_usage(lines: DataFrame, contract: FeedContract = USAGE_FEED) -> GateResult:
    """Accept files whose every line splits (no quoting) into the contract's width range.

    ``lines`` has ``file_path`` and ``line``. Rows carry the contract's text fields with empty
    fields as NULL, the trailing ``event_date`` parsed as ``yyyy-MM-dd HH:mm:ss``, and
    ``file_path``.
    """
    fields = F.split(F.col("line"), re.escape(contract.separator), -1)
    measured = lines.withColumn("_fields", fields).withColumn("_width", F.size("_fields"))
    ok = F.col("_width").between(contract.narrowest, contract.width)
    rejects = (measured.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("bad_lines"),
        F.min("_width").cast("int").alias("min_fields"),
        F.max("_width").cast("int").alias("max_fields"),
    ).where(F.col("bad_lines") > 0))
    rejects = cut_lineage(rejects)  # read twice: for its size and for the join
    accepted = lookup_join(measured, rejects.select("file_path"), "file_path", "left_anti")
    text = [F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(name)
            for i, name in enumerate(contract.fields[:-1])]
    last = F.nullif(F.get(F.col("_fields"), contract.width - 1), F.lit(""))
    rows = accepted.select(
        *text,
        F.try_to_timestamp(last, F.lit(EVENT_DATE_PATTERN)).alias(contract.fields[-1]),
        "file_path",
    )
    return GateResult(rows, rejects)


def read_usage_files(spark: SparkSession, path: str, glob: str | None = "*.{cdr,cdr.gz}"
                     ) -> GateResult:
    """Usage-record files (``;``-separated, no header, 47 or 48 fields; plain or gzip)."""
    return width_gate_usage(read_lines(spark, path, glob), USAGE_FEED)


def read_header_skipped_lines(spark: SparkSession, path: str, header: bool = True,
                              glob: str | None = None) -> DataFrame:
    """Every physical line of the files under ``path`` as ``file_path``, ``line``, blank ones too, with the
    first line of each file dropped when ``header`` (by position, whatever it says)."""
    if not header:
        return read_lines(spark, path, glob)
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"),
                                     F.col("_metadata.file_block_start").alias("block_start"))
    return lines.mapInArrow(_skip_first_lines, "file_path string, line string")


def _skip_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each block that begins a file; a task reads a block's lines in order."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path, begins = batch.column("file_path"), pc.equal(batch.column("block_start"), 0)
        before = pa.concat_arrays([pa.array([last], path.type), path.slice(0, len(path) - 1)])
        first = pc.and_(begins, pc.fill_null(pc.not_equal(path, before), True))
        last = path[-1].as_py()
        yield batch.select(["file_path", "line"]).filter(pc.invert(first))


def split_quoted(line: Column, separator: str = ",") -> Column:
    """The fields of a line as written, or null where a quote is left open or followed by other text.

    A field in double quotes may hold separators, and two quotes for one. A blank line has one field.
    """
    sep = re.escape(separator)
    field = f'"(?:[^"]++|"")*+"(?={sep}|$)|[^"{sep}][^{sep}]*+|(?={sep}|$)'
    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(f"{sep}({field})"), F.lit(1))
    return F.when(F.array_join(fields, separator) == line, fields)


def gate_rows(lines: DataFrame, contract: FeedContract) -> GateResult:
    """Accept single lines of a quoted feed: those of exactly the contract's width, all fields as text.

    ``lines`` has ``file_path`` and ``line``. Fields lose their outer quotes; empty ones are NULL. The rejects are the
    other lines with their ``file_path``: other widths, blank lines and open quotes.
    """
    split = lines.withColumn("_fields", split_quoted(F.col("line"), contract.separator))
    good = F.coalesce(F.size("_fields") == contract.width, F.lit(False))
    bare = lambda v: F.when(v.startswith('"'), F.replace(v.substr(F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v)
    values = [F.nullif(bare(F.get("_fields", F.lit(i))), F.lit("")).alias(name) for i, name in enumerate(contract.fields)]
    return GateResult(split.where(good).select(*values, "file_path"), split.where(~good).select("file_path", "line"))


def split_by_contract(lines: DataFrame, contract: FeedContract) -> GateResult:
    """Parse ``lines`` (``file_path``, ``line``) under ``contract`` and gate whole files.

    Unquoted feeds split on the separator and accept widths from ``contract.narrowest`` to
    ``contract.width``; quoted feeds are parsed as CSV (a quoted separator stays in its field)
    and need exactly ``contract.width`` fields. A file with one line of another width is
    rejected whole. Empty fields and ``""`` are NULL; typed fields are parsed.
    """
    if not contract.quoted:
        return width_gate_usage(lines, contract)
    schema = T.StructType(contract.text_schema().fields
                          + [T.StructField("_corrupt", T.StringType())])
    options = {
        "sep": contract.separator, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "escape": '"',  # a doubled quote in a quoted field is one quote
    }
    parsed = lines.select("file_path", F.from_csv(F.col("line"), schema.simpleString(), options)
                          .alias("_r"), (F.trim("line") == "").alias("_blank"))
    bad = F.col("_r._corrupt").isNotNull() | F.col("_blank")
    rejects = (parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("bad_lines"))
        .where(F.col("bad_lines") > 0))
    rejects = cut_lineage(rejects)
    accepted = lookup_join(parsed, rejects.select("file_path"), "file_path", "left_anti")
    values = []
    for name in contract.fields:
        v = F.nullif(F.col(f"_r.{name}"), F.lit(""))
        kind = contract.typed.get(name)
        if kind == "int":
            v = integer_text(v)
        elif kind == "date":
            v = typed_date_text(v)
        elif kind == "decimal":
            v = decimal_text(v)
        elif kind == "timestamp":
            v = F.try_to_timestamp(v, F.lit(EVENT_DATE_PATTERN))
        values.append(v.alias(name))
    return GateResult(accepted.select(*values, "file_path"), rejects)


def read_extract(spark: SparkSession, path: str, contract: FeedContract,
                 glob: str | None = None) -> GateResult:
    """Delimited extract files with an optional header and quoted fields, under ``contract``.

    The header (first line of each file) is skipped by position, so its names and order do not
    matter; the lines are then gated and parsed by ``split_by_contract``.
    """
    return split_by_contract(read_header_skipped_lines(spark, path, contract.header, glob),
                             contract)


def read_feed(spark: SparkSession, path: str, contract: FeedContract,
              glob: str | None = None) -> GateResult:
    """Any landing feed under its contract: unquoted, headerless feeds (usage records) are read
    line by line; the others as delimited extracts."""
    if not contract.quoted and not contract.header:
        return width_gate_usage(read_lines(spark, path, glob), contract)
    return read_extract(spark, path, contract, glob)


def manifest(spark: SparkSession, root: str, prefix: str = "landing/",
             suffix: str | None = None) -> DataFrame:
    """The loadable files under ``root/prefix``: path relative to ``root``, modification time
    and size. Names starting with ``_`` or ``.`` are not loadable and are left out; ``suffix``
    keeps names ending with it. File contents are never read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    files = reader.load(f"{root.rstrip('/')}/{prefix}")
    return files.select(
        relative_path(F.col("path"), root).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )
