"""Training text from raw documents, stage by stage.

``run`` writes each stage's documents as Parquet under the shared folder and hands them to the
next: clean lines and documents, passages once, near duplicates once, sources in proportion, and
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telco_lake.llm import byte_bpe, jobs, line_chunks, mixing, simhash_trees, text_quality
from telco_lake.llm.columns import read
from telco_lake.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents worth keeping, without boilerplate lines."""
    return text_quality.clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of several lines that earlier ones hold."""
    return line_chunks.dedup_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_trees.drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in proportion to their weights; documents taken twice have two rows."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and byte-level BPE ids of every document."""
    return byte_bpe.bpe_encode(docs, jobs.tokenizer_file(jobs.RANKS_FILE)).select(
        "row.doc_id", "row.source", "ids")


STAGES = [("quality", quality), ("line_dedup", line_dedup), ("near_dedup", near_dedup),
          ("mixture", mixture), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs, folder = read(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
