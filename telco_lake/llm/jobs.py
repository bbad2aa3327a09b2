"""Ready-to-run jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telco_lake.llm import (
    byte_bpe, line_chunks, mixing, passage_dedup, personal_data, simhash_trees,
    text_quality, token_alignment, token_counts, token_files, url_rules, vector_search,
)
from telco_lake.llm.columns import read, stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048   # of a model's context

# host, path, verdict; hosts include their subdomains
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality verdict of every document, with the counts behind it."""
    return text_quality.judge_lines(read(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines_removed")


def group_simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash_trees.group_near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of its sources by weight."""
    return mixing.mix_plan(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("n_copies") * F.col("size")).cast("long").alias("taken"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lose passages of several lines found earlier in the corpus, with what goes."""
    return line_chunks.repeated_chunks(read(spark, data_dir, "documents")).select(
        "doc_id", "first_line", "n_lines", "n_words", "first_doc_id", "first_at")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest URL rule that fits every page, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.match_rules(read(spark, data_dir, "pages").select("page_id", "url"), rules
                                 ).select("row.page_id", "host", "path", "rule", "verdict")


def encode_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.bpe_encode(docs, tokenizer_file(RANKS_FILE)).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def search_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def write_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's ids stand in the token files of the corpus, with their checksum."""
    return token_files.crc32_of(token_files.tokenize_corpus(
        read(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER_FILE)))


def find_contact_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: exact matches by kind, and all spans with the tagged ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    exact = F.filter("spans", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return personal_data.find_personal_data(docs, personal_data.train(docs)).select(
        "row.doc_id", *counts, F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that occur more than once in the corpus, with the first of their kind."""
    return passage_dedup.repeated_passages(read(spark, data_dir, "documents")).drop("passage")


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(WORD_TOKENIZER_FILE)).select(
        "row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens lie upon each other in every document, with the links' frequency."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(
        docs, tokenizer_file(BYTE_TOKENIZER_FILE), tokenizer_file(PIECE_TOKENIZER_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return token_alignment.score_links(stored(aligned.select(
        F.col("row.doc_id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"),
        "a", "b", "times", "block"), "alignments"))
