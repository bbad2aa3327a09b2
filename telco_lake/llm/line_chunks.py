"""Removing passages of several lines that occur more than once in a corpus.

A document is cut into chunks of lines where a rolling hash over the last line hashes says so.
The cuts depend on the lines alone, so a shared passage is cut alike wherever it stands and
inserted lines move no later cut. A short passage seldom holds two cuts, and a long one reaches
beyond its outer cuts, so the shortest runs of lines that are long enough to be removed are looked
up too, from every line on and up to every line: they cover each line of any shared passage.
Passages of equal hash are compared byte by byte with their first occurrence; equal ones are removed
and the first stays. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telco_lake.llm.columns import WORD, let, restore_row, stored

CUT_WINDOW = 2      # line hashes in the rolling hash
CUT_ONE_IN = 3      # cuts follow one line in so many, on average
MIN_LINES = 2       # a chunk of fewer lines is never removed
MIN_WORDS = 10      # nor is one of fewer words


def chunk_starts(hashes: Column) -> Column:
    """Indexes of the lines that begin a chunk, from the line hashes; 0 is always one."""
    rolled = lambda i: F.xxhash64(*[F.get(hashes, i - k) for k in range(CUT_WINDOW, 0, -1)])
    return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: (i == 0) | (
        (i >= CUT_WINDOW) & (F.pmod(rolled(i), F.lit(CUT_ONE_IN)) == 0)))


def line_chunks(hashes: Column) -> Column:
    """The chunks of several lines, from the line hashes: array of (first_line, n_lines)."""
    return F.filter(let(chunk_starts(hashes), lambda s: F.transform(s, lambda start, i: F.struct(
        start.alias("first_line"), (F.coalesce(F.get(s, i + 1), F.size(hashes)) - start).alias("n_lines")))),
        lambda c: c["n_lines"] >= MIN_LINES)


def shortest_runs(lines: Column) -> Column:
    """Runs of lines with enough lines and words that lack them without their first or last line.

    Blank lines do not count, and no run begins or ends with one. Array of (first_line, n_lines).
    """
    def runs(filled: Column) -> Column:
        n_words = lambda i, n: F.aggregate(F.slice(filled, i + 1, n), F.lit(0), lambda s, x: s + x["n"])
        pair = lambda i: F.get(filled, i)["n"] + F.get(filled, i + 1)["n"]
        # a line has a word at least, so no run needs more lines than words
        sizes = lambda i: F.when(  # most lines are long: two are enough wherever one begins
            (pair(i) >= MIN_WORDS) & (F.coalesce(pair(i + 1), F.lit(MIN_WORDS)) >= MIN_WORDS),
            F.array(F.lit(MIN_LINES))).otherwise(F.filter(
                F.sequence(F.lit(MIN_LINES), F.least(F.lit(MIN_WORDS), F.size(filled) - i)),
                lambda n: (n_words(i, n) >= MIN_WORDS) & ((n == MIN_LINES) | (
                    n_words(i, n - 1) < MIN_WORDS) | (n_words(i + 1, n - 1) < MIN_WORDS))))
        begin = F.slice(filled, 1, F.greatest(F.size(filled) - MIN_LINES + 1, F.lit(0)))
        return F.flatten(F.transform(begin, lambda x, i: F.transform(sizes(i), lambda n: F.struct(
            x["at"].alias("first_line"), (F.get(filled, i + n - 1)["at"] - x["at"] + 1).alias("n_lines")))))
    return let(F.filter(F.transform(lines, lambda x, i: F.struct(
        i.alias("at"), F.regexp_count(x, F.lit(WORD)).alias("n"))), lambda x: x["n"] > 0), runs)


def line_passages(text: Column) -> Column:
    """What is looked up of a text: array of (first_line, n_lines, chunk_hash)."""
    return let(F.split(text, "\n"), lambda lines: let(
        F.transform(lines, lambda x: F.xxhash64(x)), lambda hashes: F.transform(
            F.array_union(line_chunks(hashes), shortest_runs(lines)), lambda c: F.struct(
                c["first_line"].alias("first_line"), c["n_lines"].alias("n_lines"),
                F.xxhash64(F.slice(hashes, c["first_line"] + 1, c["n_lines"])).alias("chunk_hash")))))


def _document() -> Column:
    """One value for each document, null ids included; together with its text's hash it names the document."""
    return F.xxhash64("doc_id", "text_hash").alias("document")


def repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of several lines that repeat an earlier one byte for byte.

    Returns doc_id, text_hash (with doc_id it names the document), first_line, n_lines, n_words,
    chunk, and where the first occurrence stands: first_doc_id, first_at. Passages of a document may
    overlap, but none overlaps its own first occurrence, so each of their lines is left at an earlier
    place. Documents come in the order of doc_id. Rows equal in id and text are one document here:
    whole-row repeats do not make a passage repeated. Null texts have no passages.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).where(
        F.col("text").isNotNull()).withColumn("text_hash", F.xxhash64("text"))
    place = F.struct("doc_id", "text_hash", "first_line")
    passages = stored(own.select("doc_id", "text_hash", F.explode(line_passages(F.col("text"))).alias("c")
                                 ).select("doc_id", "text_hash", "c.*"), "line-passages")
    first = passages.groupBy("chunk_hash").agg(
        F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    # their lines are read once more from the documents, each split once
    spots = passages.join(first, "chunk_hash").groupBy(_document(), "text_hash").agg(
        F.collect_set(F.struct("first_line", "n_lines", "chunk_hash", "first")).alias("spots"))
    again = stored(own.select("*", _document()).join(spots, ["document", "text_hash"]).dropDuplicates(
        ["document", "text_hash"]).select(
        "doc_id", "text_hash", F.explode(let(F.split("text", "\n"), lambda lines: F.transform(
            "spots", lambda c: F.struct(c.alias("at"), F.array_join(F.slice(
                lines, c["first_line"] + 1, c["n_lines"]), "\n").alias("chunk"))))).alias("c")).select(
        "doc_id", "text_hash", "c.at.*", "c.chunk", F.regexp_count("c.chunk", F.lit(WORD)).alias("n_words")
        ).where(F.col("n_words") >= MIN_WORDS), "line-repeats")
    original = again.where(place == F.col("first")).select(
        "chunk_hash", F.col("chunk").alias("original")).dropDuplicates(["chunk_hash"])
    apart = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (
        F.col("text_hash") != F.col("first.text_hash")) | (
        F.col("first_line") >= F.col("first.first_line") + F.col("n_lines"))
    return again.where(apart).join(original, "chunk_hash").where("chunk = original").select(
        "doc_id", "text_hash", "first_line", "n_lines", "n_words", "chunk",
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.first_line").alias("first_at"))


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Every row as struct ``row``, with its text after removal (``clean_text``) and the removed
    chunks (``removed``: first_line, n_lines, n_words, first_doc_id, first_at; null when none)."""
    removed = repeated_chunks(docs, doc_id, text).dropDuplicates(
        ["doc_id", "text_hash", "first_line", "n_lines"]).groupBy(_document(), "text_hash").agg(F.array_sort(
            F.collect_list(F.struct("first_line", "n_lines", "n_words", "first_doc_id", "first_at"))
            ).alias("removed"))
    whole = F.col("row").getField(text).cast("string")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[doc_id].alias("doc_id"),
                       F.xxhash64(docs[text].cast("string")).alias("text_hash")).select("row", "text_hash", _document())
    gone = F.flatten(F.transform("removed", lambda c: F.sequence(
        c["first_line"], c["first_line"] + c["n_lines"] - 1)))
    left = let(F.split(whole, "\n"), lambda lines: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"))
    return rows.join(removed, ["document", "text_hash"], "left").select(
        "row", F.when(F.col("removed").isNull(), whole).otherwise(left).alias("clean_text"), "removed")


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                n_chars: str = "n_chars") -> DataFrame:
    """The documents without repeated chunks, in the columns of ``docs``.

    A document of which nothing is left goes; one that had no text to begin with stays. The
    length column, where there is one, follows the new text.
    """
    clean = F.col("clean_text")
    return remove_repeated_chunks(docs, doc_id, text).where(
        F.col("removed").isNull() | clean.rlike(r"[^\x20\x09-\x0D]")).select(
        *restore_row(F.col("row"), docs.schema, **{
            text: clean, n_chars: F.when(F.col("removed").isNull(), F.col("row").getField(n_chars)
                                         if n_chars in docs.columns else F.lit(None)
                                         ).otherwise(F.length(clean))}))
