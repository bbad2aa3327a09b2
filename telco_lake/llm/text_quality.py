"""Line-first cleaning of documents.

Every line is judged on its own: symbol runs and missing sentence punctuation, navigation bars
and boilerplate phrases remove the line. A document that loses too much of its text this way is
rejected, as is one that is too short or repeats itself. Everything is one projection over the
table: no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telco_lake.llm.columns import let, restore_row, words

REPEAT_WINDOW = 5  # words in a window that counts as repeated when found twice


@dataclass(frozen=True)
class LineRules:
    """When a line goes, and how much of its text a document may lose."""

    min_words: int = 10               # shorter documents are rejected
    max_repeated_percent: int = 20    # of words lying in repeated windows
    max_lost_share: float = 0.5       # of the characters, by removed lines
    symbol_runs_per_word: float = 0.2
    separators_per_word: float = 0.2
    unpunctuated_words: int = 8       # lines of so many words need a sentence end somewhere
    boilerplate: tuple[str, ...] = (
        "all rights reserved", "accept cookies", "cookie policy", "enable javascript",
        "licensed under", "privacy policy", "released under the", "sign up for our newsletter",
        "subscribe to our newsletter", "terms of service", "terms of use",
    )


def repeated_words(tokens: Column) -> Column:
    """Words covered by windows of five words that occur twice or more, the first included."""
    n = F.size(tokens)
    starts = F.when(n >= REPEAT_WINDOW, F.sequence(F.lit(0), n - REPEAT_WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[tokens[i + k] for k in range(REPEAT_WINDOW)]))

    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        last = F.size(hashes) - 1
        found = let(order, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"]))
                     | ((i < last) & (F.get(s, i + 1)["h"] == x["h"]))),
            lambda x: x["i"])))
        return let(found, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.when(i == 0, F.lit(REPEAT_WINDOW)).otherwise(
                F.least(F.lit(REPEAT_WINDOW), at - F.get(p, i - 1)))),
            F.lit(0), lambda total, x: total + x))

    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)))


def keep_line(line: Column, rules: LineRules) -> Column:
    """Whether a line with at least one word is body text."""
    n = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    symbol_runs = F.regexp_count(line, F.lit(r"[!?#*$%&|<>=_~^-]{2,}"))
    separators = F.regexp_count(line, F.lit("[|>»•·]"))
    punctuated = line.rlike("[.!?…。！？][\"'”’»)\\]]*(\\s|$)|[。！？]")
    boilerplate = line.rlike("(?i)" + "|".join(rules.boilerplate))
    return ((symbol_runs <= rules.symbol_runs_per_word * n)
            & (separators <= rules.separators_per_word * n)
            & (punctuated | (n < rules.unpunctuated_words))
            & ~boilerplate)


def judge_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Every row as struct ``row``, with the counts, the verdict and the cleaned text beside it.

    Columns: ``row``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed``, ``kept`` (boolean), ``n_lines_removed`` (long)
    and ``clean_text``. A null text counts as one without words; it fails. Repeated rows are
    judged alike, each on its own. Blank lines stay and count for nothing. Extra columns travel
    inside ``row``, so their names never clash.
    """
    source = F.coalesce(F.col(text).cast("string"), F.lit(""))
    split = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        source.alias("text"), words(source).alias("tokens"), F.split(source, "\n").alias("lines"))
    measured = split.select(
        "row", "text", "lines",
        let(F.col("tokens"), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda full: F.struct(
            (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
            F.aggregate(full, F.lit(0), lambda total, x: total + F.length(x)).alias("chars"))
            ).alias("l"),
        F.filter("lines", lambda x: ~x.rlike(r"[^\x20\x09-\x0D]") | keep_line(x, rules)
                 ).alias("good"))
    n, kept_chars = F.col("w.n_words"), F.aggregate(
        F.filter("good", lambda x: x.rlike(r"[^\x20\x09-\x0D]")), F.lit(0),
        lambda total, x: total + F.length(x))
    failed = (n < rules.min_words) | (
        100 * F.col("w.n_repeat_words") > rules.max_repeated_percent * n)
    return measured.select(
        "row", n.alias("n_words"), F.col("w.word_chars"), "n_symbols", F.col("l.n_dup_lines"),
        F.col("w.n_repeat_words"), failed.alias("base_failed"),
        (~failed & (kept_chars >= (1 - rules.max_lost_share) * F.col("l.chars"))).alias("kept"),
        (F.size("lines") - F.size("good")).cast("long").alias("n_lines_removed"),
        F.array_join("good", "\n").alias("clean_text"))


def clean_documents(docs: DataFrame, text: str = "text", n_chars: str = "n_chars",
                    rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``.

    The length column, where there is one, follows the new text.
    """
    clean = F.col("clean_text")
    return judge_lines(docs, text, rules).where("kept").select(
        *restore_row(F.col("row"), docs.schema, **{text: clean, n_chars: F.length(clean)}))
