"""Longest-prefix URL rules, matched by a sorted sweep.

A rule names a host and a path prefix; it covers that host and all its subdomains. Hosts are
written with their labels reversed, and a URL is looked up once under each enclosing host that
has rules. Within such a host a path prefix is an interval of sorted paths, and intervals are
nested or disjoint, so a sweep over the sorted paths only has to carry the stack of open rules:
its top is the longest rule that fits. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telco_lake.llm.columns import let

SWEEP_SLICES = 64  # parts in which the paths of one host are swept, so that a hot host is shared
AFTER_PREFIX = b"\xff"  # sorts after every UTF-8 text that begins with the prefix


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; ASCII letters lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    """``news.example.org`` as ``org.example.news``."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def enclosing_hosts(host: Column) -> Column:
    """The reversed host and its reversed parents: ``org``, ``org.example``, ..."""
    labels = F.reverse(F.split(host, r"\."))
    return let(labels, lambda parts: F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), ".")))


def rule_events(rules: DataFrame) -> DataFrame:
    """Where the stack of open rules changes: at the start and end of each rule's interval.

    ``rules``: host, path, verdict. Equal (host, path) pairs count once, blocking ones first.
    Returns host_key, at (binary sort key), kind (orders events at one key) and top, the longest
    rule open from there on (null: none).
    """
    unique = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rule = F.struct("path", F.concat("host", "path").alias("rule"), "verdict")
    by_host = unique.groupBy(reversed_host(F.col("host")).alias("host_key")).agg(
        F.array_sort(F.collect_list(rule)).alias("rules"))
    kind = "array<struct<path:string,rule:string,verdict:string>>"
    step = lambda state, r: let(  # close the rules that do not enclose this one, then open it
        F.filter(state["stack"], lambda open_: F.startswith(r["path"], open_["path"])),
        lambda enclosing: F.struct(
            F.concat(enclosing, F.array(r)).alias("stack"),
            F.concat(state["seen"], F.array(F.struct(
                r.alias("rule"), F.get(enclosing, F.size(enclosing) - 1).alias("parent")))
            ).alias("seen")))
    swept = F.aggregate(
        "rules", F.struct(F.array().cast(kind).alias("stack"), F.array().cast(
            "array<struct<rule:struct<path:string,rule:string,verdict:string>,"
            "parent:struct<path:string,rule:string,verdict:string>>>").alias("seen")),
        step)["seen"]
    nested = by_host.select("host_key", F.explode(swept).alias("e")).select("host_key", "e.*")
    start = F.col("rule.path").cast("binary")
    return nested.select("host_key", start.alias("at"), F.lit(1).alias("kind"),
                         F.col("rule").alias("top")).unionByName(nested.select(
        "host_key", F.concat(start, F.lit(AFTER_PREFIX)).alias("at"), F.lit(0).alias("kind"),
        F.col("parent").alias("top")))


def match_rules(pages: DataFrame, rules: DataFrame, url: str = "url",
                default: str = "allow") -> DataFrame:
    """Every page as struct ``row``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds host, path and verdict (``allow`` or ``block``); the longest fitting rule
    wins, and of equally long ones the blocking one. A null URL, or one without ``://``, has an
    empty host and path and gets the default verdict, as do URLs that no rule fits. Repeated
    rows each get their verdict.
    """
    parsed = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"),
                          url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    events = rule_events(rules)
    lookups = parsed.select("host", "path").distinct().select(
        "host", "path", F.explode(enclosing_hosts(F.col("host"))).alias("host_key"))
    ruled = lookups.join(events.select("host_key").distinct(), "host_key")
    # The paths of one host are dealt into slices; each slice sweeps over all the host's rules.
    dealt = ruled.select(
        "host_key", F.pmod(F.xxhash64("host", "path"), F.lit(SWEEP_SLICES)).alias("part"),
        F.col("path").cast("binary").alias("at"), F.lit(2).alias("kind"), "host", "path",
        F.lit(None).cast("struct<path:string,rule:string,verdict:string>").alias("top"))
    marks = events.select(
        "host_key", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SWEEP_SLICES - 1).cast("long"))
                              ).alias("part"),
        "at", "kind", F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"),
        F.coalesce("top", F.struct(F.lit("").alias("path"), F.lit(None).cast("string").alias("rule"),
                                   F.lit(None).cast("string").alias("verdict"))).alias("top"))
    sweep = Window.partitionBy("host_key", "part").orderBy("at", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = dealt.unionByName(marks).withColumn(
        "top", F.last("top", ignorenulls=True).over(sweep)).where(
        F.col("host").isNotNull() & F.col("top.rule").isNotNull())
    best = found.groupBy("host", "path").agg(F.max(F.struct(
        F.length("top.rule").alias("length"), F.col("top.verdict").alias("verdict"),
        F.col("top.rule").alias("rule"))).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        "row", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
