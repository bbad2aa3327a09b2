"""Mixing sources to target weights, counted in words.

Each source gets a share of the mix by its weight, up to a limit of copies. Whole copies are taken
first. The words still missing are fitted from the source's histogram of document lengths: every
length gives its proportional number of documents, rounded by a seeded draw, so that long and short
documents are taken at the same rate. A bounded knapsack over the documents left fills the last few
documents' worth of words exactly. Which documents of a length are taken is decided by a seeded
hash, so a rerun takes the same ones and no document has to be looked at twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telco_lake.llm.columns import count_words, restore_row
from telco_lake.session import cut_lineage

WEIGHTS = (5, 2, 1)   # of the sources in order of their names, again and again
MIX_SHARE = 1.5       # words in the mix for each word of the input
MAX_COPIES = 2
KNAPSACK_DOCUMENTS = 8  # of mean length: the part of the budget that is left to the exact search
HASH_SLICES = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   share: float = MIX_SHARE) -> DataFrame:
    """source, source_size and ``target`` words from (source, source_size).

    Sources are weighed in order of code points, null last. No target exceeds MAX_COPIES times its
    source; what a source cannot take is shared by weight among the others. That is one level L
    with target = min(limit, L * weight): sources come in order of limit / weight, and the first
    whose limit is not reached by the level of those from it on fixes L.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), pick)
                               ).withColumn("most", MAX_COPIES * F.col("source_size").cast("double"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    levels = weighed.withColumn(
        "level", (share * F.sum("source_size").over(every)
                  - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    fixed = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
        (F.col("most") / F.col("weight")).alias("at"), F.col("level").alias("level")))).over(every)
    return levels.withColumn("level", fixed["level"]).select(
        "source", "source_size",
        F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))
                ).alias("target"))


def draw_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int,
                 draws: np.random.Generator) -> np.ndarray:
    """How many documents of each length make up about ``budget`` words, and never more.

    From the longest to the shortest, each length gives the share that the words still wanted have
    in the words still to come, so what rounding adds or leaves out is spread over all shorter ones.
    """
    taken = np.zeros_like(counts)
    wanted, coming = budget, int((lengths * counts).sum())
    rate = wanted / coming
    for i in np.argsort(-lengths, kind="stable"):
        length, count = int(lengths[i]), int(counts[i])
        rate = wanted / coming if length else rate
        some = min(count, int(count * rate + draws.random()))
        taken[i] = min(some, wanted // length) if length else some
        wanted -= int(taken[i]) * length
        coming -= count * length
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 42) -> np.ndarray:
    """How many documents of each length add up to ``budget`` words, or just below it."""
    total = int((lengths * counts).sum())
    if total <= budget:
        return counts.copy()
    draws = np.random.default_rng(seed)
    spare = KNAPSACK_DOCUMENTS * total // int(counts.sum())
    taken = draw_lengths(lengths, counts, max(0, budget - spare), draws)
    rest = budget - int((lengths * taken).sum())
    # reachable sums as the bits of an integer; counts are split into powers of two
    steps, reach, full = [], 1, (1 << rest + 1) - 1
    for i in draws.permutation(len(lengths)):
        length, left, lot = int(lengths[i]), int(counts[i] - taken[i]), 1
        if reach >> rest & 1:
            break
        left = min(left, rest // length) if length else 0
        while left and not reach >> rest & 1:
            lot = min(lot, left)
            steps.append((i, lot, reach))
            reach |= reach << lot * length & full
            left, lot = left - lot, lot * 2
    at = reach.bit_length() - 1
    for i, lot, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[i] += lot
            at -= lot * int(lengths[i])
    return taken


def _fit_source(histogram: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Whole copies and the number of documents with one more, for each length of one source."""
    histogram = histogram.sort_values("size")  # so that reruns draw alike
    source_size, target = int(histogram["source_size"].iloc[0]), histogram["target"].iloc[0]
    copies = min(MAX_COPIES, int(target // source_size)) if source_size else 1
    budget = round(target) - copies * source_size if copies < MAX_COPIES else 0
    extra = fit_budget(histogram["size"].to_numpy(), histogram["n"].to_numpy(), max(0, budget), seed)
    return histogram[["source", "size", "n", "source_size", "target"]].assign(
        copies=copies, extra=extra)


def choose(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
           share: float = MIX_SHARE, seed: int = 42) -> DataFrame:
    """How often to take the documents of each source and size.

    ``sized`` holds source, size and ``pick``, a seeded hash. Returns source, size, source_size,
    target, copies and cut: documents with ``pick <= cut`` are taken once more. The histogram of a
    source has a row for each length, not for each document.
    """
    histogram = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, share).withColumnRenamed("source", "s")
    fitted = cut_lineage(histogram.join(targets, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "size", "n", "source_size", "target").groupBy("source").applyInPandas(
        lambda rows: _fit_source(rows, seed), "source string, size long, n long, source_size long, target double, "
                     "copies int, extra long"))
    # The pick of rank ``extra`` within each source and size: found by slices of the hash range,
    # so that only one slice of a common length is ever ranked.
    part = fitted.where("extra > 0 AND extra < n").select(
        F.col("source").alias("s"), F.col("size").alias("z"), "extra")
    match = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    partly = sized.join(part, match).select(
        "source", "size", "pick", "extra",
        F.shiftright("pick", 64 - HASH_SLICES.bit_length() + 1).alias("slice"))
    counted = partly.groupBy("source", "size", "extra", "slice").agg(F.count("*").alias("in_slice"))
    upto = Window.partitionBy("source", "size").orderBy("slice")
    last = counted.withColumn("before", F.sum("in_slice").over(upto) - F.col("in_slice")).where(
        "before < extra AND before + in_slice >= extra").select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.col("slice").alias("at"),
        (F.col("extra") - F.col("before")).alias("rank"))
    ranked = partly.join(last, match & (F.col("slice") == F.col("at"))).withColumn(
        "place", F.row_number().over(Window.partitionBy("source", "size").orderBy("pick")))
    cuts = ranked.where("place = rank").select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.col("pick").alias("found"))
    every = F.lit((1 << 63) - 1)
    return cut_lineage(fitted.join(cuts, match, "left").select(
        "source", "size", "source_size", "target", "copies",
        F.when(F.col("extra") == F.col("n"), every).otherwise(F.col("found")).alias("cut")))


def _sized(docs: DataFrame, doc_id: str, text: str, source: str, seed: int) -> list[Column]:
    return [F.col(source).cast("string").alias("source"), count_words(F.col(text)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(doc_id)).alias("pick")]


def _copies() -> Column:
    return F.col("copies") + F.coalesce((F.col("pick") <= F.col("cut")).cast("int"), F.lit(0))


def mix_plan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             seed: int = 42) -> DataFrame:
    """doc_id, size, source_size, target and n_copies of every row.

    A null text has no words; a null source is a source of its own. Rows with equal doc_id, source
    and size are taken alike, so whole repeats can miss the target by their words.
    """
    sized = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"),
                                    *_sized(docs, doc_id, text, source, seed)))
    plan = choose(sized, seed=seed).select(F.col("source").alias("s"), F.col("size").alias("z"),
                                "source_size", "target", "copies", "cut")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                      ).select("doc_id", "size", "source_size", "target", _copies().alias("n_copies"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source", seed: int = 42) -> DataFrame:
    """The mix itself, in the columns of ``docs``: a document taken twice has two rows."""
    sized = cut_lineage(docs.select(*_sized(docs, doc_id, text, source, seed)))
    plan = choose(sized, seed=seed).select(F.col("source").alias("s"), F.col("size").alias("z"), "copies", "cut")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       *_sized(docs, doc_id, text, source, seed))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                     ).withColumn("n_copies", _copies()).where("n_copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_copies"))).select(
        *restore_row(F.col("row"), docs.schema))
