"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's larger neighbours below its least neighbour, then every node's
smaller neighbours below the least of them. The graph shrinks to one star for each component in a
number of rounds that grows with the logarithm of its size. Each round is a grouped minimum
(combined before the shuffle) and a join that Spark may split, so a node with very many links
needs no task of its own. Rounds are checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telco_lake.session import cut_lineage


def _stars(links: DataFrame) -> DataFrame:
    """(node, least) pairs turned into links from ``node`` down to ``least``, without repeats."""
    return links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node that has a link.

    Links go both ways; repeated links and links of a node to itself do not matter. Nodes may be
    of any orderable type. Links with a null end are ignored. No links give no rows.
    """
    edges = cut_lineage(_stars(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(
        "a IS NOT NULL AND b IS NOT NULL")))
    while True:
        # larger neighbours of each node go below its least neighbour (or itself)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = _stars(both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")))
        # smaller neighbours of each node, and the node, go below the least of them
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = cut_lineage(_stars(large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b"))))
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
