"""Ranking and version reduction.

``latest_version`` keeps one row per key with ``row_number() == 1`` and ``latest_per_key`` keeps
ties with ``rank() == 1``. Spark plans both filters as a ``WindowGroupLimit`` that runs inside
each input task before the shuffle, so a key with many versions is reduced map-side and only one
row (or the tied rows) per key and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (NULL lowest).

    Exact repeats collapse. Rows that tie on ``order`` but differ elsewhere are broken by the
    remaining columns, so the choice is deterministic.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order + rest])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_within(df: DataFrame, keys: Sequence[str], order: Column, name: str = "rank"
                ) -> DataFrame:
    """Add a ``rank`` (ties share a rank) within each key group, by ``order``."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(order)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The rank-1 rows of each key group, ties and repeats kept."""
    return rank_within(df, keys, order, "_rank").where(F.col("_rank") == 1).drop("_rank")


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Column, k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` within each group (ties at the cut kept)."""
    return rank_within(df, keys, order, name).where(F.col(name) <= k)
