"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that is broadcast to every task; lookups of the billing system (service
# catalogue, packages, rate plans) hold hundreds of rows.
LOOKUP_BROADCAST_MAX_ROWS = 100_000


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left",
                max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a small lookup table, broadcasting it only after checking its size.

    The row count of the (projected) lookup is measured first; beyond ``max_rows`` the join is
    left to the planner (a shuffle join), so a lookup that grows never overloads executors.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, on, how)
