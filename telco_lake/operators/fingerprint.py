"""Row fingerprints: a compact identity for "all columns equal, NULL equal to NULL".

Grouping or keeping state on whole rows moves every byte of every row through the shuffle or
into the state store. A SHA-256 digest of the row's JSON form (NULL fields omitted, so NULL and
empty text differ and field names keep values apart) identifies the content in 32 bytes. Two
different rows collide with probability below 2^-128 even for 10^18 rows, so results stay exact
for any data a cluster holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """SHA-256 (hex) of the row's content over ``columns`` (all columns by default)."""
    cols = list(columns) if columns is not None else df.columns
    # JSON writes timestamps to the millisecond only, so they enter as microseconds.
    exact = [F.unix_micros(c).alias(c) if df.schema[c].dataType == T.TimestampType() else F.col(c)
             for c in cols]
    return F.sha2(F.to_json(F.struct(*exact)), 256)
