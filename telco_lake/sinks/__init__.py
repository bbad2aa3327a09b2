"""Writers into session-catalog Parquet tables: append, replace, partition overwrite, merge."""

from telco_lake.sinks.tables import (
    append, ensure_namespace, insert_rows, materialize, overwrite_partitions, replace,
    table_exists,
)
from telco_lake.sinks.merge import merge_into, read_high_water_mark

__all__ = [
    "append", "ensure_namespace", "insert_rows", "materialize", "overwrite_partitions",
    "replace", "table_exists", "merge_into", "read_high_water_mark",
]
