"""Column expressions used across the warehouse. All are built-in Spark expressions (codegen)."""

from telco_lake.functions.parsing import (
    as_column, compact_date, compact_timestamp, date_parts, decimal_text, integer_text,
    number_text, opening_time, strict_timestamp, to_long, to_number, typed_date_text,
)
from telco_lake.functions.dates import (
    date_label, date_spine, run_date, run_timestamp, shift_days, week_bounds,
)

__all__ = [
    "as_column", "compact_date", "compact_timestamp", "date_parts", "decimal_text",
    "integer_text", "number_text", "opening_time", "strict_timestamp", "to_long", "to_number",
    "typed_date_text", "date_label", "date_spine", "run_date", "run_timestamp", "shift_days",
    "week_bounds",
]
