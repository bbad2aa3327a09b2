"""Readers for landing files and stored tables."""

from telco_lake.sources.feeds import (
    GateResult, manifest, read_extract, read_feed, read_header_skipped_lines, read_lines,
    read_table, read_usage_files, relative_path, split_by_contract, width_gate_usage,
)

__all__ = [
    "GateResult", "manifest", "read_extract", "read_feed", "read_header_skipped_lines",
    "read_lines", "read_table", "read_usage_files", "relative_path", "split_by_contract",
    "width_gate_usage",
]
