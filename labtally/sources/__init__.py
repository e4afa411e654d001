"""Readers for the report's inputs: lake tables, site databases and stored exports."""

from labtally.sources.tables import ReportInputs, read_table, load_inputs
from labtally.sources.exports import parse_exports, latest_exports, valid_export_rows

__all__ = [
    "ReportInputs",
    "latest_exports",
    "load_inputs",
    "parse_exports",
    "read_table",
    "valid_export_rows",
]
