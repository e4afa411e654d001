"""Writers for finished reports."""

from labtally.sinks.csv import (
    read_lines,
    write_consolidated_csv,
    write_site_report_csv,
)

__all__ = ["read_lines", "write_consolidated_csv", "write_site_report_csv"]
