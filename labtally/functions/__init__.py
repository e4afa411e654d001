"""Column expressions shared by the jobs: time arithmetic, text handling, formats."""

from labtally.functions.time import (
    as_of_literal,
    days_between,
    epoch_seconds_to_ts,
    format_ts,
    in_window,
    month_start,
    parse_ts,
    subtract_months,
    to_epoch_seconds,
    window_bounds,
)
from labtally.functions.text import blank_if_null, casefold, csv_field, normalise_label

__all__ = [
    "as_of_literal",
    "blank_if_null",
    "casefold",
    "csv_field",
    "days_between",
    "epoch_seconds_to_ts",
    "format_ts",
    "in_window",
    "month_start",
    "normalise_label",
    "parse_ts",
    "subtract_months",
    "to_epoch_seconds",
    "window_bounds",
]
