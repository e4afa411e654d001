"""Time arithmetic on naive (``timestamp_ntz``) columns.

All report times are wall-clock values without a time zone, so nothing here
depends on the session time zone.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_literal(as_of: datetime) -> Column:
    """A report time as a ``timestamp_ntz`` literal, cut to whole seconds."""
    text = as_of.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def subtract_months(ts: Column, months: int) -> Column:
    """Step back whole calendar months, keeping the time of day.

    A day that does not exist in the target month is clamped to its last day,
    so 2024-08-31 minus six months is 2024-02-29.
    """
    return ts - F.make_ym_interval(F.lit(0), F.lit(int(months)))


def window_bounds(as_of: datetime, months: int) -> tuple[Column, Column]:
    """Inclusive bounds of the trailing window that ends at ``as_of``."""
    hi = as_of_literal(as_of)
    return subtract_months(hi, months), hi


def in_window(ts: Column, as_of: datetime, months: int) -> Column:
    """True when ``ts`` lies in the inclusive trailing window; null times are out."""
    lo, hi = window_bounds(as_of, months)
    return F.coalesce(ts.between(lo, hi), F.lit(False))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from the date of ``earlier`` to the date of ``later``."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("long")


def to_epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a naive timestamp.

    They come from the wall-clock fields, since Spark's time differences read naive
    times in the session's zone, where a daylight-saving change moves some of them.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (days * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECONDS"), ts) * 1_000_000).cast("long")


def to_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a naive timestamp, rounded down."""
    return F.floor(to_epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Naive timestamp of whole epoch seconds; the inverse of ``to_epoch_seconds``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch)


# Where the text of a timestamp holds each field: 1-based position and width.
_ISO_PLACES = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}


def format_ts(ts: Column, pattern: str) -> Column:
    """Format a naive timestamp (letters yyyy MM dd HH mm ss); null stays null.

    The text comes from the wall-clock value itself, so it is the same in every
    session time zone.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    parts = [F.substring(text, *_ISO_PLACES[p]) if p in _ISO_PLACES else F.lit(p) for p in re.split("(yyyy|MM|dd|HH|mm|ss)", pattern) if p]
    return F.concat(*parts)


# Pattern letters ``parse_ts`` understands, each a fixed number of digits.
_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def _pattern_layout(pattern: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """Shape regex of a fixed-width pattern and the 1-based position and width of each field."""
    regex, fields, i, pos = r"\A", {}, 0, 1
    while i < len(pattern):
        for token, width in _FIELDS.items():
            if pattern.startswith(token, i):
                regex += "[0-9]{%d}" % width
                fields[token] = (pos, width)
                i, pos = i + len(token), pos + width
                break
        else:
            regex += re.escape(pattern[i])
            i, pos = i + 1, pos + 1
    return regex + r"\z", fields


def parse_ts(text: Column, pattern: str) -> Column:
    """Parse text written exactly as ``pattern`` (letters yyyy MM dd HH mm ss)
    into ``timestamp_ntz``.

    One regular expression checks the shape; the fields are then read by
    position and assembled without any time zone, so a wall-clock time is kept
    as written even where a daylight-saving change would skip it.  Empty text,
    text of another shape and impossible times (such as February 30 or second 60)
    give null.
    """
    regex, fields = _pattern_layout(pattern)
    part = {tok: F.substring(text, pos, width).try_cast("int") for tok, (pos, width) in fields.items()}
    built = F.try_make_timestamp_ntz(part["yyyy"], part["MM"], part["dd"], part["HH"], part["mm"], part["ss"])
    real = text.rlike(regex) & (part["ss"] < 60) if "ss" in part else text.rlike(regex)
    return F.when(F.coalesce(real, F.lit(False)), built).cast("timestamp_ntz")
