"""Reservation facts: window selection, category tags, roster links and
per-email statistics that later steps aggregate further.

Everything that ends in a per-person or per-name figure aggregates the facts
per ``(site, email[, category])`` first.  That aggregation runs map-side
before the shuffle, so a hot email (such as a shared service account) is
reduced to one row per partition before it reaches any join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.functions.time import window_bounds
from labtally.operators.report import counted_in_window
from labtally.spec import Catalogue

ROSTER_COLS = ["full_name", "manager", "region", "location"]


def reservations_in_window(reservations: DataFrame, as_of: datetime, months: int) -> DataFrame:
    """Rows whose start lies in the inclusive trailing window; the bounds are
    literals, so the filter reaches the Parquet scan."""
    lo, hi = window_bounds(as_of, months)
    return reservations.where((F.col("start_ts") >= lo) & (F.col("start_ts") <= hi))


def reservation_categories(reservations: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Category key and number of every row by exact lab name."""
    return reservations.select(
        "reservation_id",
        "site",
        "extracted_at",
        "lab",
        catalogue.category_of(F.col("lab")).alias("category_key"),
        catalogue.category_no_of(F.col("lab")).alias("category_no"),
    )


def with_roster(reservations: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per link of a reservation to a roster row of its own site with
    exactly the same email; repeated roster rows link repeatedly."""
    roster = employees.where(F.col("email").isNotNull()).select("site", "email", *ROSTER_COLS)
    return reservations.join(roster, ["site", "email"], "inner").select(
        "reservation_id", "site", "email", "lab", "vm_name", "start_ts", "extracted_at", *ROSTER_COLS
    )


def email_category_stats(
    reservations: DataFrame, catalogue: Catalogue, as_of: datetime, months: int
) -> DataFrame:
    """Per ``(site, email, category_key)``: all rows, counted rows in the window
    and the latest start.  Null categories are kept as a group."""
    counted = counted_in_window(as_of, months)
    return (
        reservations.where(F.col("email").isNotNull())
        .select(
            "site",
            "email",
            catalogue.category_of(F.col("lab")).alias("category_key"),
            counted.alias("_counted"),
            "start_ts",
        )
        .groupBy("site", "email", "category_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_counted"), F.lit(1))).alias("counted"),
            F.max("start_ts").alias("last_start"),
        )
    )


def link_names(stats: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach ``full_name`` to per-email statistics once per linking roster row."""
    roster = employees.where(F.col("email").isNotNull()).select("site", "email", "full_name")
    return stats.join(roster, ["site", "email"], "inner")


def total_in_window_by_name(
    reservations: DataFrame, employees: DataFrame, catalogue: Catalogue, as_of: datetime, months: int
) -> DataFrame:
    """Per site and full name: linked rows with a VM in the window (multiplied by repeated roster rows)."""
    stats = email_category_stats(reservations, catalogue, as_of, months)
    return (
        link_names(stats, employees)
        .groupBy("site", "full_name")
        .agg(F.sum("counted").cast("long").alias("total_count"))
    )


def category_counts_by_name(
    reservations: DataFrame, employees: DataFrame, catalogue: Catalogue, as_of: datetime, months: int
) -> DataFrame:
    """Per site, full name and category: linked rows with a VM in the window, where that is above 0."""
    stats = email_category_stats(reservations, catalogue, as_of, months).where(
        F.col("category_key").isNotNull() & (F.col("counted") > 0)
    )
    return (
        link_names(stats, employees)
        .groupBy("site", "full_name", "category_key")
        .agg(F.sum("counted").cast("long").alias("reservation_count"))
    )


def last_reservation_by_category(
    reservations: DataFrame, employees: DataFrame, catalogue: Catalogue, as_of: datetime, months: int
) -> DataFrame:
    """Per site, full name and category: the latest linked start of all time."""
    stats = email_category_stats(reservations, catalogue, as_of, months).where(
        F.col("category_key").isNotNull() & F.col("last_start").isNotNull()
    )
    return (
        link_names(stats, employees)
        .groupBy("site", "full_name", "category_key")
        .agg(F.max("last_start").alias("last_start"))
    )


def counted_rows(reservations: DataFrame) -> DataFrame:
    """Rows that count as activity over all time: a start and a VM."""
    return reservations.where(F.col("start_ts").isNotNull() & F.col("vm_name").isNotNull())


def counted_rows_in_window(reservations: DataFrame, as_of: datetime, months: int) -> DataFrame:
    """Rows with a VM that start inside the trailing window."""
    return reservations_in_window(reservations, as_of, months).where(F.col("vm_name").isNotNull())


__all__ = [
    "category_counts_by_name",
    "counted_rows",
    "counted_rows_in_window",
    "email_category_stats",
    "last_reservation_by_category",
    "link_names",
    "reservation_categories",
    "reservations_in_window",
    "total_in_window_by_name",
    "with_roster",
]
