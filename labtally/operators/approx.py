"""Approximate distinct counts and heavy hitters.

Distinct counts use HyperLogLog++ sketches that merge map-side, so a site or
category with most of the rows never gathers its values in one place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.operators.facts import counted_rows_in_window
from labtally.spec import Catalogue

# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def active_emails_by_site(reservations: DataFrame, as_of: datetime, months: int, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct emails per site with a counted row in the window (HyperLogLog++)."""
    return (
        counted_rows_in_window(reservations, as_of, months)
        .groupBy("site")
        .agg(F.approx_count_distinct("email", rsd).cast("double").alias("est_active_emails"))
    )


def distinct_vms_by_category(reservations: DataFrame, catalogue: Catalogue, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct VM names per category over all time (HyperLogLog++)."""
    return (
        reservations.where(F.col("vm_name").isNotNull())
        .select(catalogue.category_of(F.col("lab")).alias("category_key"), "vm_name")
        .groupBy("category_key")
        .agg(F.approx_count_distinct("vm_name", rsd).cast("double").alias("est_distinct_vms"))
    )


def heavy_users(reservations: DataFrame, share: float = 0.01) -> DataFrame:
    """Emails making at least ``share`` of all rows, with their row counts.

    Counts per email are exact: they are partial-aggregated before the
    shuffle, so even the heaviest email costs one row per partition.  The
    grand total is a scalar subquery over the same scan.
    """
    total = reservations.select(F.count(F.lit(1))).scalar()
    per_email = reservations.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
    return per_email.where(F.col("_n") >= F.lit(share) * total).select(
        "email", F.col("_n").cast("double").alias("est_rows")
    )
