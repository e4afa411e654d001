"""Tracing reservations into the consolidated report: what counts, how often, and since when.

A reservation reaches the report through its email's roster rows, and from there through
every in-region row of the same name.  ``roster_reach`` works out how often each email
counts, on the roster alone, so the reservations are aggregated before they meet it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.functions.time import as_of_literal, in_window, subtract_months
from labtally.operators.report import region_rows
from labtally.spec import ROSTER_ATTRIBUTES, Catalogue


def roster_reach(employees: DataFrame, regions: list[str]) -> DataFrame:
    """``(site, email, user_name, times)``: how often a reservation of an email counts for a name in the report."""
    named = F.col("full_name").isNotNull()
    reported = region_rows(employees, regions).where(named).groupBy("site", "full_name").agg(F.count(F.lit(1)).alias("rows"))
    links = employees.where(named & F.col("email").isNotNull()).groupBy("site", "email", "full_name").agg(F.count(F.lit(1)).alias("links"))
    return links.join(reported, ["site", "full_name"]).select(
        "site", "email", F.col("full_name").alias("user_name"), (F.col("links") * F.col("rows")).alias("times")
    )


def reconciliation(reservations: DataFrame, employees: DataFrame, regions: list[str], as_of: datetime, months: int) -> DataFrame:
    """Per site and outcome, the reservation rows and what they add to the report's total."""
    dropped = (
        F.when(F.col("start_ts").isNull(), "no_start")
        .when(~in_window(F.col("start_ts"), as_of, months), "outside_window")
        .when(F.col("vm_name").isNull(), "no_vm")
    )
    counts = (
        reservations.select("site", dropped.alias("dropped"), F.when(dropped.isNull(), F.col("email")).alias("email"))
        .groupBy("site", "dropped", "email")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    reach = roster_reach(employees, regions).groupBy("site", "email").agg(F.sum("times").alias("times"))
    listed = employees.where("email is not null").select("site", "email").distinct().join(reach, ["site", "email"], "left")
    found = counts.join(listed.select("site", "email", F.coalesce("times", F.lit(0)).alias("times")), ["site", "email"], "left")
    outcome = (
        F.when(F.col("dropped").isNotNull(), F.col("dropped"))
        .when(F.col("times").isNull(), "unmatched")
        .when(F.col("times") == 0, "not_reported")
        .otherwise("reported")
    )
    added = F.coalesce(F.col("n") * F.col("times"), F.lit(0))
    return found.groupBy("site", outcome.alias("outcome")).agg(F.sum("n").alias("reservation_rows"), F.sum(added).alias("report_count"))


def restatement(
    reservations: DataFrame, employees: DataFrame, catalogue: Catalogue, regions: list[str], report_times: list[datetime], months: int
) -> DataFrame:
    """People whose counts in a report have changed through rows extracted after it.

    Each counted reservation is placed in all reports whose window holds it, and marked
    there as known at the report's time or late.  So one pass over the reservations gives
    every report as it was published and as it is now.
    """
    start = F.col("start_ts")
    times = F.array(*[as_of_literal(t) for t in report_times])
    holding = F.filter(times, lambda t: (start >= subtract_months(t, months)) & (start <= t))
    counted = reservations.where("email is not null and vm_name is not null and start_ts is not null").select(
        "site", "email", catalogue.category_of(F.col("lab")).alias("category"), "extracted_at", F.explode(holding).alias("report_time")
    )
    late = F.col("extracted_at") > F.col("report_time")
    figures = {"total_published": ~late, "total_now": F.lit(True)}
    figures |= {f"{c.key}_added": late & (F.col("category") == c.key) for c in catalogue.categories}
    by_email = counted.groupBy("site", "email", "report_time").agg(*[F.count_if(condition).alias(name) for name, condition in figures.items()])
    reported = by_email.join(roster_reach(employees, regions), ["site", "email"])
    by_name = reported.groupBy("report_time", "user_name").agg(*[F.sum(F.col(name) * F.col("times")).alias(name) for name in figures])
    return by_name.where("total_now != total_published").select(F.to_date("report_time").alias("report_month"), "user_name", *figures)


def subtotals(report: DataFrame, catalogue: Catalogue) -> DataFrame:
    """The report's total with subtotals by region, location and manager, told apart by ``level``."""
    numbers = ["total_count", *catalogue.count_columns()]
    counted = report.select(
        *ROSTER_ATTRIBUTES, F.lit(1).alias("people"), (F.col("total_count") > 0).cast("int").alias("active_people"), *numbers
    )
    figures = ["people", "active_people", *numbers]
    # A row that adds nothing gives the total a row even if nobody is in the report.
    nobody = report.sparkSession.range(1).select(
        *[F.lit(None).cast("string").alias(c) for c in ROSTER_ATTRIBUTES], *[F.lit(0).alias(c) for c in figures]
    )
    region, location, manager = F.col("region"), F.col("location"), F.col("manager")
    sets = [[], [region], [region, location], [region, location, manager]]
    summed = counted.unionByName(nobody).groupingSets(sets, region, location, manager).agg(
        F.grouping_id().alias("grouped"), *[F.sum(c).cast("long").alias(c) for c in figures]
    )
    # One bit for each of the three columns that a row does not group by.
    level = F.when(F.col("grouped") == 7, "total").when(F.col("grouped") == 3, "region").when(F.col("grouped") == 1, "location").otherwise("manager")
    return summed.select(level.alias("level"), "region", "location", "manager", *figures).where("level = 'total' or people > 0")
