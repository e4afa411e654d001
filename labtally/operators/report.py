"""The site usage report.

For every roster entry in the chosen regions the report gives trailing-window
reservation counts, in total and per category, and the all-time latest
reservation per category.  Reservations reach the roster by email but figures
are pooled by full name: namesakes share their activity, and a roster row
stored twice links every reservation twice.

Plan shape.  The fact table is scanned once and aggregated per
``(site, email)`` before any join: partial aggregation collapses even a
service account holding a large share of all rows, so the join that follows
works on one row per email rather than one row per reservation.  Per-email
figures then fan out to roster rows (with multiplicity), are re-aggregated per
``(site, full_name)``, and are attached to the distinct in-region roster rows.
Counts are re-aggregable sums and dates are maxima, so the two-level
aggregation gives exactly the figures of joining every reservation to the
roster first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.functions.time import in_window
from labtally.spec import Catalogue

KEY = ["site", "email"]


def counted_in_window(as_of: datetime, months: int) -> Column:
    """A reservation counts when it has a VM and starts inside the window."""
    return F.col("vm_name").isNotNull() & in_window(F.col("start_ts"), as_of, months)


def email_activity(
    reservations: DataFrame,
    catalogue: Catalogue,
    as_of: datetime,
    months: int,
    key: list[str] | None = None,
) -> DataFrame:
    """Per ``(site, email)``: counted rows in total and per category, and the
    latest start per category of all time.

    One scan of the facts, one aggregation; every category is a conditional
    aggregate, so the plan does not grow with the number of categories beyond
    its column count.
    """
    key = key or KEY
    counted = counted_in_window(as_of, months)
    cat = catalogue.category_of(F.col("lab"))
    facts = reservations.where(F.col("email").isNotNull()).select(
        *[F.col(k) for k in key],
        counted.alias("_counted"),
        cat.alias("_cat"),
        F.col("start_ts"),
    )
    aggs = [F.count(F.when(F.col("_counted"), F.lit(1))).alias("total_count")]
    for c in catalogue.categories:
        is_cat = F.col("_cat") == F.lit(c.key)
        aggs.append(F.count(F.when(F.col("_counted") & is_cat, F.lit(1))).alias(c.count_col))
        aggs.append(F.max(F.when(is_cat, F.col("start_ts"))).alias(c.last_col))
    return facts.groupBy(*key).agg(*aggs)


def figure_aggregates(catalogue: Catalogue) -> list[Column]:
    """Sum counts and take the latest date of already-aggregated figures."""
    aggs = [F.sum("total_count").cast("long").alias("total_count")]
    for c in catalogue.categories:
        aggs.append(F.sum(c.count_col).cast("long").alias(c.count_col))
        aggs.append(F.max(c.last_col).alias(c.last_col))
    return aggs


def figures_by_name(
    activity: DataFrame,
    roster: DataFrame,
    catalogue: Catalogue,
    name_col: str = "full_name",
    link_on: list[str] | None = None,
) -> DataFrame:
    """Pool per-email figures by ``(site, name)`` through every linking roster row.

    A roster row stored k times contributes its email's figures k times, as
    the report has always done.  A null name is its own group here; it never
    matches a report row.
    """
    link_on = link_on or KEY
    links = roster.select(*link_on, F.col(name_col).alias("_name")).join(activity, link_on, "inner")
    return links.groupBy("site", "_name").agg(*figure_aggregates(catalogue))


def zero_fill(report: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Missing counts become 0; missing dates stay null."""
    return report.fillna(0, subset=["total_count", *catalogue.count_columns()])


def region_rows(roster: DataFrame, regions: list[str], region: Column | None = None) -> DataFrame:
    """Distinct ``(site, full_name, manager, region, location)`` in the region set."""
    region = F.col("region") if region is None else region
    # Hash-partitioning on the join keys also satisfies the distinct, so the
    # later join by (site, full_name) needs no second shuffle.
    return (
        roster.where(region.isin(regions))
        .select("site", "full_name", "manager", "region", "location")
        .repartition("site", "full_name")
        .distinct()
    )


def usage_report(
    roster: DataFrame,
    reservations: DataFrame,
    catalogue: Catalogue,
    regions: list[str],
    as_of: datetime,
    months: int,
) -> DataFrame:
    """Usage report rows of every site present in the inputs, keyed by ``site``.

    Links never cross sites: both joins include ``site``.
    """
    activity = email_activity(reservations, catalogue, as_of, months)
    return report_from_activity(activity, roster, catalogue, regions)


def report_from_activity(
    activity: DataFrame, roster: DataFrame, catalogue: Catalogue, regions: list[str]
) -> DataFrame:
    """Site report rows from per-``(site, email)`` figures (see ``email_activity``)."""
    pooled = figures_by_name(activity, roster.where(F.col("email").isNotNull()), catalogue)
    rows = region_rows(roster, regions)
    joined = rows.join(
        pooled,
        (rows["site"] == pooled["site"]) & (rows["full_name"] == pooled["_name"]),
        "left",
    ).select(
        rows["site"],
        rows["full_name"].alias("user_name"),
        rows["manager"],
        rows["region"],
        rows["location"],
        *[pooled[c] for c in ["total_count", *catalogue.measure_columns()]],
    )
    return zero_fill(joined, catalogue).select("site", *catalogue.report_columns())


def email_usage_report(
    roster: DataFrame,
    reservations: DataFrame,
    catalogue: Catalogue,
    regions: list[str],
    as_of: datetime,
    months: int,
) -> DataFrame:
    """Usage report keyed by email: namesakes and repeated roster rows neither
    pool nor multiply.  One row per distinct in-region roster entry with an email."""
    activity = email_activity(reservations, catalogue, as_of, months)
    rows = (
        roster.where(F.col("email").isNotNull() & F.col("region").isin(regions))
        .select("site", "email", "full_name", "manager", "region", "location")
        .distinct()
    )
    joined = rows.join(activity, KEY, "left").select(
        "site",
        "email",
        F.col("full_name").alias("user_name"),
        "manager",
        "region",
        "location",
        "total_count",
        *catalogue.measure_columns(),
    )
    return zero_fill(joined, catalogue)


def case_insensitive_usage_report(
    roster: DataFrame,
    reservations: DataFrame,
    catalogue: Catalogue,
    regions: list[str],
    as_of: datetime,
    months: int,
) -> DataFrame:
    """The usage report with emails, names, lab names and regions compared by
    full Unicode case folding (white space and accents still count).

    Folding runs on reduced values only: facts are first aggregated per
    ``(site, email, lab)``, and the folded keys are computed on those rows and
    on the roster, never on every reservation.
    """
    from labtally.functions.text import casefold

    counted = counted_in_window(as_of, months)
    per_lab = (
        reservations.where(F.col("email").isNotNull())
        .groupBy("site", "email", "lab")
        .agg(
            F.count(F.when(counted, F.lit(1))).alias("_n"),
            F.max("start_ts").alias("_last"),
        )
        .withColumn("_email_fold", casefold(F.col("email")))
        .withColumn("_cat", _folded_catalogue(catalogue).category_of(casefold(F.col("lab"))))
    )
    aggs = [F.sum("_n").cast("long").alias("total_count")]
    for c in catalogue.categories:
        is_cat = F.col("_cat") == F.lit(c.key)
        aggs.append(F.sum(F.when(is_cat, F.col("_n")).otherwise(F.lit(0))).cast("long").alias(c.count_col))
        aggs.append(F.max(F.when(is_cat, F.col("_last"))).alias(c.last_col))
    activity = per_lab.groupBy("site", "_email_fold").agg(*aggs)

    linked_roster = (
        roster.where(F.col("email").isNotNull())
        .withColumn("_email_fold", casefold(F.col("email")))
        .withColumn("_name_fold", casefold(F.col("full_name")))
    )
    pooled = figures_by_name(
        activity, linked_roster, catalogue, name_col="_name_fold", link_on=["site", "_email_fold"]
    )
    folded_regions = sorted({r.casefold() for r in regions})
    rows = region_rows(roster, folded_regions, region=casefold(F.col("region")))
    rows = rows.withColumn("_name_fold", casefold(F.col("full_name")))
    joined = rows.join(
        pooled,
        (rows["site"] == pooled["site"]) & (rows["_name_fold"] == pooled["_name"]),
        "left",
    ).select(
        rows["site"],
        rows["full_name"].alias("user_name"),
        rows["manager"],
        rows["region"],
        rows["location"],
        *[pooled[c] for c in ["total_count", *catalogue.measure_columns()]],
    )
    return zero_fill(joined, catalogue).select("site", *catalogue.report_columns())


def _folded_catalogue(catalogue: Catalogue) -> Catalogue:
    from labtally.spec import Category

    return Catalogue(
        tuple(
            Category(c.key, c.number, c.label, tuple(sorted({n.casefold() for n in c.lab_names})))
            for c in catalogue.categories
        )
    )


def activity_at_times(
    reservations: DataFrame,
    catalogue: Catalogue,
    report_times: list[datetime],
    months: int,
) -> DataFrame:
    """``email_activity`` for several report times in two passes over the facts.

    Counted rows are expanded into only the report times whose window holds
    them (at most ``len(report_times)`` copies, usually far fewer) and
    aggregated per ``(site, email, report_time)``; all-time last dates do not
    depend on the report time and are aggregated once per ``(site, email)``.
    Returns the ``email_activity`` columns plus ``report_time``.
    """
    from labtally.functions.time import as_of_literal, subtract_months

    times = F.array(*[as_of_literal(t) for t in report_times])
    start = F.col("start_ts")
    holding = F.filter(times, lambda t: (start >= subtract_months(t, months)) & (start <= t))
    cat = catalogue.category_of(F.col("lab"))
    facts = reservations.where(F.col("email").isNotNull())
    counts = (
        facts.where(F.col("vm_name").isNotNull() & start.isNotNull())
        .select("site", "email", cat.alias("_cat"), F.explode(holding).alias("report_time"))
        .groupBy("site", "email", "report_time")
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            *[F.count(F.when(F.col("_cat") == F.lit(c.key), F.lit(1))).alias(c.count_col) for c in catalogue.categories],
        )
    )
    lasts = (
        facts.select("site", "email", cat.alias("_cat"), start)
        .groupBy("site", "email")
        .agg(*[F.max(F.when(F.col("_cat") == F.lit(c.key), start)).alias(c.last_col) for c in catalogue.categories])
        .select("*", F.explode(times).alias("report_time"))
    )
    joined = lasts.join(counts, ["site", "email", "report_time"], "left")
    return zero_fill(joined, catalogue).select(
        "site", "email", "report_time", "total_count", *catalogue.measure_columns()
    )
