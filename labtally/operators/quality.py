"""Data-quality analyses: what the report drops, pools, multiplies or misreads.

Each function explains one way the dirty inputs change the report: unmatched
emails, namesakes, repeated roster rows, people listed at several sites,
labs outside the catalogue, near-miss lab names, future and late rows,
missing VMs, and repeated extracts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.functions.text import normalise_label
from labtally.functions.time import as_of_literal, in_window, to_epoch_micros
from labtally.operators.report import counted_in_window
from labtally.spec import Catalogue

RESERVATION_COLS = ["reservation_id", "site", "email", "lab", "vm_name", "start_ts", "extracted_at"]
ROSTER_ALL = ["site", "email", "full_name", "manager", "region", "location"]


def _norm_email(c):
    return F.lower(F.trim(c))


def unmatched_reservations(reservations: DataFrame, employees: DataFrame) -> DataFrame:
    """Reservations whose email reaches no roster row at their own site, with why:
    ``null_email``, ``near_match`` (equal after trimming and lower-casing),
    ``on_other_site`` (listed exactly, but only at other sites) or ``not_on_roster``.

    Unmatched keys are found on distinct ``(site, email)`` pairs first; the
    facts then only meet that small key set, so matched traffic (including a
    hot shared account) is never shuffled against the roster.
    """
    emails = employees.where(F.col("email").isNotNull()).select("site", "email").distinct()
    fact_keys = reservations.where(F.col("email").isNotNull()).select("site", "email").distinct()
    missing = fact_keys.join(emails, ["site", "email"], "left_anti")
    near = emails.select("site", _norm_email(F.col("email")).alias("_norm")).distinct().withColumn("_near", F.lit(True))
    elsewhere = emails.select("email").distinct().withColumn("_elsewhere", F.lit(True))
    reasons = (
        missing.withColumn("_norm", _norm_email(F.col("email")))
        .join(near, ["site", "_norm"], "left")
        .join(elsewhere, ["email"], "left")
        .select(
            "site",
            "email",
            F.when(F.col("_near"), F.lit("near_match"))
            .when(F.col("_elsewhere"), F.lit("on_other_site"))
            .otherwise(F.lit("not_on_roster"))
            .alias("reason"),
        )
    )
    cols = ["reservation_id", "site", "email", "extracted_at", "start_ts"]
    keyed = reservations.where(F.col("email").isNotNull()).join(reasons, ["site", "email"], "inner").select(*cols, "reason")
    no_email = reservations.where(F.col("email").isNull()).select(*cols, F.lit("null_email").alias("reason"))
    return keyed.unionByName(no_email)


def namesake_groups(employees: DataFrame) -> DataFrame:
    """Names carried by two or more distinct emails at one site."""
    return (
        employees.where(F.col("full_name").isNotNull())
        .groupBy("site", "full_name")
        .agg(
            F.count_distinct("email").alias("distinct_emails"),
            F.count(F.lit(1)).alias("roster_rows"),
            F.count_distinct("region").alias("distinct_regions"),
        )
        .where(F.col("distinct_emails") >= 2)
    )


def duplicate_roster_rows(employees: DataFrame) -> DataFrame:
    """Roster rows stored more than once (nulls equal to nulls)."""
    return (
        employees.groupBy(*ROSTER_ALL)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _values_with_null(c: str):
    """Distinct values of a column with null counted as one more value."""
    return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("long")


def cross_site_attribute_conflicts(employees: DataFrame) -> DataFrame:
    """Emails listed at several sites and how many values each attribute takes."""
    attrs = ["full_name", "manager", "region", "location"]
    out = (
        employees.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count_distinct("site").alias("site_count"),
            *[_values_with_null(a).alias(f"{a}_values") for a in attrs],
        )
        .where(F.col("site_count") >= 2)
    )
    conflict = F.greatest(*[F.col(f"{a}_values") for a in attrs]) > 1
    return out.withColumn("conflict", conflict)


def unlisted_lab_usage(reservations: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Usage of lab values no category lists (null lab is one value)."""
    return (
        reservations.where(catalogue.category_of(F.col("lab")).isNull())
        .groupBy("lab")
        .agg(
            F.count(F.lit(1)).alias("reservation_rows"),
            F.count_distinct("email").alias("distinct_emails"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
        )
    )


def lab_name_variants(reservations: DataFrame, catalogue_frame: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Lab values that miss the catalogue only by case, spacing, dash style or
    Unicode form, with the one catalogue name they resemble.

    Rows are counted per lab value first; normalisation then runs on the
    distinct values only, and on the catalogue.
    """
    per_lab = (
        reservations.where(F.col("lab").isNotNull() & catalogue.category_of(F.col("lab")).isNull())
        .groupBy("lab")
        .agg(F.count(F.lit(1)).alias("reservation_rows"))
        .withColumn("_norm", normalise_label(F.col("lab")))
    )
    names = catalogue_frame.select("lab_name", "category_key").withColumn("_norm", normalise_label(F.col("lab_name")))
    unique_norms = names.groupBy("_norm").agg(
        F.count(F.lit(1)).alias("_n"), F.min("lab_name").alias("lab_name"), F.min("category_key").alias("category_key")
    ).where(F.col("_n") == 1)
    return per_lab.join(unique_norms, ["_norm"], "inner").select("lab", "lab_name", "category_key", "reservation_rows")


def _whole_seconds_between(earlier, later):
    return F.floor((to_epoch_micros(later) - to_epoch_micros(earlier)) / F.lit(1_000_000)).cast("long")


def future_dated_reservations(reservations: DataFrame, as_of: datetime) -> DataFrame:
    """Rows starting after the report time, with whole days ahead."""
    t = as_of_literal(as_of)
    days = F.floor((to_epoch_micros(F.col("start_ts")) - to_epoch_micros(t)) / F.lit(86_400_000_000)).cast("long")
    return reservations.where(F.col("start_ts") > t).select(*RESERVATION_COLS, days.alias("days_ahead"))


def null_vm_reservations(reservations: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Per site and category, rows without a VM and their share."""
    return (
        reservations.select("site", catalogue.category_of(F.col("lab")).alias("category_key"), "vm_name")
        .groupBy("site", "category_key")
        .agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.count(F.when(F.col("vm_name").isNull(), F.lit(1))).alias("rows_null_vm"),
        )
        .withColumn("null_share", F.col("rows_null_vm") / F.col("rows_total"))
    )


def reservation_dedupe_latest(reservations: DataFrame) -> DataFrame:
    """Latest version of every ``(site, reservation_id)``, with version and copy counts.

    An aggregation rather than a window: partial aggregation collapses the
    copies of one reservation map-side, so even a reservation delivered a
    huge number of times never gathers its rows in one task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in ["email", "lab", "vm_name", "start_ts"]]), F.col("extracted_at"))
    return (
        reservations.groupBy("site", "reservation_id")
        .agg(
            latest.alias("_row"),
            F.max("extracted_at").alias("extracted_at"),
            F.count_distinct("extracted_at").alias("versions"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            "reservation_id",
            "site",
            "_row.email",
            "_row.lab",
            "_row.vm_name",
            "_row.start_ts",
            "extracted_at",
            "versions",
            "copies",
        )
    )


def late_arriving_reservations(reservations: DataFrame, threshold_hours: int = 48) -> DataFrame:
    """Rows extracted more than the threshold after they started."""
    delay_us = to_epoch_micros(F.col("extracted_at")) - to_epoch_micros(F.col("start_ts"))
    return reservations.where(
        F.col("start_ts").isNotNull() & (delay_us > F.lit(threshold_hours * 3600 * 1_000_000))
    ).select(
        "reservation_id",
        "site",
        "start_ts",
        "extracted_at",
        _whole_seconds_between(F.col("start_ts"), F.col("extracted_at")).alias("delay_seconds"),
    )


def inactive_employees(
    reservations: DataFrame, employees: DataFrame, regions: list[str], as_of: datetime, months: int
) -> DataFrame:
    """In-region roster entries with no counted reservation in the window,
    with their latest reservation of any time."""
    counted = counted_in_window(as_of, months)
    per_email = (
        reservations.where(F.col("email").isNotNull())
        .groupBy("site", "email")
        .agg(F.count(F.when(counted, F.lit(1))).alias("_counted"), F.max("start_ts").alias("last_start"))
    )
    rows = employees.where(F.col("email").isNotNull() & F.col("region").isin(regions)).select(*ROSTER_ALL).distinct()
    return (
        rows.join(per_email, ["site", "email"], "left")
        .where(F.coalesce(F.col("_counted"), F.lit(0)) == 0)
        .select(*ROSTER_ALL, "last_start")
    )


_BLANK = r"(?U)^\s*$"


def roster_validation(employees: DataFrame) -> DataFrame:
    """Every roster row with ``problem``: ``missing_email``, ``missing_name`` or null."""
    problem = (
        F.when(F.col("email").isNull() | F.col("email").rlike(_BLANK), F.lit("missing_email"))
        .when(F.col("full_name").isNull() | F.col("full_name").rlike(_BLANK), F.lit("missing_name"))
    )
    return employees.select(*ROSTER_ALL, problem.alias("problem"))


def site_usage_summary(
    reservations: DataFrame, employees: DataFrame, regions: list[str], as_of: datetime, months: int
) -> DataFrame:
    """Per site: roster size, in-region people, counted reservations, active
    people and the share of counted rows that reach the roster."""
    emails = employees.where(F.col("email").isNotNull()).groupBy("site", "email").agg(
        F.max(F.col("region").isin(regions).cast("int")).alias("_in_region")
    )
    roster_side = emails.groupBy("site").agg(
        F.count(F.lit(1)).alias("roster_emails"),
        F.sum("_in_region").cast("long").alias("in_region_emails"),
    )
    counted = counted_in_window(as_of, months)
    per_email = (
        reservations.where(counted)
        .groupBy("site", "email")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(emails.select("site", "email", F.lit(1).alias("_matched")), ["site", "email"], "left")
    )
    fact_side = per_email.groupBy("site").agg(
        F.sum("_n").cast("long").alias("reservations"),
        F.count("email").alias("active_emails"),
        F.sum(F.when(F.col("_matched") == 1, F.col("_n")).otherwise(F.lit(0))).cast("long").alias("_matched_rows"),
    )
    sites = (
        employees.select("site")
        .unionByName(reservations.select("site"))
        .where(F.col("site").isNotNull())
        .distinct()
    )
    out = sites.join(roster_side, ["site"], "left").join(fact_side, ["site"], "left")
    return out.select(
        "site",
        F.coalesce("roster_emails", F.lit(0)).cast("long").alias("roster_emails"),
        F.coalesce("in_region_emails", F.lit(0)).cast("long").alias("in_region_emails"),
        F.coalesce("reservations", F.lit(0)).cast("long").alias("reservations"),
        F.coalesce("active_emails", F.lit(0)).cast("long").alias("active_emails"),
        F.when(F.coalesce("reservations", F.lit(0)) > 0, F.col("_matched_rows") / F.col("reservations")).alias(
            "matched_share"
        ),
    )


def vm_usage_summary(reservations: DataFrame) -> DataFrame:
    """Per VM: rows, people, period and labs."""
    return (
        reservations.where(F.col("vm_name").isNotNull())
        .groupBy("site", "vm_name")
        .agg(
            F.count(F.lit(1)).alias("reservations"),
            F.count_distinct("email").alias("distinct_emails"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
            F.count_distinct("lab").alias("distinct_labs"),
        )
    )


def catalog_lab_usage(
    reservations: DataFrame, catalogue_frame: DataFrame, catalogue: Catalogue, as_of: datetime, months: int
) -> DataFrame:
    """Use of every catalogue lab name, including names nobody reserved."""
    names = sorted({n for c in catalogue.categories for n in c.lab_names})
    counted = F.col("vm_name").isNotNull() & in_window(F.col("start_ts"), as_of, months)
    per_lab = (
        reservations.where(F.col("lab").isin(names))
        .groupBy("lab")
        .agg(
            F.count(F.lit(1)).alias("all_time_rows"),
            F.count(F.when(counted, F.lit(1))).alias("window_rows"),
            F.max("start_ts").alias("last_start"),
        )
    )
    return catalogue_frame.select("lab_name", "category_key").join(
        per_lab, catalogue_frame["lab_name"] == per_lab["lab"], "left"
    ).select(
        "lab_name",
        "category_key",
        F.coalesce("all_time_rows", F.lit(0)).cast("long").alias("all_time_rows"),
        F.coalesce("window_rows", F.lit(0)).cast("long").alias("window_rows"),
        "last_start",
    )


def export_trend_by_site(parsed_exports: DataFrame) -> DataFrame:
    """Per stored export: distinct lines, valid lines, their reservations,
    active lines and distinct names (from ``parse_exports`` output)."""
    valid = F.col("problem").isNull()
    return parsed_exports.groupBy("site", "exported_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, F.lit(1))).alias("valid_lines"),
        F.coalesce(F.sum(F.when(valid, F.col("total_count"))), F.lit(0)).cast("long").alias("total_count"),
        F.count(F.when(valid & (F.col("total_count") > 0), F.lit(1))).alias("active_lines"),
        F.count_distinct(F.when(valid, F.col("user_name"))).alias("distinct_names"),
    )
