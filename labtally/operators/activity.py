"""Activity over time: calendar months, cohorts, sessions and spikes.

Per-person time series are built from aggregated rows (one per person and
month), so windows over a person's history stay small even for a person who
makes a large share of all reservations.  Sessions are found without putting
one person's whole history into one task: times are cut into two-hour
buckets, each bucket is ordered on its own, and only one summary row per
bucket crosses bucket boundaries.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.functions.time import as_of_literal, days_between, month_start, to_epoch_micros, to_epoch_seconds
from labtally.operators.facts import counted_rows, counted_rows_in_window
from labtally.spec import Catalogue


def _month_index(month: F.Column) -> F.Column:
    return F.year(month) * 12 + F.month(month) - 1


def monthly_category_usage(reservations: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Counted rows and distinct emails per site, calendar month of start and category (null category is a group)."""
    return (
        counted_rows(reservations)
        .select("site", "email", month_start(F.col("start_ts")).alias("month"), catalogue.category_of(F.col("lab")).alias("category_key"))
        .groupBy("site", "month", "category_key")
        .agg(F.count(F.lit(1)).alias("reservations"), F.count_distinct("email").alias("distinct_emails"))
    )


def monthly_active_employees(reservations: DataFrame) -> DataFrame:
    """Distinct active emails and counted rows per site and calendar month of start."""
    return (
        counted_rows(reservations)
        .withColumn("month", month_start(F.col("start_ts")))
        .groupBy("site", "month")
        .agg(F.count_distinct("email").alias("active_emails"), F.count(F.lit(1)).alias("reservations"))
    )


def employee_activity_span(reservations: DataFrame) -> DataFrame:
    """First and last start, row count and distinct start dates per site and email, any VM."""
    return (
        reservations.where(F.col("email").isNotNull() & F.col("start_ts").isNotNull())
        .groupBy("site", "email")
        .agg(
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
            F.count(F.lit(1)).alias("reservations"),
            F.count_distinct(F.to_date("start_ts")).alias("active_days"),
        )
    )


def days_since_last_reservation(reservations: DataFrame, employees: DataFrame, as_of: datetime) -> DataFrame:
    """For every roster (site, email): latest start not after the report time and the calendar days since it."""
    t = as_of_literal(as_of)
    people = employees.where(F.col("email").isNotNull()).select("site", "email").distinct()
    last = (
        reservations.where(F.col("email").isNotNull() & (F.col("start_ts") <= t))
        .groupBy("site", "email")
        .agg(F.max("start_ts").alias("last_start"))
    )
    return people.join(last, ["site", "email"], "left").select(
        "site", "email", "last_start", days_between(t, F.col("last_start")).alias("days_since")
    )


def monthly_counts_by_email(reservations: DataFrame) -> DataFrame:
    """Counted rows per ``(site, email, month)`` for non-null emails."""
    return (
        counted_rows(reservations)
        .where(F.col("email").isNotNull())
        .withColumn("month", month_start(F.col("start_ts")))
        .groupBy("site", "email", "month")
        .agg(F.count(F.lit(1)).alias("reservations"))
        .withColumn("_m", _month_index(F.col("month")))
    )


def rolling_three_month_usage(reservations: DataFrame) -> DataFrame:
    """Counted rows per site, email and month, with the sum over that month and the two before it."""
    w = Window.partitionBy("site", "email").orderBy("_m").rangeBetween(-2, 0)
    return monthly_counts_by_email(reservations).select(
        "site", "email", "month", "reservations", F.sum("reservations").over(w).cast("long").alias("three_month")
    )


def usage_spike_detection(reservations: DataFrame, min_count: int = 5, factor: float = 3.0) -> DataFrame:
    """Months in which an email made at least ``min_count`` counted rows and more than ``factor`` times its average of the three months before."""
    w = Window.partitionBy("site", "email").orderBy("_m").rangeBetween(-3, -1)
    monthly = monthly_counts_by_email(reservations).withColumn(
        "prior_avg", F.coalesce(F.sum("reservations").over(w), F.lit(0)).cast("double") / F.lit(3.0)
    )
    return monthly.where(
        (F.col("reservations") >= min_count) & (F.col("reservations") > F.lit(factor) * F.col("prior_avg"))
    ).select("site", "email", "month", "reservations", "prior_avg")


def first_reservation_cohorts(reservations: DataFrame) -> DataFrame:
    """Emails grouped by the month of their first counted row, with how many are active each month after."""
    months = monthly_counts_by_email(reservations).select("site", "email", "month", "_m")
    first = months.groupBy("site", "email").agg(F.min("_m").alias("_c"), F.min("month").alias("cohort_month"))
    sizes = first.groupBy("site", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(first, ["site", "email"])
        .withColumn("months_since", (F.col("_m") - F.col("_c")).cast("int"))
        .groupBy("site", "cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_emails"))
    )
    return active.join(sizes, ["site", "cohort_month"]).select(
        "site", "cohort_month", "months_since", "active_emails", "cohort_size"
    )


def hourly_weekday_profile(reservations: DataFrame) -> DataFrame:
    """Counted rows per site, weekday (Monday 1 to Sunday 7) and hour of start, as stored."""
    return (
        counted_rows(reservations)
        .select(
            "site",
            (F.weekday(F.col("start_ts")) + 1).cast("int").alias("weekday"),
            F.hour("start_ts").cast("int").alias("hour"),
        )
        .groupBy("site", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("reservations"))
    )


def distinct_vms_per_employee(reservations: DataFrame, as_of: datetime, months: int) -> DataFrame:
    """Per site and email: counted rows in the window and the distinct VMs among them."""
    return (
        counted_rows_in_window(reservations, as_of, months)
        .where(F.col("email").isNotNull())
        .groupBy("site", "email")
        .agg(F.count(F.lit(1)).alias("reservations"), F.count_distinct("vm_name").alias("distinct_vms"))
    )


def top_k(df: DataFrame, group: list[str], order: list[F.Column], k: int, rank_name: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked 1..k.

    Candidates are first cut to ``k`` per group and hash bucket of the whole
    row, so a group holding most rows is ranked in many tasks; the final
    ranking sees at most ``k * salt_buckets`` rows per group.  The order must
    be total (end with a unique tie-breaker) for the result to be exact.
    """
    salt = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % F.lit(salt_buckets)
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
        .withColumn(rank_name, F.row_number().over(final).cast("int"))
        .where(F.col(rank_name) <= k)
        .drop("_salt", "_r")
    )


def top_labs_per_site(reservations: DataFrame, as_of: datetime, months: int, k: int = 5) -> DataFrame:
    """The ``k`` most reserved lab values per site in the window (ties by lab name)."""
    per_lab = (
        counted_rows_in_window(reservations, as_of, months)
        .where(F.col("lab").isNotNull())
        .groupBy("site", "lab")
        .agg(F.count(F.lit(1)).alias("reservations"))
    )
    ranked = top_k(per_lab, ["site"], [F.col("reservations").desc(), F.col("lab").asc()], k)
    return ranked.select("site", "rank", "lab", "reservations")


SESSION_GAP_SECONDS = 2 * 3600


def reservation_sessions(reservations: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per ``(site, email)``: a new one starts after a gap longer than
    ``gap_seconds`` between consecutive start times (equal times never split)."""
    known = F.col("email").isNotNull() & F.col("start_ts").isNotNull()
    times = reservations.where(known).select("site", "email", "start_ts", F.lit(1).alias("rows"))
    return sessions_from_times(times, gap_seconds)


def sessions_from_times(times: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions from start times with row counts (``site, email, start_ts, rows``).

    Two times in the same bucket of ``gap_seconds`` are always in one session, so
    one row for each bucket is enough to find where sessions start.
    """
    bucket = F.floor(to_epoch_seconds(F.col("start_ts")) / F.lit(gap_seconds))
    spans = times.groupBy("site", "email", bucket.alias("_bucket")).agg(
        F.min("start_ts").alias("_first"), F.max("start_ts").alias("_last"), F.sum("rows").alias("rows")
    )
    in_time = Window.partitionBy("site", "email").orderBy("_bucket")
    pause = to_epoch_micros(F.col("_first")) - to_epoch_micros(F.lag("_last").over(in_time))
    starts = F.when(pause.isNull() | (pause > gap_seconds * 1_000_000), F.col("_first"))
    placed = spans.withColumn("_starts", starts).withColumn("session_start", F.max("_starts").over(in_time))
    return placed.groupBy("site", "email", "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("rows").cast("long").alias("reservations")
    )
