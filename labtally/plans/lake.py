"""Jobs that land data in lake tables: site extracts, validated rosters,
typed stored reports, the monthly report history, and source-side reports."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtally.operators.merge import consolidate
from labtally.operators.quality import roster_validation as flag_roster
from labtally.operators.report import activity_at_times, report_from_activity
from labtally.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL, default_site, resolve
from labtally.plans.quality import ROSTER_VALIDATION_SQL
from labtally.plans.reports import (
    MULTI_SITE_USAGE_REPORT_SQL,
    SITE_USAGE_REPORT_SQL,
    STORED_REPORT_INGEST_SQL,
    multi_site_usage_report,
)
from labtally.session import new_run_dir
from labtally.sinks.commits import path_exists
from labtally.sinks.state import MonthlyHistory
from labtally.sources.exports import parse_exports
from labtally.sources.jdbc import read_jdbc_query
from labtally.sources.pushdown import site_report_statement
from labtally.sources.sites import LakeSite
from labtally.sources.tables import read_table
from labtally.spec import (
    DEFAULT_MONTHS,
    DEFAULT_PRESET,
    EMPLOYEES_SCHEMA,
    RESERVATIONS_SCHEMA,
    Catalogue,
)


def extract_site(spark: SparkSession, source, lake_dir: str) -> None:
    """Copy one site's roster and reservations into lake tables partitioned by site.

    ``source`` is a ``JdbcSite`` (parallel id-range reads, null ids included)
    or a ``LakeSite``.  Rows are kept exactly as stored.  A site already in the
    lake is refused rather than overwritten; extract into a new folder instead.
    """
    for table in ("employees", "reservations"):
        if path_exists(spark, f"{lake_dir}/{table}/site={source.name}"):
            raise FileExistsError(f"site {source.name} is already extracted into {lake_dir}/{table}")
    employees, reservations = source.read(spark)
    employees.write.mode("append").partitionBy("site").parquet(f"{lake_dir}/employees")
    reservations.write.mode("append").partitionBy("site").parquet(f"{lake_dir}/reservations")


def read_lake_table(spark: SparkSession, lake_dir: str, table: str, site: str | None = None) -> DataFrame:
    """A table written by ``extract_site``, optionally one site (pruned to that folder)."""
    schema = {"employees": EMPLOYEES_SCHEMA, "reservations": RESERVATIONS_SCHEMA}[table]
    df = spark.read.schema(schema).parquet(f"{lake_dir}/{table}").select(*schema.fieldNames())
    return df if site is None else df.where(F.col("site") == F.lit(site))


def site_database_extract(
    spark: SparkSession, tables_dir: str, site: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Extract one site into lake tables and return its reservations copy."""
    site = site if site is not None else default_site(read_table(spark, tables_dir, "employees"))
    lake_dir = lake_dir or new_run_dir(spark, "site-extract")
    extract_site(spark, LakeSite(site, tables_dir), lake_dir)
    return read_lake_table(spark, lake_dir, "reservations", site)


def split_roster(spark: SparkSession, employees: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write usable roster rows to ``clean`` and the rest, with their problem,
    to ``quarantine``.  Returns both table paths."""
    flagged = flag_roster(employees)
    clean, quarantine = f"{output_dir}/clean", f"{output_dir}/quarantine"
    flagged.where(F.col("problem").isNull()).drop("problem").write.parquet(clean)
    flagged.where(F.col("problem").isNotNull()).write.parquet(quarantine)
    return clean, quarantine


def roster_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the roster into clean and quarantined tables; return every row with its problem."""
    output_dir = output_dir or new_run_dir(spark, "roster-validation")
    clean, quarantine = split_roster(spark, read_table(spark, tables_dir, "employees"), output_dir)
    clean_rows = spark.read.schema(EMPLOYEES_SCHEMA).parquet(clean).withColumn("problem", F.lit(None).cast("string"))
    bad_rows = spark.read.parquet(quarantine)
    return clean_rows.unionByName(bad_rows)


def ingest_stored_reports(spark: SparkSession, exports: DataFrame, catalogue: Catalogue, output_dir: str) -> tuple[str, str]:
    """Write valid export lines as a typed table and invalid ones, with their
    key and reason, to a quarantine table.  Returns both paths."""
    parsed = parse_exports(exports, catalogue)
    typed, quarantine = f"{output_dir}/typed", f"{output_dir}/quarantine"
    parsed.where(F.col("problem").isNull()).drop("problem").write.partitionBy("site").parquet(typed)
    parsed.where(F.col("problem").isNotNull()).select("site", "exported_at", "line_no", F.col("problem").alias("reason")).write.parquet(quarantine)
    return typed, quarantine


def stored_report_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest every stored export into typed and quarantine tables; return the typed rows."""
    catalogue = Catalogue.from_frame(read_table(spark, tables_dir, "lab_catalog"))
    output_dir = output_dir or new_run_dir(spark, "stored-reports")
    typed, _ = ingest_stored_reports(spark, read_table(spark, tables_dir, "site_report_exports"), catalogue, output_dir)
    # The declared schema keeps site names text and reads a table without rows.
    schema = parse_exports(read_table(spark, tables_dir, "site_report_exports"), catalogue).drop("problem").schema
    return spark.read.schema(schema).parquet(typed).select(*schema.fieldNames())


def month_starts(first: date, last: date) -> list[date]:
    """First days of every month from ``first`` to ``last``, inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Months of the packaged backfill: the half year up to the report time.
BACKFILL_FIRST = date(2025, 3, 1)
BACKFILL_LAST = date(2025, 8, 1)


def backfill_monthly_reports(
    spark: SparkSession,
    tables_dir: str,
    history_dir: str,
    first: date,
    last: date,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
    rerun: set[date] | None = None,
) -> MonthlyHistory:
    """Build the consolidated report as of each month start from ``first`` to
    ``last`` into the history.  Months already complete are skipped unless
    listed in ``rerun``; a stopped run picks up at the first incomplete month.

    Per-email figures of all pending months come from one pass over the
    facts and are staged under the history folder; each month's report is then
    built from that small table and committed on its own.
    """
    history = MonthlyHistory(spark, history_dir)
    done = history.completed_months()
    pending = [m for m in month_starts(first, last) if m not in done or m in (rerun or set())]
    if not pending:
        return history
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    times = [datetime(m.year, m.month, 1) for m in pending]
    staged = f"{history_dir}/_staging/activity-{uuid.uuid4().hex}"
    (
        activity_at_times(inputs.reservations, catalogue, times, months)
        .withColumn("report_month", F.to_date("report_time"))
        .drop("report_time")
        .write.partitionBy("report_month")
        .parquet(staged)
    )
    activity = spark.read.parquet(staged)
    for month in pending:
        month_activity = activity.where(F.col("report_month") == F.lit(month.isoformat()).cast("date")).drop("report_month")
        sites = report_from_activity(month_activity, inputs.employees, catalogue, regions)
        history.write_month(month, consolidate([sites.drop("site")], catalogue))
    _remove_own_folder(spark, staged)
    return history


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this run created (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def monthly_report_backfill(
    spark: SparkSession,
    tables_dir: str,
    history_dir: str | None = None,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """The monthly report history after backfilling ``first`` to ``last``."""
    history_dir = history_dir or new_run_dir(spark, "monthly-history")
    history = backfill_monthly_reports(spark, tables_dir, history_dir, first, last, months, preset)
    schema = multi_site_usage_report(spark, tables_dir).schema
    rows = history.read(T.StructType([*schema.fields, T.StructField("report_month", T.DateType())]))
    return rows.select("report_month", *schema.fieldNames())


def site_report_at_source(
    spark: SparkSession,
    tables_dir: str,
    site: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """One site's report computed by the site database itself.

    With ``jdbc_url`` the statement runs in that database and only report rows
    are transferred.  Without it, the lake copy of the site's two tables stands
    in for the database and Spark SQL runs the same statement text.
    """
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    site = site if site is not None else default_site(inputs.employees)
    if jdbc_url:
        statement = site_report_statement(catalogue, regions, as_of, months)
        rows = read_jdbc_query(spark, jdbc_url, statement, jdbc_properties or {})
    else:
        suffix = uuid.uuid4().hex
        emp, res = f"site_employees_{suffix}", f"site_reservations_{suffix}"
        one = inputs.for_site(site)
        one.employees.createOrReplaceTempView(emp)
        one.reservations.createOrReplaceTempView(res)
        rows = spark.sql(site_report_statement(catalogue, regions, as_of, months, emp, res))
    casts = [F.col(c).cast("string").alias(c) for c in ["user_name", "manager", "region", "location"]]
    casts.append(F.col("total_count").cast("long").alias("total_count"))
    for c in catalogue.categories:
        casts.append(F.col(c.count_col).cast("long").alias(c.count_col))
        casts.append(F.col(c.last_col).cast("timestamp_ntz").alias(c.last_col))
    return rows.select(*casts)


SITE_DATABASE_EXTRACT_SQL = "SELECT * FROM reservations WHERE site = (SELECT min(site) FROM employees)"

SITE_REPORT_AT_SOURCE_SQL = SITE_USAGE_REPORT_SQL

ROSTER_VALIDATION_SQL = ROSTER_VALIDATION_SQL

STORED_REPORT_INGEST_SQL = STORED_REPORT_INGEST_SQL

_MONTH_REPORT = MULTI_SITE_USAGE_REPORT_SQL.replace("ORDER BY total_count DESC, user_name", "")

MONTHLY_REPORT_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{m.isoformat()}' AS report_month, * FROM ("
    + _MONTH_REPORT.replace(REPORT_AS_OF_SQL, f"TIMESTAMP '{m.isoformat()} 00:00:00'")
    + ")"
    for m in month_starts(BACKFILL_FIRST, BACKFILL_LAST)
)


def history_changes(history: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Per person and report month of a monthly history: the change in the
    total and in each category count since that person's previous report month
    in the history (null for a person's first month).

    The window holds one person's months, a handful of rows, never a large group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("user_name").orderBy("report_month")
    cols = ["total_count", *catalogue.count_columns()]
    return history.select(
        "report_month",
        "user_name",
        F.lag("report_month").over(w).alias("previous_month"),
        *[F.col(c) for c in cols],
        *[(F.col(c) - F.lag(c).over(w)).alias(c.replace("_count", "_change")) for c in cols],
    )


def report_history_changes(
    spark: SparkSession,
    tables_dir: str,
    history_dir: str | None = None,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill the monthly history, then report each person's month-to-month changes."""
    history = monthly_report_backfill(spark, tables_dir, history_dir, first, last)
    catalogue = Catalogue.from_frame(read_table(spark, tables_dir, "lab_catalog"))
    return history_changes(history, catalogue)


def _history_changes_sql() -> str:
    from labtally.plans.common import CATEGORY_KEYS

    cols = ["total_count", *[f"{k}_count" for k in CATEGORY_KEYS]]
    w = "OVER (PARTITION BY user_name ORDER BY report_month)"
    values = ", ".join(cols)
    changes = ", ".join(f"{c} - lag({c}) {w} AS {c.replace('_count', '_change')}" for c in cols)
    return f"""SELECT report_month, user_name, lag(report_month) {w} AS previous_month, {values}, {changes}
FROM ({MONTHLY_REPORT_BACKFILL_SQL})"""


REPORT_HISTORY_CHANGES_SQL = _history_changes_sql()
