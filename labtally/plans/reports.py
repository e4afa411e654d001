"""The usage report jobs: one site, all sites, stored exports, and both combined."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.operators.merge import consolidate
from labtally.operators.report import (
    case_insensitive_usage_report,
    email_usage_report,
    usage_report,
)
from labtally.plans.common import (
    REPORT_AS_OF,
    REPORT_AS_OF_SQL,
    default_site,
    per_category,
    resolve,
)
from labtally.sources.exports import latest_exports, parse_exports, valid_export_rows
from labtally.sources.sites import read_sites
from labtally.sources.tables import read_table
from labtally.spec import DEFAULT_MONTHS, DEFAULT_PRESET, Catalogue, preset_regions


def site_usage_report(
    spark: SparkSession,
    tables_dir: str,
    site: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """One site's usage report: per in-region roster row, name-pooled counts of
    in-window reservations with a VM, in total and per category, and the
    all-time latest reservation per category.  ``site`` defaults to the
    roster's first site."""
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    site = site if site is not None else default_site(inputs.employees)
    one = inputs.for_site(site)
    report = usage_report(one.employees, one.reservations, catalogue, regions, as_of, months)
    return report.drop("site")


def all_site_reports(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> tuple[DataFrame, Catalogue]:
    """Every site's report in one plan, keyed by ``site``."""
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    report = usage_report(inputs.employees, inputs.reservations, catalogue, regions, as_of, months)
    return report, catalogue


def multi_site_usage_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
    include_region: bool = True,
) -> DataFrame:
    """The consolidated report over every site in the roster, sorted by total.

    All sites share one report time and one plan: the site reports are
    computed together with ``site`` in every key, then merged by user name.
    """
    report, catalogue = all_site_reports(spark, tables_dir, as_of, months, preset)
    return consolidate([report.drop("site")], catalogue, include_region)


def consolidated_report_from_sites(
    spark: SparkSession,
    sites: list,
    lab_catalog: DataFrame,
    region_presets: DataFrame,
    as_of: datetime,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
    include_region: bool = True,
) -> DataFrame:
    """The consolidated report over an explicit list of site sources.

    ``sites`` holds ``LakeSite`` or ``JdbcSite`` entries (or anything with a
    ``name`` and ``read(spark)``).  A failed site read fails the job; an empty
    site adds nothing.  One ``as_of`` applies to every site.
    """
    employees, reservations = read_sites(spark, sites)
    catalogue = Catalogue.from_frame(lab_catalog)
    regions = preset_regions(region_presets, preset)
    report = usage_report(employees, reservations, catalogue, regions, as_of, months)
    return consolidate([report.drop("site")], catalogue, include_region)


def stored_site_reports(spark: SparkSession, tables_dir: str, catalogue: Catalogue) -> DataFrame:
    """Valid lines of each remote site's latest export, typed as report rows."""
    exports = latest_exports(read_table(spark, tables_dir, "site_report_exports"))
    return valid_export_rows(parse_exports(exports, catalogue))


def merge_site_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest stored export of every remote site into one report."""
    catalogue = Catalogue.from_frame(read_table(spark, tables_dir, "lab_catalog"))
    rows = stored_site_reports(spark, tables_dir, catalogue)
    return consolidate([rows], catalogue)


def combined_usage_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """Database sites' computed reports plus remote sites' latest exports,
    merged by user name and sorted by total."""
    computed, catalogue = all_site_reports(spark, tables_dir, as_of, months, preset)
    stored = stored_site_reports(spark, tables_dir, catalogue)
    return consolidate([computed.drop("site"), stored], catalogue)


def stored_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid distinct line of every stored export, typed, with its key."""
    catalogue = Catalogue.from_frame(read_table(spark, tables_dir, "lab_catalog"))
    parsed = parse_exports(read_table(spark, tables_dir, "site_report_exports"), catalogue)
    return valid_export_rows(parsed)


def stored_report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid export lines with their key and the reason they were set aside."""
    catalogue = Catalogue.from_frame(read_table(spark, tables_dir, "lab_catalog"))
    parsed = parse_exports(read_table(spark, tables_dir, "site_report_exports"), catalogue)
    return parsed.where(F.col("problem").isNotNull()).select("site", "exported_at", "line_no", "problem")


def site_usage_report_by_email(
    spark: SparkSession,
    tables_dir: str,
    site: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """One site's report keyed by email, so namesakes neither pool nor multiply."""
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    site = site if site is not None else default_site(inputs.employees)
    one = inputs.for_site(site)
    return email_usage_report(one.employees, one.reservations, catalogue, regions, as_of, months).drop("site")


def site_usage_report_case_insensitive(
    spark: SparkSession,
    tables_dir: str,
    site: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """One site's report with emails, names, labs and regions matched by case folding."""
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    site = site if site is not None else default_site(inputs.employees)
    one = inputs.for_site(site)
    report = case_insensitive_usage_report(one.employees, one.reservations, catalogue, regions, as_of, months)
    return report.drop("site")


# ---------------------------------------------------------------------------
# Check queries in plain SQL over tables named like the inputs.

_WINDOW = f"""params AS (
  SELECT {REPORT_AS_OF_SQL} - INTERVAL 6 MONTH AS lo, {REPORT_AS_OF_SQL} AS hi,
         (SELECT min(site) FROM employees) AS first_site
)"""

_IN_REGION = "region IN (SELECT region FROM region_presets WHERE preset_code = 3)"

_SITE_REPORTS = f"""{_WINDOW},
links AS (
  SELECT e.site, e.full_name, r.start_ts, c.category_key,
         (r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi) AS counted
  FROM reservations r
  JOIN employees e ON r.site = e.site AND r.email = e.email
  LEFT JOIN lab_catalog c ON r.lab = c.lab_name
  CROSS JOIN params p
),
figures AS (
  SELECT site, full_name,
       count(*) FILTER (WHERE counted) AS total_count,
       {per_category("count(*) FILTER (WHERE counted AND category_key = '{k}') AS {k}_count, max(start_ts) FILTER (WHERE category_key = '{k}') AS {k}_last")}
  FROM links GROUP BY site, full_name
),
report_rows AS (
  SELECT DISTINCT site, full_name, manager, region, location FROM employees WHERE {_IN_REGION}
),
site_reports AS (
  SELECT r.site, r.full_name AS user_name, r.manager, r.region, r.location,
       coalesce(f.total_count, 0) AS total_count,
       {per_category("coalesce(f.{k}_count, 0) AS {k}_count, f.{k}_last")}
  FROM report_rows r LEFT JOIN figures f ON r.site = f.site AND r.full_name = f.full_name
)"""

_MERGE_SELECT = f"""SELECT user_name, max(manager) AS manager, max(region) AS region, max(location) AS location,
       CAST(sum(total_count) AS BIGINT) AS total_count,
       {per_category("CAST(sum({k}_count) AS BIGINT) AS {k}_count, max({k}_last) AS {k}_last")}"""

SITE_USAGE_REPORT_SQL = f"""WITH {_SITE_REPORTS}
SELECT user_name, manager, region, location, total_count,
       {per_category("{k}_count, {k}_last")}
FROM site_reports WHERE site = (SELECT first_site FROM params)"""

MULTI_SITE_USAGE_REPORT_SQL = f"""WITH {_SITE_REPORTS}
{_MERGE_SELECT}
FROM site_reports WHERE user_name IS NOT NULL
GROUP BY user_name
ORDER BY total_count DESC, user_name"""

_EXPORT_LINES = f"""latest AS (
  SELECT site, max(exported_at) AS exported_at FROM site_report_exports GROUP BY site
),
lines AS (
  SELECT DISTINCT ON (x.site, x.exported_at, x.line_no) x.*
  FROM site_report_exports x
),
typed AS (
  SELECT site, exported_at, line_no, len(fields) AS width,
         fields[1] AS user_name, fields[2] AS manager, fields[3] AS region, fields[4] AS location,
         fields[5] AS total_raw,
         {per_category("fields[{cnt}] AS {k}_raw, fields[{dt}] AS {k}_date_raw")}
  FROM lines
),
checked AS (
  SELECT *,
    width = 25
    AND regexp_full_match(coalesce(total_raw, ''), '[0-9]+')
    AND {per_category("regexp_full_match(coalesce({k}_raw, ''), '[0-9]+')", sep=" AND ")}
    AND {per_category("(coalesce({k}_date_raw, '') = '' OR (regexp_full_match({k}_date_raw, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND try_strptime({k}_date_raw, '%Y/%m/%d %H:%M:%S') IS NOT NULL))", sep=" AND ")} AS valid
  FROM typed
),
valid_lines AS (
  SELECT site, exported_at, line_no, user_name, manager, region, location,
         CAST(total_raw AS BIGINT) AS total_count,
         {per_category("CAST({k}_raw AS BIGINT) AS {k}_count, CAST(try_strptime(nullif({k}_date_raw, ''), '%Y/%m/%d %H:%M:%S') AS TIMESTAMP) AS {k}_last")}
  FROM checked WHERE valid
)"""

STORED_REPORT_INGEST_SQL = f"""WITH {_EXPORT_LINES}
SELECT * FROM valid_lines"""

MERGE_SITE_REPORTS_SQL = f"""WITH {_EXPORT_LINES}
{_MERGE_SELECT}
FROM valid_lines v
WHERE user_name IS NOT NULL
  AND (site, exported_at) IN (SELECT (site, exported_at) FROM latest)
GROUP BY user_name
ORDER BY total_count DESC, user_name"""

COMBINED_USAGE_REPORT_SQL = f"""WITH {_SITE_REPORTS},
{_EXPORT_LINES},
stacked AS (
  SELECT user_name, manager, region, location, total_count, {per_category("{k}_count, {k}_last", sep=", ")}
  FROM site_reports
  UNION ALL
  SELECT user_name, manager, region, location, total_count, {per_category("{k}_count, {k}_last", sep=", ")}
  FROM valid_lines WHERE (site, exported_at) IN (SELECT (site, exported_at) FROM latest)
)
{_MERGE_SELECT}
FROM stacked WHERE user_name IS NOT NULL
GROUP BY user_name
ORDER BY total_count DESC, user_name"""

SITE_USAGE_REPORT_BY_EMAIL_SQL = f"""WITH {_WINDOW},
facts AS (
  SELECT r.site, r.email, r.start_ts, c.category_key,
         (r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi) AS counted
  FROM reservations r LEFT JOIN lab_catalog c ON r.lab = c.lab_name CROSS JOIN params p
  WHERE r.email IS NOT NULL AND r.site = p.first_site
),
figures AS (
  SELECT email, count(*) FILTER (WHERE counted) AS total_count,
       {per_category("count(*) FILTER (WHERE counted AND category_key = '{k}') AS {k}_count, max(start_ts) FILTER (WHERE category_key = '{k}') AS {k}_last")}
  FROM facts GROUP BY email
),
report_rows AS (
  SELECT DISTINCT email, full_name, manager, region, location FROM employees
  WHERE email IS NOT NULL AND {_IN_REGION} AND site = (SELECT first_site FROM params)
)
SELECT r.email, r.full_name AS user_name, r.manager, r.region, r.location,
       coalesce(f.total_count, 0) AS total_count,
       {per_category("coalesce(f.{k}_count, 0) AS {k}_count, f.{k}_last")}
FROM report_rows r LEFT JOIN figures f ON r.email = f.email"""


def consolidated_report_without_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated report with the region column left out."""
    return multi_site_usage_report(spark, tables_dir, include_region=False)


def report_display_headers(spark: SparkSession, tables_dir: str, include_region: bool = True) -> DataFrame:
    """Position (from 1) and display label of every column of the consolidated CSV.

    Labels repeat (every date column reads ``Last Reservation``), so they are
    returned as rows rather than as column names.
    """
    catalogue = Catalogue.from_frame(read_table(spark, tables_dir, "lab_catalog"))
    labels = catalogue.display_headers(include_region)
    return spark.createDataFrame(list(enumerate(labels, start=1)), "position int, label string")


CONSOLIDATED_REPORT_WITHOUT_REGION_SQL = f"""SELECT * EXCLUDE (region) FROM ({MULTI_SITE_USAGE_REPORT_SQL})"""

STORED_REPORT_QUARANTINE_SQL = f"""WITH {_EXPORT_LINES}
SELECT site, exported_at, line_no,
  CASE WHEN width IS DISTINCT FROM 25 THEN 'field_count'
       WHEN NOT (regexp_full_match(coalesce(total_raw, ''), '[0-9]+')
                 AND {per_category("regexp_full_match(coalesce({k}_raw, ''), '[0-9]+')", sep=" AND ")}) THEN 'bad_count'
       ELSE 'bad_date' END AS problem
FROM checked WHERE NOT valid"""


def current_state_usage_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """The consolidated report over the current state of the reservations:
    only the latest extracted version of each ``(site, reservation_id)``, so
    repeated extracts and superseded versions no longer add to the counts."""
    from labtally.sinks.state import latest_rows

    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    current = latest_rows(inputs.reservations)
    report = usage_report(inputs.employees, current, catalogue, regions, as_of, months)
    return consolidate([report.drop("site")], catalogue)


def export_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored export and reason, how many distinct lines were set aside."""
    return (
        stored_report_quarantine(spark, tables_dir)
        .groupBy("site", "exported_at", "problem")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


CURRENT_STATE_USAGE_REPORT_SQL = MULTI_SITE_USAGE_REPORT_SQL.replace(
    "FROM reservations r",
    "FROM (SELECT * FROM reservations QUALIFY row_number() OVER "
    "(PARTITION BY site, reservation_id ORDER BY extracted_at DESC) = 1) r",
)

EXPORT_QUARANTINE_SUMMARY_SQL = f"""SELECT site, exported_at, problem, count(*) AS lines
FROM ({STORED_REPORT_QUARANTINE_SQL}) GROUP BY site, exported_at, problem"""


def all_site_usage_reports(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """Every site's usage report in one pass, with a leading ``site`` column,
    for producing all sites' exchange files from a single fact scan."""
    report, _ = all_site_reports(spark, tables_dir, as_of, months, preset)
    return report


ALL_SITE_USAGE_REPORTS_SQL = f"""WITH {_SITE_REPORTS}
SELECT * FROM site_reports"""
