"""Data-quality jobs over the roster, the reservations and the catalogue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from labtally.operators import quality as ops
from labtally.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL, resolve
from labtally.sources.tables import load_inputs
from labtally.spec import DEFAULT_MONTHS, DEFAULT_PRESET, Catalogue


def unmatched_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations the report drops for want of a roster email at their site."""
    i = load_inputs(spark, tables_dir)
    return ops.unmatched_reservations(i.reservations, i.employees)


def namesake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by several emails at one site."""
    return ops.namesake_groups(load_inputs(spark, tables_dir).employees)


def duplicate_roster_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows stored more than once."""
    return ops.duplicate_roster_rows(load_inputs(spark, tables_dir).employees)


def cross_site_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People listed at several sites and whether their attributes differ."""
    return ops.cross_site_attribute_conflicts(load_inputs(spark, tables_dir).employees)


def unlisted_lab_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage of lab values that no category lists."""
    i = load_inputs(spark, tables_dir)
    return ops.unlisted_lab_usage(i.reservations, Catalogue.from_frame(i.lab_catalog))


def lab_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab values that miss a catalogue name only in form."""
    i = load_inputs(spark, tables_dir)
    return ops.lab_name_variants(i.reservations, i.lab_catalog, Catalogue.from_frame(i.lab_catalog))


def future_dated_reservations(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Reservations that start after the report time."""
    return ops.future_dated_reservations(load_inputs(spark, tables_dir).reservations, as_of)


def null_vm_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and category, reservations without a VM."""
    i = load_inputs(spark, tables_dir)
    return ops.null_vm_reservations(i.reservations, Catalogue.from_frame(i.lab_catalog))


def reservation_dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every reservation with version and copy counts."""
    return ops.reservation_dedupe_latest(load_inputs(spark, tables_dir).reservations)


def late_arriving_reservations(spark: SparkSession, tables_dir: str, threshold_hours: int = 48) -> DataFrame:
    """Reservations extracted more than two days after they started."""
    return ops.late_arriving_reservations(load_inputs(spark, tables_dir).reservations, threshold_hours)


def inactive_employees(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """In-region people without a counted reservation in the window."""
    i, _, regions = resolve(spark, tables_dir, preset)
    return ops.inactive_employees(i.reservations, i.employees, regions, as_of, months)


def roster_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster row flagged with its problem, if any."""
    return ops.roster_validation(load_inputs(spark, tables_dir).employees)


def site_usage_summary(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """Per site: roster, in-region, active people and reservations."""
    i, _, regions = resolve(spark, tables_dir, preset)
    return ops.site_usage_summary(i.reservations, i.employees, regions, as_of, months)


def vm_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per VM: reservations, people, labs and period."""
    return ops.vm_usage_summary(load_inputs(spark, tables_dir).reservations)


def catalog_lab_usage(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Use of each catalogue lab name, including unused names."""
    i = load_inputs(spark, tables_dir)
    return ops.catalog_lab_usage(i.reservations, i.lab_catalog, Catalogue.from_frame(i.lab_catalog), as_of, months)


def export_trend_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, valid lines, people and reservations per stored remote export."""
    from labtally.sources.exports import parse_exports
    from labtally.sources.tables import read_table

    i = load_inputs(spark, tables_dir)
    parsed = parse_exports(read_table(spark, tables_dir, "site_report_exports"), Catalogue.from_frame(i.lab_catalog))
    return ops.export_trend_by_site(parsed)


_PARAMS = f"""params AS (SELECT {REPORT_AS_OF_SQL} - INTERVAL 6 MONTH AS lo, {REPORT_AS_OF_SQL} AS hi)"""
_PRESET = "(SELECT region FROM region_presets WHERE preset_code = 3)"

UNMATCHED_RESERVATIONS_SQL = """SELECT r.reservation_id, r.site, r.email, r.extracted_at, r.start_ts,
  CASE WHEN r.email IS NULL THEN 'null_email'
       WHEN EXISTS (SELECT 1 FROM employees e WHERE e.site = r.site AND lower(trim(e.email)) = lower(trim(r.email))) THEN 'near_match'
       WHEN EXISTS (SELECT 1 FROM employees e WHERE e.email = r.email) THEN 'on_other_site'
       ELSE 'not_on_roster' END AS reason
FROM reservations r
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.site = r.site AND e.email = r.email)"""

NAMESAKE_GROUPS_SQL = """SELECT site, full_name, count(DISTINCT email) AS distinct_emails, count(*) AS roster_rows,
       count(DISTINCT region) AS distinct_regions
FROM employees WHERE full_name IS NOT NULL GROUP BY site, full_name HAVING count(DISTINCT email) >= 2"""

DUPLICATE_ROSTER_ROWS_SQL = """SELECT site, email, full_name, manager, region, location, count(*) AS copies
FROM employees GROUP BY ALL HAVING count(*) >= 2"""

CROSS_SITE_ATTRIBUTE_CONFLICTS_SQL = """WITH g AS (
  SELECT email, count(DISTINCT site) AS site_count,
    count(DISTINCT full_name) + max(CASE WHEN full_name IS NULL THEN 1 ELSE 0 END) AS full_name_values,
    count(DISTINCT manager) + max(CASE WHEN manager IS NULL THEN 1 ELSE 0 END) AS manager_values,
    count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) AS region_values,
    count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) AS location_values
  FROM employees WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT site) >= 2)
SELECT *, greatest(full_name_values, manager_values, region_values, location_values) > 1 AS conflict FROM g"""

UNLISTED_LAB_USAGE_SQL = """SELECT lab, count(*) AS reservation_rows, count(DISTINCT email) AS distinct_emails,
       min(start_ts) AS first_start, max(start_ts) AS last_start
FROM reservations WHERE lab IS NULL OR lab NOT IN (SELECT lab_name FROM lab_catalog) GROUP BY lab"""

FUTURE_DATED_RESERVATIONS_SQL = f"""SELECT *, CAST(floor(epoch_us(start_ts - {REPORT_AS_OF_SQL}) / 86400000000) AS BIGINT) AS days_ahead
FROM reservations WHERE start_ts > {REPORT_AS_OF_SQL}"""

NULL_VM_RESERVATIONS_SQL = """SELECT r.site, c.category_key, count(*) AS rows_total,
       count(*) FILTER (WHERE r.vm_name IS NULL) AS rows_null_vm,
       (count(*) FILTER (WHERE r.vm_name IS NULL))::DOUBLE / count(*) AS null_share
FROM reservations r LEFT JOIN lab_catalog c ON r.lab = c.lab_name GROUP BY r.site, c.category_key"""

RESERVATION_DEDUPE_LATEST_SQL = """WITH counts AS (
  SELECT site, reservation_id, count(DISTINCT extracted_at) AS versions, count(*) AS copies
  FROM reservations GROUP BY site, reservation_id),
latest AS (
  SELECT * FROM reservations
  QUALIFY row_number() OVER (PARTITION BY site, reservation_id ORDER BY extracted_at DESC) = 1)
SELECT l.reservation_id, l.site, l.email, l.lab, l.vm_name, l.start_ts, l.extracted_at, c.versions, c.copies
FROM latest l JOIN counts c ON l.site = c.site AND l.reservation_id = c.reservation_id"""

LATE_ARRIVING_RESERVATIONS_SQL = """SELECT reservation_id, site, start_ts, extracted_at,
       CAST(floor(epoch_us(extracted_at - start_ts) / 1000000) AS BIGINT) AS delay_seconds
FROM reservations WHERE start_ts IS NOT NULL AND extracted_at - start_ts > INTERVAL 48 HOUR"""

INACTIVE_EMPLOYEES_SQL = f"""WITH {_PARAMS},
active AS (
  SELECT DISTINCT r.site, r.email FROM reservations r, params p
  WHERE r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi),
latest AS (SELECT site, email, max(start_ts) AS last_start FROM reservations GROUP BY site, email),
rows AS (SELECT DISTINCT site, email, full_name, manager, region, location FROM employees
         WHERE email IS NOT NULL AND region IN {_PRESET})
SELECT r.*, l.last_start FROM rows r LEFT JOIN latest l ON r.site = l.site AND r.email = l.email
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.site = r.site AND a.email = r.email)"""

SITE_USAGE_SUMMARY_SQL = f"""WITH {_PARAMS},
sites AS (SELECT site FROM employees UNION SELECT site FROM reservations),
ros AS (SELECT site, count(DISTINCT email) AS roster_emails,
               count(DISTINCT email) FILTER (WHERE region IN {_PRESET}) AS in_region_emails
        FROM employees GROUP BY site),
cnt AS (SELECT r.site, count(*) AS reservations, count(DISTINCT r.email) AS active_emails,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM employees e WHERE e.site = r.site AND e.email = r.email)) AS matched
        FROM reservations r, params p WHERE r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi GROUP BY r.site)
SELECT s.site, coalesce(ros.roster_emails, 0) AS roster_emails, coalesce(ros.in_region_emails, 0) AS in_region_emails,
       coalesce(cnt.reservations, 0) AS reservations, coalesce(cnt.active_emails, 0) AS active_emails,
       CASE WHEN coalesce(cnt.reservations, 0) > 0 THEN cnt.matched::DOUBLE / cnt.reservations END AS matched_share
FROM sites s LEFT JOIN ros ON s.site = ros.site LEFT JOIN cnt ON s.site = cnt.site WHERE s.site IS NOT NULL"""

VM_USAGE_SUMMARY_SQL = """SELECT site, vm_name, count(*) AS reservations, count(DISTINCT email) AS distinct_emails,
       min(start_ts) AS first_start, max(start_ts) AS last_start, count(DISTINCT lab) AS distinct_labs
FROM reservations WHERE vm_name IS NOT NULL GROUP BY site, vm_name"""

CATALOG_LAB_USAGE_SQL = f"""WITH {_PARAMS}
SELECT c.lab_name, c.category_key, count(r.lab) AS all_time_rows,
       count(r.lab) FILTER (WHERE r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi) AS window_rows,
       max(r.start_ts) AS last_start
FROM lab_catalog c CROSS JOIN params p LEFT JOIN reservations r ON r.lab = c.lab_name
GROUP BY c.lab_name, c.category_key"""

ROSTER_VALIDATION_SQL = """SELECT *, CASE WHEN email IS NULL OR regexp_full_match(email, '\\s*') THEN 'missing_email'
       WHEN full_name IS NULL OR regexp_full_match(full_name, '\\s*') THEN 'missing_name' END AS problem
FROM employees"""

def _export_trend_sql() -> str:
    from labtally.plans.reports import _EXPORT_LINES

    return f"""WITH {_EXPORT_LINES}
SELECT c.site, c.exported_at, count(*) AS lines, count(*) FILTER (WHERE c.valid) AS valid_lines,
       coalesce(sum(CAST(c.total_raw AS BIGINT)) FILTER (WHERE c.valid), 0) AS total_count,
       count(*) FILTER (WHERE c.valid AND CAST(c.total_raw AS BIGINT) > 0) AS active_lines,
       count(DISTINCT c.user_name) FILTER (WHERE c.valid) AS distinct_names
FROM checked c GROUP BY c.site, c.exported_at"""


EXPORT_TREND_BY_SITE_SQL = _export_trend_sql()
