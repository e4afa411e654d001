"""Jobs exposing the report's intermediate results: the row set, the window,
category tags, roster links and the per-name figures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from labtally.operators import facts as ops
from labtally.operators.report import region_rows
from labtally.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL, resolve
from labtally.sources.tables import load_inputs
from labtally.spec import DEFAULT_MONTHS, DEFAULT_PRESET, Catalogue


def in_region_roster(spark: SparkSession, tables_dir: str, preset: int = DEFAULT_PRESET) -> DataFrame:
    """Each site's distinct roster entries in the region preset."""
    inputs, _, regions = resolve(spark, tables_dir, preset)
    return region_rows(inputs.employees, regions)


def reservations_in_window(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Reservations starting inside the trailing window."""
    return ops.reservations_in_window(load_inputs(spark, tables_dir).reservations, as_of, months)


def reservation_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reservation tagged with its category by exact lab name."""
    inputs = load_inputs(spark, tables_dir)
    return ops.reservation_categories(inputs.reservations, Catalogue.from_frame(inputs.lab_catalog))


def reservations_with_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations with the attributes of every roster row they link to."""
    inputs = load_inputs(spark, tables_dir)
    return ops.with_roster(inputs.reservations, inputs.employees)


def total_in_window_by_name(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Per site and name, linked in-window reservations with a VM."""
    inputs = load_inputs(spark, tables_dir)
    cat = Catalogue.from_frame(inputs.lab_catalog)
    return ops.total_in_window_by_name(inputs.reservations, inputs.employees, cat, as_of, months)


def category_counts_by_name(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Per site, name and category, linked in-window reservations with a VM."""
    inputs = load_inputs(spark, tables_dir)
    cat = Catalogue.from_frame(inputs.lab_catalog)
    return ops.category_counts_by_name(inputs.reservations, inputs.employees, cat, as_of, months)


def last_reservation_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, name and category, the latest linked reservation of all time."""
    inputs = load_inputs(spark, tables_dir)
    cat = Catalogue.from_frame(inputs.lab_catalog)
    return ops.last_reservation_by_category(inputs.reservations, inputs.employees, cat, REPORT_AS_OF, 0)


_PARAMS = f"""params AS (SELECT {REPORT_AS_OF_SQL} - INTERVAL 6 MONTH AS lo, {REPORT_AS_OF_SQL} AS hi)"""

IN_REGION_ROSTER_SQL = """SELECT DISTINCT site, full_name, manager, region, location FROM employees
WHERE region IN (SELECT region FROM region_presets WHERE preset_code = 3)"""

RESERVATIONS_IN_WINDOW_SQL = f"""WITH {_PARAMS}
SELECT r.* FROM reservations r, params p WHERE r.start_ts BETWEEN p.lo AND p.hi"""

RESERVATION_CATEGORIES_SQL = """SELECT r.reservation_id, r.site, r.extracted_at, r.lab, c.category_key, c.category_no
FROM reservations r LEFT JOIN lab_catalog c ON r.lab = c.lab_name"""

RESERVATIONS_WITH_ROSTER_SQL = """SELECT r.*, e.full_name, e.manager, e.region, e.location
FROM reservations r JOIN employees e ON r.site = e.site AND r.email = e.email"""

TOTAL_IN_WINDOW_BY_NAME_SQL = f"""WITH {_PARAMS}
SELECT e.site, e.full_name,
       count(*) FILTER (WHERE r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi) AS total_count
FROM reservations r JOIN employees e ON r.site = e.site AND r.email = e.email, params p
GROUP BY e.site, e.full_name"""

CATEGORY_COUNTS_BY_NAME_SQL = f"""WITH {_PARAMS}
SELECT e.site, e.full_name, c.category_key, count(*) AS reservation_count
FROM reservations r JOIN employees e ON r.site = e.site AND r.email = e.email
JOIN lab_catalog c ON r.lab = c.lab_name, params p
WHERE r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi
GROUP BY e.site, e.full_name, c.category_key"""

LAST_RESERVATION_BY_CATEGORY_SQL = """SELECT e.site, e.full_name, c.category_key, max(r.start_ts) AS last_start
FROM reservations r JOIN employees e ON r.site = e.site AND r.email = e.email
JOIN lab_catalog c ON r.lab = c.lab_name
WHERE r.start_ts IS NOT NULL
GROUP BY e.site, e.full_name, c.category_key"""
