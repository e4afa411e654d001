"""Jobs on reservation activity over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from labtally.operators import activity as ops
from labtally.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL
from labtally.sources.tables import load_inputs
from labtally.spec import DEFAULT_MONTHS, Catalogue


def monthly_category_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations and people per site, calendar month and category."""
    i = load_inputs(spark, tables_dir)
    return ops.monthly_category_usage(i.reservations, Catalogue.from_frame(i.lab_catalog))


def monthly_active_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active emails and reservations per site and calendar month."""
    return ops.monthly_active_employees(load_inputs(spark, tables_dir).reservations)


def employee_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reservation, count and active days per site and email."""
    return ops.employee_activity_span(load_inputs(spark, tables_dir).reservations)


def days_since_last_reservation(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Days from every roster email's last reservation to the report time."""
    i = load_inputs(spark, tables_dir)
    return ops.days_since_last_reservation(i.reservations, i.employees, as_of)


def rolling_three_month_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reservations per email and the sum over three months."""
    return ops.rolling_three_month_usage(load_inputs(spark, tables_dir).reservations)


def hourly_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations per site, weekday (Monday 1) and hour of start."""
    return ops.hourly_weekday_profile(load_inputs(spark, tables_dir).reservations)


def usage_spike_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months where an email reserved far more than in its three prior months."""
    return ops.usage_spike_detection(load_inputs(spark, tables_dir).reservations)


def first_reservation_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts by month of first reservation and their later activity."""
    return ops.first_reservation_cohorts(load_inputs(spark, tables_dir).reservations)


def reservation_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservation sessions split by gaps over two hours."""
    return ops.reservation_sessions(load_inputs(spark, tables_dir).reservations)


def distinct_vms_per_employee(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """In-window reservations and distinct VMs per site and email."""
    return ops.distinct_vms_per_employee(load_inputs(spark, tables_dir).reservations, as_of, months)


def top_labs_per_site(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """The five most reserved lab values per site in the window."""
    return ops.top_labs_per_site(load_inputs(spark, tables_dir).reservations, as_of, months)


_PARAMS = f"""params AS (SELECT {REPORT_AS_OF_SQL} - INTERVAL 6 MONTH AS lo, {REPORT_AS_OF_SQL} AS hi)"""
_COUNTED = "start_ts IS NOT NULL AND vm_name IS NOT NULL"

MONTHLY_CATEGORY_USAGE_SQL = f"""SELECT r.site, CAST(date_trunc('month', r.start_ts) AS DATE) AS month, c.category_key,
       count(*) AS reservations, count(DISTINCT r.email) AS distinct_emails
FROM reservations r LEFT JOIN lab_catalog c ON r.lab = c.lab_name
WHERE r.{_COUNTED.replace(' AND ', ' AND r.')} GROUP BY ALL"""

MONTHLY_ACTIVE_EMPLOYEES_SQL = f"""SELECT site, CAST(date_trunc('month', start_ts) AS DATE) AS month,
       count(DISTINCT email) AS active_emails, count(*) AS reservations
FROM reservations WHERE {_COUNTED} GROUP BY ALL"""

EMPLOYEE_ACTIVITY_SPAN_SQL = """SELECT site, email, min(start_ts) AS first_start, max(start_ts) AS last_start,
       count(*) AS reservations, count(DISTINCT CAST(start_ts AS DATE)) AS active_days
FROM reservations WHERE email IS NOT NULL AND start_ts IS NOT NULL GROUP BY site, email"""

DAYS_SINCE_LAST_RESERVATION_SQL = f"""WITH people AS (SELECT DISTINCT site, email FROM employees WHERE email IS NOT NULL),
last AS (SELECT site, email, max(start_ts) AS last_start FROM reservations
         WHERE start_ts <= {REPORT_AS_OF_SQL} GROUP BY site, email)
SELECT p.site, p.email, l.last_start,
       CAST(date_diff('day', CAST(l.last_start AS DATE), CAST({REPORT_AS_OF_SQL} AS DATE)) AS BIGINT) AS days_since
FROM people p LEFT JOIN last l ON p.site = l.site AND p.email = l.email"""

_MONTHLY = f"""monthly AS (
  SELECT site, email, CAST(date_trunc('month', start_ts) AS DATE) AS month, count(*) AS reservations
  FROM reservations WHERE {_COUNTED} AND email IS NOT NULL GROUP BY ALL)"""

ROLLING_THREE_MONTH_USAGE_SQL = f"""WITH {_MONTHLY}
SELECT a.site, a.email, a.month, a.reservations, sum(b.reservations) AS three_month
FROM monthly a JOIN monthly b ON a.site = b.site AND a.email = b.email
 AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.site, a.email, a.month, a.reservations"""

USAGE_SPIKE_DETECTION_SQL = f"""WITH {_MONTHLY},
prior AS (
  SELECT a.site, a.email, a.month, a.reservations,
         coalesce(sum(b.reservations), 0) / 3.0 AS prior_avg
  FROM monthly a LEFT JOIN monthly b ON a.site = b.site AND a.email = b.email
   AND b.month BETWEEN a.month - INTERVAL 3 MONTH AND a.month - INTERVAL 1 MONTH
  GROUP BY a.site, a.email, a.month, a.reservations)
SELECT site, email, month, reservations, CAST(prior_avg AS DOUBLE) AS prior_avg
FROM prior WHERE reservations >= 5 AND reservations > 3 * prior_avg"""

FIRST_RESERVATION_COHORTS_SQL = f"""WITH {_MONTHLY},
first AS (SELECT site, email, min(month) AS cohort_month FROM monthly GROUP BY site, email),
sizes AS (SELECT site, cohort_month, count(*) AS cohort_size FROM first GROUP BY ALL)
SELECT f.site, f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
       count(*) AS active_emails, any_value(s.cohort_size) AS cohort_size
FROM monthly m JOIN first f ON m.site = f.site AND m.email = f.email
JOIN sizes s ON s.site = f.site AND s.cohort_month = f.cohort_month
GROUP BY f.site, f.cohort_month, months_since"""

HOURLY_WEEKDAY_PROFILE_SQL = f"""SELECT site, CAST(isodow(start_ts) AS INTEGER) AS weekday, CAST(hour(start_ts) AS INTEGER) AS hour,
       count(*) AS reservations
FROM reservations WHERE {_COUNTED} GROUP BY ALL"""

DISTINCT_VMS_PER_EMPLOYEE_SQL = f"""WITH {_PARAMS}
SELECT r.site, r.email, count(*) AS reservations, count(DISTINCT r.vm_name) AS distinct_vms
FROM reservations r, params p
WHERE r.email IS NOT NULL AND r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi
GROUP BY r.site, r.email"""

TOP_LABS_PER_SITE_SQL = f"""WITH {_PARAMS},
per_lab AS (
  SELECT r.site, r.lab, count(*) AS reservations FROM reservations r, params p
  WHERE r.lab IS NOT NULL AND r.vm_name IS NOT NULL AND r.start_ts BETWEEN p.lo AND p.hi GROUP BY ALL)
SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY reservations DESC, lab) AS INTEGER) AS rank,
       lab, reservations
FROM per_lab QUALIFY rank <= 5"""

RESERVATION_SESSIONS_SQL = """WITH rows AS (
  SELECT site, email, start_ts,
         lag(start_ts) OVER (PARTITION BY site, email ORDER BY start_ts) AS prev
  FROM reservations WHERE email IS NOT NULL AND start_ts IS NOT NULL),
marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR start_ts - prev > INTERVAL 2 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY site, email ORDER BY start_ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM rows)
SELECT site, email, min(start_ts) AS session_start, max(start_ts) AS session_end, count(*) AS reservations
FROM marked GROUP BY site, email, sid"""
