"""Jobs that write finished reports as CSV files and return the written lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from labtally.operators.merge import consolidate
from labtally.operators.report import usage_report
from labtally.plans.common import CATEGORY_KEYS, REPORT_AS_OF, default_site, resolve
from labtally.plans.reports import MULTI_SITE_USAGE_REPORT_SQL, SITE_USAGE_REPORT_SQL
from labtally.session import new_run_dir
from labtally.sinks.csv import read_lines, write_consolidated_csv, write_site_report_csv
from labtally.spec import DEFAULT_MONTHS, DEFAULT_PRESET


def usage_report_csv_export(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
    include_region: bool = True,
) -> DataFrame:
    """Write the consolidated report as a spreadsheet-friendly CSV and return
    its lines (``line_no``, ``line``).  Without ``output_dir`` the file goes to
    a new folder under the shared work folder."""
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    sites = usage_report(inputs.employees, inputs.reservations, catalogue, regions, as_of, months)
    report = consolidate([sites.drop("site")], catalogue, include_region)
    folder = output_dir or new_run_dir(spark, "usage-report-csv")
    path = write_consolidated_csv(spark, report, catalogue, folder, include_region)
    return read_lines(spark, path)


def _site_report(spark, tables_dir, site, as_of, months, preset):
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    site = site if site is not None else default_site(inputs.employees)
    one = inputs.for_site(site)
    return usage_report(one.employees, one.reservations, catalogue, regions, as_of, months).drop("site"), catalogue


def site_report_csv_export(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    site: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """Write one site's report as an exchange CSV with its positional header
    and return its lines (``line_no``, ``line``)."""
    report, catalogue = _site_report(spark, tables_dir, site, as_of, months, preset)
    folder = output_dir or new_run_dir(spark, "site-report-csv")
    path = write_site_report_csv(spark, report, catalogue, folder, header=True)
    return read_lines(spark, path)


def site_report_headerless_export(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    site: str | None = None,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """Write one site's report as headerless CSV rows and return the lines."""
    report, catalogue = _site_report(spark, tables_dir, site, as_of, months, preset)
    folder = output_dir or new_run_dir(spark, "site-report-rows")
    path = write_site_report_csv(spark, report, catalogue, folder, header=False)
    return read_lines(spark, path).select("line")


def _sql_field(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches(coalesce({expr}, ''), '[,\"\\r\\n]') "
        f"THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE coalesce({expr}, '') END"
    )


def _sql_line(date_format: str) -> str:
    parts = [_sql_field(c) for c in ["user_name", "manager", "region", "location"]]
    parts.append("CAST(total_count AS VARCHAR)")
    for k in CATEGORY_KEYS:
        parts.append(f"CAST({k}_count AS VARCHAR)")
        parts.append(f"coalesce(strftime({k}_last, '{date_format}'), '')")
    return " || ',' || ".join(parts)


# Header built from the catalogue: leading names, then each category's label
# and a date heading, in category order.
_HEADER_SQL = """(SELECT 'User Name,Manager,Region,Location,Reservations Total Count,' ||
   string_agg(label || ',Last Reservation', ',' ORDER BY category_no)
   FROM (SELECT DISTINCT category_no, category_label AS label FROM lab_catalog))"""

USAGE_REPORT_CSV_EXPORT_SQL = f"""WITH R AS ({MULTI_SITE_USAGE_REPORT_SQL})
SELECT CAST(1 AS BIGINT) AS line_no, chr(65279) || {_HEADER_SQL} AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY total_count DESC, user_name) AS BIGINT) AS line_no,
       {_sql_line('%Y-%m-%d %H:%M:%S')} AS line
FROM R"""

SITE_REPORT_HEADERLESS_EXPORT_SQL = f"""WITH S AS ({SITE_USAGE_REPORT_SQL})
SELECT {_sql_line('%Y/%m/%d %H:%M:%S')} AS line FROM S"""
