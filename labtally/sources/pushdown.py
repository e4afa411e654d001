"""The site report as one SQL statement for the site database to run.

Shipping the statement to the source means only finished report rows cross
the network.  The text uses only portable SQL (derived tables, CASE, SUM,
MAX, LEFT JOIN, TIMESTAMP literals), so MySQL, PostgreSQL and Spark SQL all
accept it.  Facts are aggregated per email inside the database before they
meet the roster.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from labtally.spec import Catalogue


def shift_months(ts: datetime, months: int) -> datetime:
    """Move by calendar months, keeping the time and clamping the day."""
    index = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(index, 12)
    day = min(ts.day, calendar.monthrange(year, month + 1)[1])
    return ts.replace(year=year, month=month + 1, day=day)


def _text(value: str, backslash_escapes: bool) -> str:
    if backslash_escapes:
        value = value.replace("\\", "\\\\")
    return "'" + value.replace("'", "''") + "'"


def _ts(value: datetime) -> str:
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S')}'"


def site_report_statement(
    catalogue: Catalogue,
    regions: list[str],
    as_of: datetime,
    months: int,
    employees_table: str = "employees",
    reservations_table: str = "reservations",
    backslash_escapes: bool = True,
) -> str:
    """The site report as one portable SQL statement over the two site tables, with the
    catalogue, regions and window bounds written in as literals.

    ``backslash_escapes`` tells how the database reads a backslash inside quotes: as
    an escape (MySQL and Spark SQL) or as itself (PostgreSQL and the SQL standard).
    """
    as_of = as_of.replace(microsecond=0)
    lo, hi = _ts(shift_months(as_of, -months)), _ts(as_of)
    counted = f"vm_name IS NOT NULL AND start_ts >= {lo} AND start_ts <= {hi}"
    per_email = [f"SUM(CASE WHEN {counted} THEN 1 ELSE 0 END) AS total_count"]
    per_name = ["SUM(x.total_count) AS total_count"]
    outer = ["COALESCE(f.total_count, 0) AS total_count"]
    for c in catalogue.categories:
        labs = ", ".join(_text(n, backslash_escapes) for n in c.lab_names)
        per_email.append(f"SUM(CASE WHEN {counted} AND lab IN ({labs}) THEN 1 ELSE 0 END) AS {c.count_col}")
        per_email.append(f"MAX(CASE WHEN lab IN ({labs}) THEN start_ts END) AS {c.last_col}")
        per_name.append(f"SUM(x.{c.count_col}) AS {c.count_col}")
        per_name.append(f"MAX(x.{c.last_col}) AS {c.last_col}")
        outer.append(f"COALESCE(f.{c.count_col}, 0) AS {c.count_col}")
        outer.append(f"f.{c.last_col} AS {c.last_col}")
    region_list = ", ".join(_text(r, backslash_escapes) for r in regions) or "NULL"
    return f"""SELECT r.full_name AS user_name, r.manager, r.region, r.location,
  {", ".join(outer)}
FROM (SELECT DISTINCT full_name, manager, region, location FROM {employees_table}
      WHERE region IN ({region_list})) r
LEFT JOIN (
  SELECT e.full_name, {", ".join(per_name)}
  FROM (SELECT email, {", ".join(per_email)}
        FROM {reservations_table} WHERE email IS NOT NULL GROUP BY email) x
  JOIN {employees_table} e ON e.email = x.email
  GROUP BY e.full_name
) f ON r.full_name = f.full_name"""
