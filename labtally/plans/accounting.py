"""Jobs that repair what the report loses, and account for what it counts."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.operators import accounting, repair
from labtally.operators.merge import merge_reports
from labtally.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL, per_category, resolve
from labtally.plans.lake import month_starts
from labtally.plans.reports import MULTI_SITE_USAGE_REPORT_SQL, all_site_reports
from labtally.session import new_run_dir
from labtally.sources.exports import parse_exports, valid_export_rows
from labtally.sources.tables import load_inputs, read_table
from labtally.spec import DEFAULT_MONTHS, DEFAULT_PRESET, Catalogue


def write_repaired(reservations: DataFrame, employees: DataFrame, lab_catalog: DataFrame, output_dir: str) -> tuple[str, str]:
    """Write the repaired reservations and an audit table with a row for each replaced value.

    Both are taken from one table of the work, so they always agree.  Returns both paths.
    """
    spark, columns = reservations.sparkSession, reservations.columns
    work, repaired, audit = (f"{output_dir}/{name}" for name in ("work", "reservations", "audit"))
    repair.repair_reservations(reservations, employees, lab_catalog).write.parquet(work)
    rows = spark.read.schema(f"{_ddl(reservations)}, old_email string, old_lab string").parquet(work)
    flags = [F.col(f"old_{c}").isNotNull().alias(f"{c}_repaired") for c in ("email", "lab")]
    rows.select(*columns, *flags).write.parquet(repaired)
    values = [F.struct(F.lit(c).alias("column"), F.col(f"old_{c}").alias("old_value"), F.col(c).alias("new_value")) for c in ("email", "lab")]
    replaced = rows.where("old_email is not null or old_lab is not null").select(
        "site", "reservation_id", "extracted_at", F.explode(F.array(*values)).alias("value")
    )
    replaced.select("site", "reservation_id", "extracted_at", "value.*").where("old_value is not null").write.parquet(audit)
    return repaired, audit


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema)


def reservation_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reservations whose emails and labs are corrected where they miss the roster or catalogue only in form."""
    inputs = load_inputs(spark, tables_dir)
    output_dir = output_dir or new_run_dir(spark, "repair")
    repaired, _ = write_repaired(inputs.reservations, inputs.employees, inputs.lab_catalog, output_dir)
    return spark.read.schema(f"{_ddl(inputs.reservations)}, email_repaired boolean, lab_repaired boolean").parquet(repaired)


def export_people_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People of the remote sites' exports, linked by name to roster emails."""
    catalogue = Catalogue.from_frame(read_table(spark, tables_dir, "lab_catalog"))
    rows = valid_export_rows(parse_exports(read_table(spark, tables_dir, "site_report_exports"), catalogue))
    names = rows.where("user_name is not null").select("site", "user_name").distinct()
    return repair.link_people(names, read_table(spark, tables_dir, "employees"))


def usage_report_reconciliation(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS, preset: int = DEFAULT_PRESET
) -> DataFrame:
    """Per site, how many reservation rows the consolidated report counts, and why the others fall out."""
    inputs, _, regions = resolve(spark, tables_dir, preset)
    return accounting.reconciliation(inputs.reservations, inputs.employees, regions, as_of, months)


def monthly_report_restatement(
    spark: SparkSession,
    tables_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 12, 1),
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """Everyone whose counts in a monthly report have changed since it was published, through late rows."""
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    times = [datetime.combine(month, time()) for month in month_starts(first, last)]
    return accounting.restatement(inputs.reservations, inputs.employees, catalogue, regions, times, months)


def usage_report_subtotals(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS, preset: int = DEFAULT_PRESET
) -> DataFrame:
    """The consolidated report's total with subtotals by region, location and manager."""
    reports, catalogue = all_site_reports(spark, tables_dir, as_of, months, preset)
    return accounting.subtotals(merge_reports(reports, catalogue), catalogue)


_REPORT_ROWS = """report_rows AS (
  SELECT DISTINCT site, full_name, manager, region, location FROM employees
  WHERE full_name IS NOT NULL AND region IN (SELECT region FROM region_presets WHERE preset_code = 3))"""

USAGE_REPORT_RECONCILIATION_SQL = f"""WITH {_REPORT_ROWS},
reach AS (
  SELECT e.site, e.email, count(r.full_name) AS times
  FROM employees e LEFT JOIN report_rows r ON e.site = r.site AND e.full_name = r.full_name
  WHERE e.email IS NOT NULL GROUP BY e.site, e.email),
outcomes AS (
  SELECT r.site, x.times,
         CASE WHEN r.start_ts IS NULL THEN 'no_start'
              WHEN r.start_ts NOT BETWEEN {REPORT_AS_OF_SQL} - INTERVAL 6 MONTH AND {REPORT_AS_OF_SQL} THEN 'outside_window'
              WHEN r.vm_name IS NULL THEN 'no_vm'
              WHEN x.email IS NULL THEN 'unmatched'
              WHEN x.times = 0 THEN 'not_reported' ELSE 'reported' END AS outcome
  FROM reservations r LEFT JOIN reach x ON r.site = x.site AND r.email = x.email)
SELECT site, outcome, count(*) AS reservation_rows,
       CAST(sum(CASE WHEN outcome = 'reported' THEN times ELSE 0 END) AS BIGINT) AS report_count
FROM outcomes GROUP BY site, outcome"""

MONTHLY_REPORT_RESTATEMENT_SQL = f"""WITH {_REPORT_ROWS},
months AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS hi),
figures AS (
  SELECT m.hi, e.site, e.full_name, count(*) AS now, count(*) FILTER (WHERE r.extracted_at <= m.hi) AS published,
         {per_category("count(*) FILTER (WHERE r.extracted_at > m.hi AND c.category_key = '{k}') AS {k}_late")}
  FROM months m JOIN reservations r ON r.vm_name IS NOT NULL AND r.start_ts BETWEEN m.hi - INTERVAL 6 MONTH AND m.hi
  JOIN employees e ON r.site = e.site AND r.email = e.email LEFT JOIN lab_catalog c ON r.lab = c.lab_name
  GROUP BY m.hi, e.site, e.full_name)
SELECT CAST(f.hi AS DATE) AS report_month, f.full_name AS user_name,
       CAST(sum(f.published) AS BIGINT) AS total_published, CAST(sum(f.now) AS BIGINT) AS total_now,
       {per_category("CAST(sum(f.{k}_late) AS BIGINT) AS {k}_added")}
FROM figures f JOIN report_rows r ON f.site = r.site AND f.full_name = r.full_name
GROUP BY f.hi, f.full_name HAVING sum(f.now) <> sum(f.published)"""


def _level_sql(level: str, groups: list[str]) -> str:
    columns = ", ".join(c if c in groups else f"NULL AS {c}" for c in ("region", "location", "manager"))
    grouped = f"GROUP BY {', '.join(groups)}" if groups else ""
    return f"""SELECT '{level}' AS level, {columns}, count(*) AS people, count(*) FILTER (WHERE total_count > 0) AS active_people,
       CAST(coalesce(sum(total_count), 0) AS BIGINT) AS total_count,
       {per_category("CAST(coalesce(sum({k}_count), 0) AS BIGINT) AS {k}_count")}
FROM report {grouped}"""


USAGE_REPORT_SUBTOTALS_SQL = f"WITH report AS ({MULTI_SITE_USAGE_REPORT_SQL})\n" + "\nUNION ALL\n".join(
    _level_sql(level, groups)
    for level, groups in (("total", []), ("region", ["region"]), ("location", ["region", "location"]), ("manager", ["region", "location", "manager"]))
)
