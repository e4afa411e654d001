"""Jobs that summarise the consolidated report and estimate usage at scale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from labtally.functions.time import as_of_literal
from labtally.operators import approx
from labtally.operators import summaries as ops
from labtally.operators.merge import merge_reports
from labtally.operators.report import usage_report
from labtally.plans.common import REPORT_AS_OF, REPORT_AS_OF_SQL, per_category, resolve
from labtally.plans.reports import MULTI_SITE_USAGE_REPORT_SQL
from labtally.sources.tables import load_inputs
from labtally.spec import DEFAULT_MONTHS, DEFAULT_PRESET, Catalogue


def consolidated(spark, tables_dir, as_of=REPORT_AS_OF, months=DEFAULT_MONTHS, preset=DEFAULT_PRESET):
    """The consolidated report without its final ordering, and its catalogue."""
    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    sites = usage_report(inputs.employees, inputs.reservations, catalogue, regions, as_of, months)
    return merge_reports(sites.drop("site"), catalogue), catalogue


def region_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, active people and reservations per region."""
    report, cat = consolidated(spark, tables_dir)
    return ops.region_category_summary(report, cat)


def manager_team_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team size, activity and most used category per manager."""
    report, cat = consolidated(spark, tables_dir)
    return ops.manager_team_summary(report, cat)


def location_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, reservations and reservations per member by region and location."""
    report, _ = consolidated(spark, tables_dir)
    return ops.location_usage_summary(report)


def category_adoption_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each region's people who used each category."""
    report, cat = consolidated(spark, tables_dir)
    return ops.category_adoption_by_region(report, cat)


def top_users_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest users of each category."""
    report, cat = consolidated(spark, tables_dir)
    return ops.top_users_per_category(report, cat)


def usage_rank_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone's rank by total within their region."""
    report, _ = consolidated(spark, tables_dir)
    return ops.usage_rank_in_region(report)


def category_cross_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who used both categories of every pair."""
    report, cat = consolidated(spark, tables_dir)
    return ops.category_cross_usage(report, cat)


def report_month_over_month(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = REPORT_AS_OF,
    months: int = DEFAULT_MONTHS,
    preset: int = DEFAULT_PRESET,
) -> DataFrame:
    """Each person's total now and one calendar month earlier.

    Both reports come from one pass over the facts (``activity_at_times``).
    """
    from labtally.operators.report import activity_at_times, report_from_activity
    from labtally.sources.pushdown import shift_months

    inputs, catalogue, regions = resolve(spark, tables_dir, preset)
    now_t = as_of.replace(microsecond=0)
    prev_t = shift_months(now_t, -1)
    activity = activity_at_times(inputs.reservations, catalogue, [now_t, prev_t], months)

    def report_at(t):
        one = activity.where(F.col("report_time") == as_of_literal(t)).drop("report_time")
        sites = report_from_activity(one, inputs.employees, catalogue, regions)
        return merge_reports(sites.drop("site"), catalogue)

    return ops.month_over_month(report_at(now_t), report_at(prev_t))


def manager_chain_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservation totals rolled up every management chain of the consolidated report."""
    from labtally.operators.hierarchy import manager_chain_rollup as rollup

    report, _ = consolidated(spark, tables_dir)
    return rollup(report)


def approx_usage_quantiles_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per region."""
    report, _ = consolidated(spark, tables_dir)
    return ops.usage_quantiles_by_region(report)


def approx_active_emails_by_site(
    spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Estimated distinct active emails per site in the window."""
    return approx.active_emails_by_site(load_inputs(spark, tables_dir).reservations, as_of, months)


def approx_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails making at least one percent of all reservation rows."""
    return approx.heavy_users(load_inputs(spark, tables_dir).reservations)


def approx_distinct_vms_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct VMs per category over all time."""
    i = load_inputs(spark, tables_dir)
    return approx.distinct_vms_by_category(i.reservations, Catalogue.from_frame(i.lab_catalog))


_R = f"R AS ({MULTI_SITE_USAGE_REPORT_SQL.replace('ORDER BY total_count DESC, user_name', '')})"

REGION_CATEGORY_SUMMARY_SQL = f"""WITH {_R}
SELECT region, count(*) AS members, count(*) FILTER (WHERE total_count > 0) AS active_members,
       CAST(sum(total_count) AS BIGINT) AS total_count,
       {per_category("CAST(sum({k}_count) AS BIGINT) AS {k}_count")}
FROM R GROUP BY region"""

MANAGER_TEAM_SUMMARY_SQL = f"""WITH {_R},
g AS (SELECT manager, count(*) AS team_size, count(*) FILTER (WHERE total_count > 0) AS active_members,
             CAST(sum(total_count) AS BIGINT) AS total_count,
             {per_category("sum({k}_count) AS {k}")}
      FROM R GROUP BY manager),
long AS (SELECT manager, k, v FROM g UNPIVOT (v FOR k IN ({per_category("{k}", sep=", ")})))
SELECT g.manager, g.team_size, g.active_members, g.total_count,
       (SELECT CASE WHEN max(v) > 0 THEN arg_min(k, (-v, k)) END FROM long l WHERE l.manager IS NOT DISTINCT FROM g.manager) AS top_category
FROM g"""

LOCATION_USAGE_SUMMARY_SQL = f"""WITH {_R}
SELECT region, location, count(*) AS members, CAST(sum(total_count) AS BIGINT) AS total_count,
       sum(total_count) / count(*) AS per_member
FROM R GROUP BY region, location"""

CATEGORY_ADOPTION_BY_REGION_SQL = f"""WITH {_R},
long AS (SELECT region, k AS category_key, v FROM R UNPIVOT INCLUDE NULLS (v FOR k IN ({per_category("{k}_count AS '{k}'", sep=", ")})))
SELECT region, category_key, count(*) AS members, count(*) FILTER (WHERE v > 0) AS adopters,
       (count(*) FILTER (WHERE v > 0))::DOUBLE / count(*) AS adoption_rate
FROM long GROUP BY region, category_key"""

TOP_USERS_PER_CATEGORY_SQL = f"""WITH {_R},
long AS (SELECT user_name, k AS category_key, v FROM R UNPIVOT (v FOR k IN ({per_category("{k}_count AS '{k}'", sep=", ")})))
SELECT category_key, CAST(row_number() OVER (PARTITION BY category_key ORDER BY v DESC, user_name) AS INTEGER) AS rank,
       user_name, CAST(v AS BIGINT) AS reservation_count
FROM long WHERE v > 0 QUALIFY rank <= 10"""

USAGE_RANK_IN_REGION_SQL = f"""WITH {_R}
SELECT user_name, region, total_count,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_count DESC) AS BIGINT) AS region_rank
FROM R"""

_PAIRS = ",\n  ".join(
    f"('{a}', '{b}', (SELECT count(*) FROM R WHERE {a}_count > 0 AND {b}_count > 0))"
    for i, a in enumerate([f"c{n:02d}" for n in range(1, 11)])
    for b in [f"c{n:02d}" for n in range(1, 11)][i + 1 :]
)

CATEGORY_CROSS_USAGE_SQL = f"""WITH {_R}
SELECT cat_a, cat_b, CAST(users_both AS BIGINT) AS users_both FROM (VALUES
  {_PAIRS}) AS t(cat_a, cat_b, users_both)"""

REPORT_MONTH_OVER_MONTH_SQL = (
    f"""WITH {_R},
R0 AS ({MULTI_SITE_USAGE_REPORT_SQL.replace('ORDER BY total_count DESC, user_name', '').replace(REPORT_AS_OF_SQL, f"({REPORT_AS_OF_SQL} - INTERVAL 1 MONTH)")})
SELECT coalesce(a.user_name, b.user_name) AS user_name, a.total_count AS total_now, b.total_count AS total_prev,
       CAST(coalesce(a.total_count, 0) - coalesce(b.total_count, 0) AS BIGINT) AS delta
FROM R a FULL JOIN R0 b ON a.user_name = b.user_name"""
)

