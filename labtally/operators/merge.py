"""Consolidating site reports into one report.

Site reports are stacked with duplicates kept and merged by exact user name:
counts are summed (two rows of one site both add), each date is the latest
non-null value, and manager, region and location are each the largest
non-null value on their own, so a merged row can mix source rows.  Rows
without a user name are dropped.  The result is ordered by total, largest
first, then by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.spec import ROSTER_ATTRIBUTES, Catalogue


def union_reports(reports: list[DataFrame], catalogue: Catalogue) -> DataFrame:
    """Stack site reports by column name, keeping every row."""
    cols = catalogue.report_columns()
    aligned = [r.select(*cols) for r in reports]
    return reduce(lambda a, b: a.unionByName(b), aligned)


def merge_reports(stacked: DataFrame, catalogue: Catalogue, include_region: bool = True) -> DataFrame:
    """One row per exact user name with summed counts, latest dates and the
    independent largest manager, region and location."""
    aggs = [F.max(a).alias(a) for a in ROSTER_ATTRIBUTES]
    aggs.append(F.sum("total_count").cast("long").alias("total_count"))
    for c in catalogue.categories:
        aggs.append(F.sum(c.count_col).cast("long").alias(c.count_col))
        aggs.append(F.max(c.last_col).alias(c.last_col))
    merged = (
        stacked.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(*aggs)
        .select(*catalogue.report_columns())
    )
    if not include_region:
        merged = merged.drop("region")
    return merged


def sort_by_total(report: DataFrame) -> DataFrame:
    """Largest total first; ties by user name so the order is reproducible."""
    return report.orderBy(F.col("total_count").desc(), F.col("user_name").asc())


def consolidate(reports: list[DataFrame], catalogue: Catalogue, include_region: bool = True) -> DataFrame:
    """Union, merge and sort any number of site reports."""
    return sort_by_total(merge_reports(union_reports(reports, catalogue), catalogue, include_region))
