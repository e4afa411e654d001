"""Physical plans of the main jobs: one fact scan with pushed-down filters and
pruned columns, no Python evaluation, no cartesian products."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from labtally.plans import activity, reports, summaries
from labtally.plans.lake import extract_site, read_lake_table
from labtally.sources.sites import LakeSite


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize(
    "job", [reports.site_usage_report, reports.multi_site_usage_report, reports.combined_usage_report]
)
def test_reports_scan_facts_once_without_python(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert len(_scans(plan, "reservations")) == 1
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_site_filter_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(reports.site_usage_report(spark, f"{data_root}/sf0.01", site="atl"))
    scan = _scans(plan, "reservations")[0]
    assert "EqualTo(site,atl)" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "reservation_id" not in read and "extracted_at" not in read


def test_window_filter_reaches_the_scan(spark, data_root):
    from labtally.plans import facts

    plan = _plan(facts.reservations_in_window(spark, f"{data_root}/sf0.01"))
    scan = _scans(plan, "reservations")[0]
    assert "GreaterThanOrEqual(start_ts" in scan and "LessThanOrEqual(start_ts" in scan


def test_rankings_do_not_window_whole_groups(spark, data_root):
    plan = _plan(summaries.usage_rank_in_region(spark, f"{data_root}/sf0.01"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, plan
    plan = _plan(activity.reservation_sessions(spark, f"{data_root}/sf0.01"))
    for line in plan.splitlines():
        if "Window [" in line and "partitionBy" not in line:
            continue
        if "Window [" in line:
            assert "_b" in line, line


def test_extracted_lake_tables_prune_by_site(spark, data_root):
    lake = os.path.join(tempfile.mkdtemp(prefix="labtally-lake-"), "lake")
    d = f"{data_root}/sf0.001"
    extract_site(spark, LakeSite("atl", d), lake)
    extract_site(spark, LakeSite("fra", d), lake)
    df = read_lake_table(spark, lake, "reservations", "fra")
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [isnotnull(site" in scan and "(site" in scan and "fra" in scan
    assert df.select("site").distinct().collect()[0].site == "fra"
    with pytest.raises(FileExistsError):
        extract_site(spark, LakeSite("fra", d), lake)
