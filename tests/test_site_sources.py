"""The consolidated report from an explicit list of site sources: the same rows
as the report over the whole lake, an empty site adds nothing, and a site that
cannot be read fails the job."""

from __future__ import annotations

import pytest

from labtally.plans.common import REPORT_AS_OF
from labtally.plans.reports import consolidated_report_from_sites, multi_site_usage_report
from labtally.sources import jdbc
from labtally.sources.sites import LakeSite
from labtally.sources.tables import read_table
from tests.sql_check import normalise


def test_site_list_report(spark, data_root):
    d = f"{data_root}/sf0.001"
    names = sorted(r.site for r in read_table(spark, d, "employees").select("site").distinct().collect())
    sites = [LakeSite(n, d) for n in names] + [LakeSite("no-such-site", d)]
    got = consolidated_report_from_sites(
        spark, sites, read_table(spark, d, "lab_catalog"), read_table(spark, d, "region_presets"), REPORT_AS_OF
    ).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in multi_site_usage_report(spark, d).collect()]
    assert normalise(got) == normalise(multi_site_usage_report(spark, d).collect())


def test_unreadable_site_fails(spark, data_root):
    d = f"{data_root}/sf0.001"
    sites = [LakeSite("atl", d), LakeSite("atl2", f"{data_root}/missing-folder")]
    with pytest.raises(Exception):
        consolidated_report_from_sites(
            spark, sites, read_table(spark, d, "lab_catalog"), read_table(spark, d, "region_presets"), REPORT_AS_OF
        ).collect()


def test_id_bounds_are_read_from_the_source(spark, monkeypatch):
    asked = []

    def answer(spark, url, query, properties):
        asked.append(query)
        return spark.createDataFrame([(3, 90) if "full" in query else (None, None)], "low long, high long")

    monkeypatch.setattr(jdbc, "read_jdbc_query", answer)
    assert jdbc.column_bounds(spark, "url", "full", "reservation_id", {}) == (3, 90)
    assert jdbc.column_bounds(spark, "url", "void", "reservation_id", {}) is None
    assert asked[0] == "SELECT min(reservation_id) AS low, max(reservation_id) AS high FROM full"
