"""The report's rules on a hand-built set of edge cases: name pooling,
out-of-region namesakes, repeated roster rows, inclusive month-end-clamped
window bounds, all-time last dates, unmatched and null keys, null names and
the cross-site merge."""

from __future__ import annotations

from labtally.operators.merge import consolidate
from labtally.operators.report import email_usage_report, usage_report
from tests import fixture_data as fx


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_site_reports(spark):
    emp, res = fx.frames(spark)
    got = usage_report(emp, res, fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 6)
    assert got.columns == ["site", "user_name", "manager", "region", "location", "total_count",
                           "a_count", "a_last", "b_count", "b_last"]
    assert _rows(got) == sorted(fx.EXPECTED_SITE, key=lambda t: tuple(str(x) for x in t))


def test_merged_report_in_order(spark):
    emp, res = fx.frames(spark)
    sites = usage_report(emp, res, fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 6).drop("site")
    got = [tuple(r) for r in consolidate([sites], fx.CATALOGUE).collect()]
    assert got == fx.EXPECTED_MERGED


def test_site_order_does_not_matter(spark):
    emp, res = fx.frames(spark)
    s0 = usage_report(emp.where("site = 's0'"), res.where("site = 's0'"), fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 6)
    s1 = usage_report(emp.where("site = 's1'"), res.where("site = 's1'"), fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 6)
    a = [tuple(r) for r in consolidate([s0.drop("site"), s1.drop("site")], fx.CATALOGUE).collect()]
    b = [tuple(r) for r in consolidate([s1.drop("site"), s0.drop("site")], fx.CATALOGUE).collect()]
    assert a == b == fx.EXPECTED_MERGED


def test_without_region_drops_only_the_column(spark):
    emp, res = fx.frames(spark)
    sites = usage_report(emp, res, fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 6).drop("site")
    got = consolidate([sites], fx.CATALOGUE, include_region=False)
    assert "region" not in got.columns
    assert [tuple(r) for r in got.collect()] == [t[:2] + t[3:] for t in fx.EXPECTED_MERGED]


def test_email_report_neither_pools_nor_multiplies(spark):
    emp, res = fx.frames(spark)
    got = {(r.site, r.email): r for r in email_usage_report(emp, res, fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 6).collect()}
    assert got[("s0", "cy@example.com")].total_count == 1
    assert got[("s0", "bo1@example.com")].total_count == 1
    assert got[("s0", "ed2@example.com")].total_count == 0
    assert ("s0", "bo2@example.com") not in got


def test_longer_window_never_lowers_counts(spark):
    emp, res = fx.frames(spark)
    short = {tuple(r)[:5]: r for r in usage_report(emp, res, fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 3).collect()}
    long = {tuple(r)[:5]: r for r in usage_report(emp, res, fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 12).collect()}
    assert short.keys() == long.keys()
    for k, r in short.items():
        assert long[k].total_count >= r.total_count
        assert long[k].a_count >= r.a_count and long[k].b_count >= r.b_count
        assert long[k].a_last == r.a_last and long[k].b_last == r.b_last
        assert r.total_count >= r.a_count + r.b_count
