"""Binding stored report lines by position, and what makes a line invalid.

The export lines below are made up for the test, including the malformed ones.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from labtally.functions.time import parse_ts
from labtally.sources.exports import latest_exports, parse_exports
from labtally.spec import SITE_REPORT_EXPORTS_SCHEMA
from tests import fixture_data as fx

T0 = datetime(2025, 1, 1, 3, 0, 0)
T1 = datetime(2025, 2, 1, 3, 0, 0)


def _line(*measures, name="Ann", manager="Max"):
    return [name, manager, "APAC", "Tokyo", *measures]


LINES = [
    ("x", T0, 1, _line("3", "1", "2024/06/01 09:00:00", "2", "")),
    ("x", T0, 2, _line("3", "1", "", "2", "")),
    ("x", T0, 2, _line("3", "1", "", "2", "")),
    ("x", T0, 3, _line(" 3", "1", "", "2", "")),
    ("x", T0, 4, _line("3.0", "1", "", "2", "")),
    ("x", T0, 5, _line("-1", "1", "", "2", "")),
    ("x", T0, 6, _line("many", "1", "", "2", "")),
    ("x", T0, 7, _line("3", "1", "n/a", "2", "")),
    ("x", T0, 8, _line("3", "1", "2025/02/30 10:00:00", "2", "")),
    ("x", T0, 9, _line("3", "1", "01/06/2024 09:00:00", "2", "")),
    ("x", T0, 10, _line("3", "1", "", "2")),
    ("x", T0, 11, _line("3", "1", "", "2", "", "extra")),
    ("x", T0, 12, _line("0", "0", "2024/01/01 00:00:00", "0", "", name=None, manager=None)),
    ("x", T1, 1, _line("7", "7", "2025/01/15 09:30:00", "0", "")),
    ("y", T0, 1, _line("1", "0", "", "1", "2024/12/31 23:59:59")),
]


def test_validation_and_binding(spark):
    df = spark.createDataFrame(LINES, SITE_REPORT_EXPORTS_SCHEMA)
    got = {(r.site, r.exported_at, r.line_no): r for r in parse_exports(df, fx.CATALOGUE).collect()}
    assert len(got) == 14
    problems = {k[2]: r.problem for k, r in got.items() if k[0] == "x" and k[1] == T0}
    assert problems == {
        1: None, 2: None, 3: "bad_count", 4: "bad_count", 5: "bad_count", 6: "bad_count",
        7: "bad_date", 8: "bad_date", 9: "bad_date", 10: "field_count", 11: "field_count", 12: None,
    }
    first = got[("x", T0, 1)]
    assert (first.user_name, first.total_count, first.a_count, first.a_last, first.b_count, first.b_last) == (
        "Ann", 3, 1, datetime(2024, 6, 1, 9, 0, 0), 2, None)
    assert got[("x", T0, 12)].user_name is None and got[("x", T0, 12)].a_last == datetime(2024, 1, 1)


def test_latest_export_per_site(spark):
    df = spark.createDataFrame(LINES, SITE_REPORT_EXPORTS_SCHEMA)
    keys = sorted((r.site, r.exported_at) for r in latest_exports(df).select("site", "exported_at").distinct().collect())
    assert keys == [("x", T1), ("y", T0)]


def test_times_that_do_not_exist_are_refused(spark):
    # Made-up malformed dates.
    texts = ["2025/01/31 09:00:59", "2025/01/31 09:00:60", "2025/01/31 09:00:00\n", "2025/02/30 09:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] is not None for r in rows.select(parse_ts(F.col("t"), "yyyy/MM/dd HH:mm:ss")).collect()]
    assert parsed == [True, False, False, False]
