"""Exact round trip of the consolidated CSV: random text with commas, quotes,
CR and LF is written by Spark and read back by Python's csv module field for field."""

from __future__ import annotations

import csv
import io
import os
import tempfile
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labtally.operators.merge import sort_by_total
from labtally.sinks.csv import write_consolidated_csv
from tests import fixture_data as fx

SCHEMA = (
    "user_name string, manager string, region string, location string, total_count bigint, "
    "a_count bigint, a_last timestamp_ntz, b_count bigint, b_last timestamp_ntz"
)

text = st.text(alphabet=st.sampled_from(list('ab ,"\r\nß吴-')), min_size=0, max_size=8)
when = st.one_of(st.none(), st.integers(0, 10**6).map(lambda s: datetime(2024, 1, 1) + timedelta(seconds=s)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(text.filter(bool), st.tuples(st.one_of(st.none(), text), text, st.integers(0, 99), when), max_size=8))
def test_fields_survive_the_file(spark, people):
    rows = [(name, mgr, "APAC", loc, total, total, stamp, 0, None) for name, (mgr, loc, total, stamp) in people.items()]
    report = sort_by_total(spark.createDataFrame(rows, SCHEMA))
    folder = os.path.join(tempfile.mkdtemp(prefix="labtally-rt-"), "out")
    path = write_consolidated_csv(spark, report, fx.CATALOGUE, folder).replace("file:", "")
    data = open(path, "rb").read().decode("utf-8")
    assert data.startswith("﻿")
    parsed = list(csv.reader(io.StringIO(data[1:], newline=""), lineterminator="\r\n"))
    assert parsed[0] == fx.CATALOGUE.display_headers()
    expected = sorted(rows, key=lambda r: (-r[4], r[0]))
    assert len(parsed) == len(expected) + 1
    for got, want in zip(parsed[1:], expected):
        fmt = "" if want[6] is None else want[6].strftime("%Y-%m-%d %H:%M:%S")
        assert got == [want[0], want[1] or "", "APAC", want[3], str(want[4]), str(want[5]), fmt, "0", ""]
