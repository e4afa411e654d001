"""Merging site reports: matches a plain-Python merge, and merging in stages
equals merging at once, on random reports with null names and attributes."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labtally.operators.merge import consolidate, merge_reports
from tests import fixture_data as fx

SCHEMA = (
    "user_name string, manager string, region string, location string, total_count bigint, "
    "a_count bigint, a_last timestamp_ntz, b_count bigint, b_last timestamp_ntz"
)

text = st.one_of(st.none(), st.sampled_from(["Ann", "Bo", "bo", "Ed ", "Zoë"]))
when = st.one_of(st.none(), st.integers(0, 400).map(lambda d: datetime(2024, 1, 1) + timedelta(days=d)))
row = st.tuples(text, text, text, text, st.integers(0, 50), st.integers(0, 9), when, st.integers(0, 9), when)


def _python_merge(rows):
    out = {}
    for r in rows:
        if r[0] is None:
            continue
        m = out.setdefault(r[0], [r[0], None, None, None, 0, 0, None, 0, None])
        for i in (1, 2, 3, 6, 8):
            if r[i] is not None and (m[i] is None or r[i] > m[i]):
                m[i] = r[i]
        for i in (4, 5, 7):
            m[i] += r[i]
    return sorted((tuple(v) for v in out.values()), key=lambda t: (-t[4], t[0]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=12), st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_merge_matches_python_and_is_associative(spark, a, b, c):
    frames = [spark.createDataFrame(x, SCHEMA) for x in (a, b, c)]
    at_once = [tuple(r) for r in consolidate(frames, fx.CATALOGUE).collect()]
    assert at_once == _python_merge(a + b + c)
    first = merge_reports(frames[0].unionByName(frames[1]), fx.CATALOGUE)
    staged = [tuple(r) for r in consolidate([first, frames[2]], fx.CATALOGUE).collect()]
    assert staged == at_once
