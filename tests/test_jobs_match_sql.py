"""Every job that has a SQL statement returns the same rows as that statement
run by DuckDB over the same tables: the small scale and the dirty copy."""

from __future__ import annotations

import pytest

from labtally.plans import accounting, activity, exports, facts, history, lake, quality, reports, summaries
from tests.sql_check import duckdb_rows, normalise

MODULES = [reports, facts, quality, activity, summaries, exports, lake, history, accounting]

CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL")
    and not name.startswith("_")
    and isinstance(getattr(m, name), str)
    and callable(getattr(m, name[: -len("_SQL")].lower(), None))
    and getattr(m, name[: -len("_SQL")].lower()).__module__ == m.__name__
]

# Jobs whose SQL also fixes the row order.
ORDERED = {"multi_site_usage_report", "merge_site_reports", "combined_usage_report"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, module, job):
    tables_dir = f"{data_root}/{folder}"
    got = getattr(module, job)(spark, tables_dir).collect()
    expected = duckdb_rows(tables_dir, getattr(module, job.upper() + "_SQL"))
    assert normalise(got) == normalise(expected)
    if job in ORDERED:
        assert [tuple(r)[:5] for r in got] == [tuple(r)[:5] for r in expected]
