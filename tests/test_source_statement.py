"""The source-side report statement is portable SQL: run unchanged by DuckDB
over one site's tables, it returns the same rows as the Spark site report."""

from __future__ import annotations

import duckdb

from labtally.plans.common import REPORT_AS_OF, resolve
from labtally.plans.reports import site_usage_report
from labtally.sources.pushdown import site_report_statement
from tests.sql_check import normalise


def test_statement_runs_in_another_engine(spark, data_root):
    d = f"{data_root}/odd"
    _, catalogue, regions = resolve(spark, d, 3)
    con = duckdb.connect()
    site = con.execute(f"SELECT min(site) FROM read_parquet('{d}/employees.parquet')").fetchone()[0]
    for t in ("employees", "reservations"):
        con.execute(f"CREATE VIEW site_{t} AS SELECT * FROM read_parquet('{d}/{t}.parquet') WHERE site = '{site}'")
    statement = site_report_statement(catalogue, regions, REPORT_AS_OF, 6, "site_employees", "site_reservations")
    got = con.execute(statement).fetchall()
    expected = site_usage_report(spark, d).collect()
    assert normalise(got) == normalise(expected)
