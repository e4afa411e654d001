"""Approximate estimates against exact values, and models against held-out
truth, brute-force assignment and closed-form fits."""

from __future__ import annotations

import bisect
from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from labtally.operators import models as ops
from labtally.plans import models, summaries
from labtally.session import ensure_checkpoint_dir
from tests.sql_check import duckdb_rows

WINDOW = "start_ts BETWEEN TIMESTAMP '2025-08-31 12:00:00' - INTERVAL 6 MONTH AND TIMESTAMP '2025-08-31 12:00:00'"


def test_approx_distinct_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {r.site: r.est_active_emails for r in summaries.approx_active_emails_by_site(spark, d).collect()}
    exact = dict(duckdb_rows(d, f"SELECT site, count(DISTINCT email) FROM reservations WHERE vm_name IS NOT NULL AND {WINDOW} GROUP BY site"))
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    est = {r.category_key: r.est_distinct_vms for r in summaries.approx_distinct_vms_by_category(spark, d).collect()}
    exact = dict(duckdb_rows(d, "SELECT c.category_key, count(DISTINCT r.vm_name) FROM reservations r LEFT JOIN lab_catalog c ON r.lab = c.lab_name WHERE r.vm_name IS NOT NULL GROUP BY 1"))
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_users_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.email: r.est_rows for r in summaries.approx_heavy_users(spark, d).collect()}
    (n,), = duckdb_rows(d, "SELECT count(*) FROM reservations")
    exact = dict(duckdb_rows(d, "SELECT email, count(*) FROM reservations WHERE email IS NOT NULL GROUP BY email"))
    assert {e for e, f in exact.items() if f >= 0.01 * n} <= set(got)
    assert all(exact[e] >= 0.009 * n and abs(got[e] - exact[e]) <= 0.001 * n for e in got)


def test_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    report, _ = summaries.consolidated(spark, d)
    totals = {}
    for r in report.select("region", "total_count").collect():
        totals.setdefault(r.region, []).append(r.total_count)
    for r in summaries.approx_usage_quantiles_by_region(spark, d).collect():
        values = sorted(totals[r.region])
        n = len(values)
        assert r.members == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = sorted(s for s, y in pairs if not y)
    wins = sum(bisect.bisect_left(neg, s) + 0.5 * (bisect.bisect_right(neg, s) - bisect.bisect_left(neg, s)) for s in pos)
    return wins / (len(pos) * len(neg))


def test_activity_model_ranks_held_out_month(spark, data_root):
    d = f"{data_root}/sf0.01"
    scores = models.next_month_activity_model(spark, d, as_of=datetime(2025, 6, 15, 0, 0, 0)).collect()
    truth = set(duckdb_rows(d, "SELECT DISTINCT site, email FROM reservations WHERE vm_name IS NOT NULL AND start_ts >= TIMESTAMP '2025-06-15 00:00:00' AND start_ts < TIMESTAMP '2025-07-15 00:00:00'"))
    population = set(duckdb_rows(d, "SELECT DISTINCT site, email FROM employees WHERE email IS NOT NULL"))
    assert {(r.site, r.email) for r in scores} == population
    assert all(0.0 <= r.p_active <= 1.0 for r in scores)
    assert _auc([(r.p_active, (r.site, r.email) in truth) for r in scores]) >= 0.75


def test_clusters_assign_nearest_centre(spark, data_root):
    d = f"{data_root}/sf0.01"
    report, catalogue = summaries.consolidated(spark, d)
    got = models.category_mix_clusters(spark, d).collect()
    counts = {r.user_name: [r[c] for c in catalogue.count_columns()] for r in report.collect()}
    members = {}
    for r in got:
        share = np.array(counts[r.user_name], dtype=float)
        members.setdefault(r.cluster, []).append(share / share.sum())
    centres = {c: np.mean(v, axis=0) for c, v in members.items()}
    for r in got:
        share = np.array(counts[r.user_name], dtype=float)
        share /= share.sum()
        dist = {c: np.sum((share - m) ** 2) for c, m in centres.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-6
    active = sum(1 for v in counts.values() if sum(v) > 0)
    assert len(got) == active


def test_forecast_is_least_squares_line(spark, data_root):
    d = f"{data_root}/sf0.01"
    fc = models.category_demand_forecast(spark, d).where((F.col("site") == "atl") & (F.col("category_key") == "c03")).orderBy("month").collect()
    monthly = dict(duckdb_rows(d, """SELECT CAST(date_trunc('month', r.start_ts) AS DATE), count(*) FROM reservations r
        JOIN lab_catalog c ON r.lab = c.lab_name WHERE r.site = 'atl' AND c.category_key = 'c03'
        AND r.start_ts IS NOT NULL AND r.vm_name IS NOT NULL GROUP BY 1"""))
    from datetime import date

    xs = list(range(-12, 0))
    ys = [monthly.get(date(2025 + (7 + x) // 12, (7 + x) % 12 + 1, 1), 0) for x in xs]
    slope, intercept = np.polyfit(xs, ys, 1)
    assert [r.month for r in fc] == [date(2025, 9, 1), date(2025, 10, 1), date(2025, 11, 1)]
    for h, r in enumerate(fc, start=1):
        assert abs(r.forecast - max(0.0, intercept + slope * h)) < 1e-6


def test_people_leave_as_one_row_for_all_cutoffs(spark):
    cutoffs = [date(2025, 3, 31), date(2025, 2, 28), date(2024, 1, 1)]
    days = [date(2025, 4, 29), date(2025, 3, 31), date(2025, 3, 1), date(2024, 3, 31), date(2024, 3, 30), date(2024, 2, 1), date(2020, 5, 5)]
    daily = spark.createDataFrame([("s", "ann@x.example", d, i + 1) for i, d in enumerate(days)], "site string, email string, day date, n long")
    people = spark.createDataFrame([("s", "ann@x.example"), ("s", "bo@x.example")], "site string, email string")
    ensure_checkpoint_dir(spark)
    examples = ops._examples(people, daily, cutoffs)
    found = {(r.email[:2], r.cutoff): tuple(r[3:]) for r in examples.collect()}
    log = np.log1p
    for cut, end in zip(cutoffs, [date(2025, 4, 30), date(2025, 3, 28), date(2024, 2, 1)], strict=True):
        old = [(d, i + 1, (cut - d).days) for i, d in enumerate(days) if d < cut]
        expected = [log(sum(n for _, n, age in old if age <= span)) for span in ops.FEATURE_SPANS]
        expected += [log(sum(n for _, n, _ in old)), log(min(age for *_, age in old)), len({(d.year, d.month) for d, _, age in old if age <= 365})]
        expected += [log((cut - days[-1]).days), 0.0, float(any(cut <= d < end for d in days))]
        np.testing.assert_allclose(found["an", cut], expected)
        np.testing.assert_allclose(found["bo", cut], [0, 0, 0, 0, 0, 0, log(3650), 0, 0, 1, 0])
    assert "Expand" not in examples._jdf.queryExecution().executedPlan().toString()
