"""Case-insensitive report and lab-name variants against plain-Python versions
that use the same Unicode rules, over the dirty table copy."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from datetime import datetime

from labtally.plans import quality, reports
from tests.sql_check import duckdb_rows, normalise

AS_OF = datetime(2025, 8, 31, 12, 0, 0)
LO = datetime(2025, 2, 28, 12, 0, 0)


def _fold(v):
    return None if v is None else v.casefold()


def test_case_insensitive_report_matches_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    site = duckdb_rows(d, "SELECT min(site) FROM employees")[0][0]
    emp = duckdb_rows(d, f"SELECT email, full_name, manager, region, location FROM employees WHERE site = '{site}'")
    res = duckdb_rows(d, f"SELECT email, lab, vm_name, start_ts FROM reservations WHERE site = '{site}'")
    cat = duckdb_rows(d, "SELECT lab_name, category_key FROM lab_catalog")
    regions = {r[0].casefold() for r in duckdb_rows(d, "SELECT region FROM region_presets WHERE preset_code = 3")}
    keys = sorted({k for _, k in cat})
    lab_cat = {n.casefold(): k for n, k in cat}
    by_email = defaultdict(list)
    for email, lab, vm, start in res:
        if email is not None:
            by_email[email.casefold()].append((lab_cat.get(_fold(lab)) if lab is not None else None, vm, start))
    figures = defaultdict(lambda: {"total": 0, **{k: 0 for k in keys}, **{k + "_last": None for k in keys}})
    for email, name, *_ in emp:
        if email is None or name is None:
            continue
        f = figures[name.casefold()]
        for c, vm, start in by_email.get(email.casefold(), []):
            counted = vm is not None and start is not None and LO <= start <= AS_OF
            f["total"] += counted
            if c is not None:
                f[c] += counted
                if start is not None and (f[c + "_last"] is None or start > f[c + "_last"]):
                    f[c + "_last"] = start
    expected = set()
    for _, name, manager, region, location in emp:
        if region is None or region.casefold() not in regions:
            continue
        f = figures.get(_fold(name)) if name is not None else None
        row = [name, manager, region, location, f["total"] if f else 0]
        for k in keys:
            row += [f[k] if f else 0, f[k + "_last"] if f else None]
        expected.add(tuple(row))
    got = reports.site_usage_report_case_insensitive(spark, d).collect()
    assert normalise(got) == normalise(expected)


def _norm(v):
    v = unicodedata.normalize("NFKC", v)
    v = re.sub("[‐-―−]", "-", v)
    return re.sub(r"\s+", " ", v).strip().casefold()


def test_lab_variants_match_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    cat = duckdb_rows(d, "SELECT lab_name, category_key FROM lab_catalog")
    names = {n for n, _ in cat}
    by_norm = defaultdict(list)
    for n, k in cat:
        by_norm[_norm(n)].append((n, k))
    expected = set()
    for lab, rows in duckdb_rows(d, "SELECT lab, count(*) FROM reservations WHERE lab IS NOT NULL GROUP BY lab"):
        if lab in names:
            continue
        hits = by_norm.get(_norm(lab), [])
        if len(hits) == 1:
            expected.add((lab, hits[0][0], hits[0][1], rows))
    got = {tuple(r) for r in quality.lab_name_variants(spark, d).collect()}
    assert got == expected and expected
