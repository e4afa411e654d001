"""Connected components and sessions against brute-force versions on small
made-up inputs, including hubs, chains, cycles, repeated rows and gaps of
exactly the session limit."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labtally.operators.activity import reservation_sessions
from labtally.operators.identity import identity_clusters, shared_vm_components
from labtally.spec import EMPLOYEES_SCHEMA, RESERVATIONS_SCHEMA


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return groups


def _expected_vm(rows):
    out = {}
    for site in {r[1] for r in rows}:
        pairs = [(("p", e), ("v", v)) for _, s, e, _, v, _, _ in rows if s == site and e and v]
        for members in _components(pairs).values():
            people = sorted(m[1] for m in members if m[0] == "p")
            for p in people:
                out[(site, p)] = (people[0], len(people))
    return out


def _res(site, email, vm, start=datetime(2025, 1, 1)):
    return (1, site, email, "lab", vm, start, datetime(2025, 1, 2))


def test_shared_vm_hub_chain_and_cycle(spark):
    rows = [_res("s", f"hub{i:03d}@x", "shared") for i in range(50)]
    rows += [_res("s", f"c{i}@x", f"vm{i}") for i in range(6)] + [_res("s", f"c{i + 1}@x", f"vm{i}") for i in range(5)]
    rows += [_res("s", "r1@x", "ring1"), _res("s", "r2@x", "ring1"), _res("s", "r2@x", "ring2"), _res("s", "r1@x", "ring2")]
    rows += [_res("s", "solo@x", "own"), _res("t", "hub000@x", "shared"), _res("s", None, "shared"), _res("s", "nv@x", None)]
    rows += [_res("s", "solo@x", "own")]
    df = spark.createDataFrame(rows, RESERVATIONS_SCHEMA)
    got = {(r.site, r.email): (r.component_id, r.component_size) for r in shared_vm_components(df).collect()}
    assert got == _expected_vm(rows)
    assert got[("s", "hub049@x")] == ("hub000@x", 50)
    assert got[("s", "c5@x")] == ("c0@x", 6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 8)), min_size=1, max_size=40))
def test_shared_vm_matches_union_find(spark, edges):
    rows = [_res("s", f"p{p:02d}", f"v{v}") for p, v in edges]
    df = spark.createDataFrame(rows, RESERVATIONS_SCHEMA)
    got = {(r.site, r.email): (r.component_id, r.component_size) for r in shared_vm_components(df).collect()}
    assert got == _expected_vm(rows)


def test_identity_clusters_follow_names_across_sites(spark):
    emp = [
        ("s0", "a@x", "Ann", None, None, None),
        ("s1", "b@x", "Ann", None, None, None),
        ("s1", "b@x", "Bea", None, None, None),
        ("s0", "c@x", "Bea", None, None, None),
        ("s0", "d@x", None, None, None, None),
        ("s0", None, "Ann", None, None, None),
        ("s0", "e@x", "Eve", None, None, None),
        ("s0", "e@x", "Eve", None, None, None),
    ]
    got = {r.email: (r.cluster_id, r.cluster_size, r.names) for r in identity_clusters(spark.createDataFrame(emp, EMPLOYEES_SCHEMA)).collect()}
    assert got == {"a@x": ("a@x", 3, 2), "b@x": ("a@x", 3, 2), "c@x": ("a@x", 3, 2), "d@x": ("d@x", 1, 0), "e@x": ("e@x", 1, 1)}


def _expected_sessions(rows, gap=timedelta(hours=2)):
    by_key = defaultdict(list)
    for _, site, email, _, _, start, _ in rows:
        if email is not None and start is not None:
            by_key[(site, email)].append(start)
    out = set()
    for (site, email), times in by_key.items():
        times.sort()
        first, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap:
                out.add((site, email, first, last, n))
                first, n = t, 0
            last, n = t, n + 1
        out.add((site, email, first, last, n))
    return out


def test_sessions_edges(spark):
    t = datetime(2025, 3, 1, 8, 0, 0)
    starts = [t, t, t + timedelta(hours=2), t + timedelta(hours=4, microseconds=1), t + timedelta(hours=5),
              t + timedelta(days=3), t + timedelta(days=3, hours=1, minutes=59, seconds=59)]
    rows = [_res("s", "a@x", "vm", s) for s in starts] + [_res("s", None, "vm", t), _res("s", "a@x", "vm", None)]
    rows += [_res("u", "a@x", "vm", t + timedelta(hours=1))]
    df = spark.createDataFrame(rows, RESERVATIONS_SCHEMA)
    got = {tuple(r) for r in reservation_sessions(df).collect()}
    assert got == _expected_sessions(rows)
    assert ("s", "a@x", t, t + timedelta(hours=2), 3) in got


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60 * 24 * 3)), min_size=1, max_size=60))
def test_sessions_match_brute_force(spark, points):
    base = datetime(2024, 12, 31, 20, 0, 0)
    rows = [_res("s", f"e{e}", "vm", base + timedelta(minutes=m)) for e, m in points]
    df = spark.createDataFrame(rows, RESERVATIONS_SCHEMA)
    assert {tuple(r) for r in reservation_sessions(df).collect()} == _expected_sessions(rows)
