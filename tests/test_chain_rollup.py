"""Management-chain rollup against a brute-force walk up each chain, on a
made-up report with a deep chain, a cycle, a self-manager and unmatched managers."""

from __future__ import annotations

from collections import defaultdict

from labtally.operators.hierarchy import manager_chain_rollup

ROWS = [
    ("Ann", "Bob", 1), ("Bob", "Cat", 2), ("Cat", "Dan", 3), ("Dan", "Outside Boss", 4),
    ("Eve", "Bob", 5), ("Fay", "Gus", 6), ("Gus", "Fay", 7), ("Hal", "Hal", 8), ("Ivy", None, 9),
]


def _brute(rows):
    manager = {n: m for n, m, _ in rows}
    total = {n: t for n, _, t in rows}
    above = defaultdict(dict)
    for person in manager:
        seen, cur, depth = set(), manager[person], 1
        while cur is not None and cur != person and cur not in seen:
            seen.add(cur)
            above[cur].setdefault(person, depth)
            cur, depth = manager.get(cur), depth + 1
    out = {}
    for m, members in above.items():
        direct = [p for p, d in members.items() if d == 1]
        out[m] = (len(direct), sum(total[p] for p in direct), len(members), sum(total[p] for p in members),
                  max(members.values()), total.get(m), m in total)
    return out


def test_rollup_matches_walk(spark):
    report = spark.createDataFrame(ROWS, "user_name string, manager string, total_count bigint")
    got = {r.manager: (r.direct_reports, r.direct_total, r.chain_members, r.chain_total, r.chain_depth,
                       r.own_total, r.in_report) for r in manager_chain_rollup(report).collect()}
    assert got == _brute(ROWS)
    assert got["Outside Boss"][2:5] == (5, 15, 4)
    assert got["Fay"][2] == 1 and got["Gus"][2] == 1
    assert "Hal" not in got
