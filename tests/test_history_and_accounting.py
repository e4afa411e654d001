"""Version history, as-of lookups, peak load, double bookings, repair and restatement
against brute force over small invented tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from labtally.functions.text import _normalise
from labtally.operators import accounting, demand, history, repair
from labtally.operators.merge import consolidate
from labtally.operators.report import usage_report
from labtally.plans.accounting import write_repaired
from labtally.spec import EMPLOYEES_SCHEMA, LAB_CATALOG_SCHEMA, RESERVATIONS_SCHEMA
from tests.fixture_data import CATALOGUE, EMPLOYEES, REGIONS

MIDNIGHT = datetime(2025, 3, 10)
EMAILS = ["ann@x.example", "ANN@x.example ", "bo@x.example", "cy@x.example", " ", None]


@pytest.fixture(scope="module")
def rows():
    """Reservations around midnight, with one that holds a third of all rows and many repeated rows."""
    draw = random.Random(1)
    made = []
    for i in range(900):
        start = MIDNIGHT + timedelta(minutes=draw.choice([-90, -60, -30, -29, 0, 1, 30, 60, 89]), seconds=draw.choice([0, 0, 0.000001]))
        extracted = MIDNIGHT + timedelta(hours=draw.randrange(-70, 70))
        made.append(
            (draw.choice([7, 7, *range(100, 300)]), draw.choice(["s0", "s0", "s1"]), draw.choice(EMAILS), draw.choice(["a", "b", "z", None]),
             draw.choice(["v1", "v1", "v2", None]), draw.choice([start] * 20 + [None]), extracted)
        )
    unique = {(r[1], r[0], r[6]): r for r in made}
    out = list(unique.values()) * 2
    draw.shuffle(out)
    return out


@pytest.fixture(scope="module")
def reservations(spark, rows):
    return spark.createDataFrame(rows, RESERVATIONS_SCHEMA).repartition(4).cache()


def versions(rows):
    found = defaultdict(list)
    for r in sorted(set(rows), key=lambda r: r[6]):
        found[r[1], r[0]].append(r)
    return found


def test_version_history_matches_brute_force(reservations, rows):
    expected = set()
    for (site, number), all_ in versions(rows).items():
        states = [v for i, v in enumerate(all_) if i == 0 or v[2:6] != all_[i - 1][2:6]]
        ends = [v[6] for v in states[1:]] + [None]
        expected |= {(site, number, *v[2:6], v[6], end) for v, end in zip(states, ends, strict=True)}
    found = [tuple(r) for r in history.version_history(reservations).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_state_at_start_matches_brute_force(reservations, rows):
    expected = set()
    for (site, number), all_ in versions(rows).items():
        last = all_[-1]
        if last[5] is not None:
            known = [v for v in all_ if v[6] <= last[5]]
            then = (known[-1][6], *known[-1][2:5]) if known else (None,) * 4
            expected.add((site, number, last[5], *last[2:5], *then, bool(known) and then[1:] != last[2:5]))
    found = [tuple(r) for r in history.state_at_start(reservations).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_version_history_moves_every_version_twice_at_most(reservations):
    plan = history.version_history(reservations)._jdf.queryExecution().executedPlan().toString()
    # The cached rows' own plan is printed below their scan.
    assert plan.split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 2


def test_versions_are_searched_only_for_starts_between_them(spark, monkeypatch):
    at = [MIDNIGHT + timedelta(days=d) for d in range(5)]
    made = [(number, site, "ann@x.example", "a", f"v{i}", start, at[i]) for number, site, start in [(1, None, at[2]), (2, "s0", at[4]), (3, "s0", at[0])] for i in (1, 3)]
    searched = []
    as_of = history.as_of
    monkeypatch.setattr(history, "as_of", lambda versions, *rest: searched.extend(versions.collect()) or as_of(versions, *rest))
    found = {r.reservation_id: (r.known_at, r.vm_at_start, r.changed_since) for r in history.state_at_start(spark.createDataFrame(made, RESERVATIONS_SCHEMA)).collect()}
    assert found == {1: (at[1], "v1", True), 2: (at[3], "v3", False), 3: (None, None, False)}
    assert {r.reservation_id for r in searched} == {1}


def test_peak_load_matches_brute_force(reservations, rows):
    starts = defaultdict(list)
    for all_ in versions(rows).values():
        _, site, _, lab, vm, start, _ = all_[-1]
        if start is not None and vm is not None:
            starts[site, {"a": "a", "b": "b"}.get(lab)].append(start)
    expected = set()
    for group, times in starts.items():
        loads = {t: sum(t <= other < t + timedelta(minutes=60) for other in times) for t in times}
        top = max(loads.values())
        expected.add((*group, min(t for t, n in loads.items() if n == top), top))
    assert {tuple(r) for r in demand.peak_load(reservations, CATALOGUE).collect()} == expected


def test_double_bookings_match_brute_force(reservations, rows):
    last = [all_[-1] for all_ in versions(rows).values()]
    usable = [r for r in last if r[4] is not None and r[5] is not None and r[2] is not None and r[2].strip()]
    expected = {
        (a[1], a[4], a[0], a[2], a[5], b[0], b[2], b[5])
        for a in usable
        for b in usable
        if (a[1], a[4]) == (b[1], b[4]) and (a[5], a[0]) < (b[5], b[0]) and b[5] - a[5] <= timedelta(minutes=30) and _normalise(a[2]) != _normalise(b[2])
    }
    found = [tuple(r) for r in demand.double_bookings(reservations).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_only_reservations_near_another_are_searched_for_double_bookings(spark, monkeypatch):
    # Minutes from midnight, where a new period begins: 0 and 3000 are alone on their machines.
    starts = {"v0": [-45, -15, 15, 60, 91, 3000], "v1": [0], "v2": [-1500, -1470]}
    made = [(i, "s0", f"p{i}@x.example", "a", vm, MIDNIGHT + timedelta(minutes=m), MIDNIGHT) for i, (vm, m) in enumerate((vm, m) for vm, all_ in starts.items() for m in all_)]
    searched = []
    near_another = demand._near_another
    monkeypatch.setattr(demand, "_near_another", lambda *args: (found := near_another(*args), searched.extend(found.collect()))[0])
    found = {(r.first_id, r.second_id) for r in demand.double_bookings(spark.createDataFrame(made, RESERVATIONS_SCHEMA)).collect()}
    assert found == {(0, 1), (1, 2), (7, 8)}
    assert sorted(r.reservation_id for r in searched) == [0, 1, 2, 7, 8]


ROSTER = [("s0", e, n, None, "APAC", None) for e, n in [
    ("ann@x.example", "Ann Lee"), ("Bo@x.example", "Bo Straße"), ("bO@x.example", "Bo Strasse"), ("di@x.example", "Di"), (" ", "Ed"), (None, "Fay"), ("gus@x.example", "Ann Leeds"),
]]
LABS = [("Lab-One", 1, "a", "A"), ("Lab Two", 2, "b", "B")]


def test_repair_replaces_only_unique_near_misses_and_repeats_nothing(spark, tmp_path):
    made = [("ANN@x.example ", "lab–one"), ("ann@x.example", "Lab-One"), ("bo@x.example", "LAB  Two"), ("", ""), (None, None), ("no@x.example", "Lab 2")]
    rows = [(i, "s0", email, lab, "v", None, MIDNIGHT) for i, (email, lab) in enumerate(made)] + [(9, "s1", "ANN@x.example", "Lab-One", None, None, MIDNIGHT)]
    facts, roster = spark.createDataFrame(rows, RESERVATIONS_SCHEMA), spark.createDataFrame(ROSTER, EMPLOYEES_SCHEMA)
    catalogue = spark.createDataFrame(LABS, LAB_CATALOG_SCHEMA)
    repaired, audit = write_repaired(facts, roster, catalogue, str(tmp_path / "first"))
    found = spark.read.parquet(repaired)
    assert {(r.reservation_id, r.email, r.lab, r.email_repaired, r.lab_repaired) for r in found.collect()} == {
        (0, "ann@x.example", "Lab-One", True, True), (1, "ann@x.example", "Lab-One", False, False), (2, "bo@x.example", "Lab Two", False, True),
        (3, "", "", False, False), (4, None, None, False, False), (5, "no@x.example", "Lab 2", False, False), (9, "ANN@x.example", "Lab-One", False, False),
    }
    assert {(r.reservation_id, r.column, r.old_value, r.new_value) for r in spark.read.parquet(audit).collect()} == {
        (0, "email", "ANN@x.example ", "ann@x.example"), (0, "lab", "lab–one", "Lab-One"), (2, "lab", "LAB  Two", "Lab Two"),
    }
    again, nothing = write_repaired(found.select(*facts.columns), roster, catalogue, str(tmp_path / "second"))
    assert spark.read.parquet(nothing).count() == 0
    assert set(spark.read.parquet(again).select(*facts.columns).collect()) == set(found.select(*facts.columns).collect())


def test_people_are_linked_over_one_changed_character(spark):
    names = spark.createDataFrame([(n,) for n in ["ann  LEE", "Ann Le", "An Lee", "Ann Lees", "bo strasse", "D", "Dy", "Ed", "Fay", " ", "Nobody"]], "user_name string")
    found = {r.user_name: (r.name_distance, r.candidates, r.email) for r in repair.link_people(names, spark.createDataFrame(ROSTER, EMPLOYEES_SCHEMA)).collect()}
    nobody, ann, di = (None, 0, None), "ann@x.example", "di@x.example"
    assert found == {
        "ann  LEE": (0, 1, ann), "Ann Le": (1, 1, ann), "An Lee": (1, 1, ann), "Ann Lees": (1, 2, None), "bo strasse": (0, 2, None),
        "D": (1, 1, di), "Dy": (1, 1, di), "Ed": nobody, "Fay": nobody, " ": nobody, "Nobody": nobody,
    }


def test_restatement_equals_separate_reports(spark):
    draw = random.Random(2)
    times = [datetime(2025, 2, 1), datetime(2025, 3, 1)]
    made = [
        (i, draw.choice(["s0", "s1"]), draw.choice([e[1] for e in EMPLOYEES] + [None]), draw.choice(["a", "b", "z"]), draw.choice(["v", "v", None]),
         datetime(2024, 7, 1) + timedelta(days=draw.randrange(300)), datetime(2025, 1, 1) + timedelta(days=draw.randrange(100)))
        for i in range(300)
    ]
    facts, roster = spark.createDataFrame(made, RESERVATIONS_SCHEMA), spark.createDataFrame(EMPLOYEES, EMPLOYEES_SCHEMA)
    expected = set()
    for at in times:
        reports = []
        for known in (facts.where(facts["extracted_at"] <= at), facts):
            report = consolidate([usage_report(roster, known, CATALOGUE, REGIONS, at, 6).drop("site")], CATALOGUE)
            reports.append({r.user_name: (r.total_count, r.a_count, r.b_count) for r in report.collect()})
        before, now = reports
        expected |= {(at.date(), n, before[n][0], now[n][0], now[n][1] - before[n][1], now[n][2] - before[n][2]) for n in now if now[n] != before[n]}
    found = [tuple(r) for r in accounting.restatement(facts, roster, CATALOGUE, REGIONS, times, 6).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_epoch_seconds_do_not_depend_on_the_session_zone(spark):
    # 02:30 on this day does not exist in New York.
    times = [datetime(2024, 3, 10, 2, 30, 0, 500000), datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1), None]
    facts = spark.createDataFrame([(i, "s0", None, None, None, t, MIDNIGHT) for i, t in enumerate(times)], RESERVATIONS_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = {r.reservation_id: (r.start_epoch, r.start_second) for r in history.epoch_seconds(facts).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {0: (1710037800, datetime(2024, 3, 10, 2, 30)), 1: (-1, datetime(1969, 12, 31, 23, 59, 59)), 2: (0, datetime(1970, 1, 1)), 3: (None, None)}
