"""A small hand-built roster and reservation set with every edge the report has.

All names, emails and sites are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from labtally.spec import EMPLOYEES_SCHEMA, RESERVATIONS_SCHEMA, Catalogue, Category

AS_OF = datetime(2024, 8, 31, 12, 0, 0)
REGIONS = ["APAC", "EMEA & CALA", "North America"]
CATALOGUE = Catalogue((Category("a", 1, "Lab A", ("a",)), Category("b", 2, "Lab B", ("b", "b-demo"))))

EMPLOYEES = [
    ("s0", "ann@example.com", "Ann", "Max", "APAC", "Tokyo"),
    ("s0", "bo1@example.com", "Bo", "Max", "APAC", "Seoul"),
    ("s0", "bo2@example.com", "Bo", "Zoe", "Other", "Oslo"),
    ("s0", "cy@example.com", "Cy", "Zoe", "North America", "Austin"),
    ("s0", "cy@example.com", "Cy", "Zoe", "North America", "Austin"),
    ("s0", "di@example.com", "Di", None, "EMEA & CALA", "São Paulo"),
    ("s0", "ed1@example.com", "Ed", "Max", "APAC", "Tokyo"),
    ("s0", "ed2@example.com", "Ed", "Zoe", "APAC", "Delhi"),
    ("s0", "nn@example.com", None, "Max", "APAC", "Tokyo"),
    ("s1", "ann@example.com", "Ann", "Zoe", "APAC", "Osaka"),
    ("s1", "fay@example.com", "Fay", 'Lee, "Jr"', "North America", "Boston"),
]


def _t(text):
    return None if text is None else datetime.fromisoformat(text)


_RES = [
    ("s0", "ann@example.com", "a", "v1", "2024-02-29 12:00:00"),
    ("s0", "ann@example.com", "a", "v1", "2024-02-29 11:59:59"),
    ("s0", "ann@example.com", "b-demo", "v1", "2024-08-31 12:00:00"),
    ("s0", "ann@example.com", "b", "v2", "2024-08-31 12:00:01"),
    ("s0", "ann@example.com", "z", "v3", "2024-05-01 09:00:00"),
    ("s0", "ann@example.com", None, "v4", "2024-05-02 09:00:00"),
    ("s0", "ann@example.com", "a", None, "2024-06-01 09:00:00"),
    ("s0", "ann@example.com", "a", "v5", None),
    ("s0", "bo1@example.com", "a", "v6", "2024-04-01 09:00:00"),
    ("s0", "bo2@example.com", "a", "v7", "2024-04-02 09:00:00"),
    ("s0", "cy@example.com", "b", "v8", "2024-07-01 09:00:00"),
    ("s0", "cy@example.com", "a", "v9", "2020-01-01 09:00:00"),
    ("s0", "ed1@example.com", "b", "v10", "2024-03-15 09:00:00"),
    ("s0", "nn@example.com", "a", "v11", "2024-04-01 09:00:00"),
    ("s0", "ghost@example.com", "a", "v12", "2024-04-01 09:00:00"),
    ("s0", None, "a", "v13", "2024-04-01 09:00:00"),
    ("s1", "ann@example.com", "a", "v14", "2024-07-04 09:00:00"),
    ("s1", "fay@example.com", "b", "v15", "2024-08-01 09:00:00"),
    ("s1", "cy@example.com", "a", "v16", "2024-08-02 09:00:00"),
]

RESERVATIONS = [
    (i + 1, site, email, lab, vm, _t(start), datetime(2024, 9, 1)) for i, (site, email, lab, vm, start) in enumerate(_RES)
]

T = _t
EXPECTED_SITE = [
    ("s0", "Ann", "Max", "APAC", "Tokyo", 4, 1, T("2024-06-01 09:00:00"), 1, T("2024-08-31 12:00:01")),
    ("s0", "Bo", "Max", "APAC", "Seoul", 2, 2, T("2024-04-02 09:00:00"), 0, None),
    ("s0", "Cy", "Zoe", "North America", "Austin", 2, 0, T("2020-01-01 09:00:00"), 2, T("2024-07-01 09:00:00")),
    ("s0", "Di", None, "EMEA & CALA", "São Paulo", 0, 0, None, 0, None),
    ("s0", "Ed", "Max", "APAC", "Tokyo", 1, 0, None, 1, T("2024-03-15 09:00:00")),
    ("s0", "Ed", "Zoe", "APAC", "Delhi", 1, 0, None, 1, T("2024-03-15 09:00:00")),
    ("s0", None, "Max", "APAC", "Tokyo", 0, 0, None, 0, None),
    ("s1", "Ann", "Zoe", "APAC", "Osaka", 1, 1, T("2024-07-04 09:00:00"), 0, None),
    ("s1", "Fay", 'Lee, "Jr"', "North America", "Boston", 1, 0, None, 1, T("2024-08-01 09:00:00")),
]

EXPECTED_MERGED = [
    ("Ann", "Zoe", "APAC", "Tokyo", 5, 2, T("2024-07-04 09:00:00"), 1, T("2024-08-31 12:00:01")),
    ("Bo", "Max", "APAC", "Seoul", 2, 2, T("2024-04-02 09:00:00"), 0, None),
    ("Cy", "Zoe", "North America", "Austin", 2, 0, T("2020-01-01 09:00:00"), 2, T("2024-07-01 09:00:00")),
    ("Ed", "Zoe", "APAC", "Tokyo", 2, 0, None, 2, T("2024-03-15 09:00:00")),
    ("Fay", 'Lee, "Jr"', "North America", "Boston", 1, 0, None, 1, T("2024-08-01 09:00:00")),
    ("Di", None, "EMEA & CALA", "São Paulo", 0, 0, None, 0, None),
]


def frames(spark):
    return (
        spark.createDataFrame(EMPLOYEES, EMPLOYEES_SCHEMA),
        spark.createDataFrame(RESERVATIONS, RESERVATIONS_SCHEMA),
    )
