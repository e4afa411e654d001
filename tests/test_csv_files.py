"""Bytes of the written CSV files: byte-order mark, CR LF, minimal quoting,
header layouts, date formats, empty fields, ordering and the read-back."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from labtally.operators.merge import consolidate
from labtally.operators.report import usage_report
from labtally.functions.time import format_ts
from labtally.sinks.csv import read_lines, write_consolidated_csv, write_site_report_csv
from tests import fixture_data as fx


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="labtally-csv-"), "out")


def _bytes(path):
    return open(path.replace("file:", ""), "rb").read()


@pytest.fixture(scope="module")
def reports(spark):
    emp, res = fx.frames(spark)
    sites = usage_report(emp, res, fx.CATALOGUE, fx.REGIONS, fx.AS_OF, 6)
    return sites, consolidate([sites.drop("site")], fx.CATALOGUE)


def test_consolidated_file(spark, reports):
    _, merged = reports
    folder = _folder()
    path = write_consolidated_csv(spark, merged, fx.CATALOGUE, folder)
    files = [f for f in os.listdir(folder) if not f.startswith(".") and f != "_SUCCESS"]
    assert files == ["usage_report.csv"]
    data = _bytes(path)
    assert data.startswith("﻿".encode("utf-8"))
    lines = data.decode("utf-8").split("\r\n")
    assert lines[-1] == ""
    assert lines[0] == (
        "﻿User Name,Manager,Region,Location,Reservations Total Count,"
        "Lab A,Last Reservation,Lab B,Last Reservation"
    )
    assert lines[1] == "Ann,Zoe,APAC,Tokyo,5,2,2024-07-04 09:00:00,1,2024-08-31 12:00:01"
    assert lines[5] == 'Fay,"Lee, ""Jr""",North America,Boston,1,0,,1,2024-08-01 09:00:00'
    assert lines[6] == "Di,,EMEA & CALA,São Paulo,0,0,,0,"
    assert len(lines) == 8
    assert "\n" not in data.decode("utf-8").replace("\r\n", "")


def test_read_back_numbers_lines_in_file_order(spark, reports):
    _, merged = reports
    path = write_consolidated_csv(spark, merged, fx.CATALOGUE, _folder())
    got = [(r.line_no, r.line) for r in read_lines(spark, path).orderBy("line_no").collect()]
    expected = _bytes(path).decode("utf-8").split("\r\n")[:-1]
    assert got == list(enumerate(expected, start=1))


def test_a_new_report_replaces_only_its_own_file(spark, reports):
    _, merged = reports
    folder = _folder()
    path = write_consolidated_csv(spark, merged, fx.CATALOGUE, folder)
    first = _bytes(path)
    other = path.replace("file:", "").replace("usage_report.csv", "notes.txt")
    with open(other, "w") as notes:
        notes.write("kept")
    assert write_consolidated_csv(spark, merged.limit(1), fx.CATALOGUE, folder) == path
    assert first.startswith(_bytes(path)) and len(_bytes(path)) < len(first)
    assert open(other).read() == "kept"


def test_dates_are_the_same_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2025-03-09 02:30:00.5").cast("timestamp_ntz")
        assert spark.range(1).select(format_ts(ts, "yyyy/MM/dd HH:mm:ss")).first()[0] == "2025/03/09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_site_file_positional_header_and_slash_dates(spark, reports):
    sites, _ = reports
    s0 = sites.where("site = 's0'").drop("site")
    path = write_site_report_csv(spark, s0, fx.CATALOGUE, _folder())
    lines = _bytes(path).decode("utf-8").split("\r\n")[:-1]
    assert lines[0] == "User Name,Manager,Region,Location,Reservations Total Count,Lab A,Last Reservation,Lab B,Last Reservation.1"
    assert not lines[0].startswith("﻿")
    assert "Ann,Max,APAC,Tokyo,4,1,2024/06/01 09:00:00,1,2024/08/31 12:00:01" in lines[1:]
    assert ",Max,APAC,Tokyo,0,0,,0," in lines[1:]
    assert len(lines) == 8


def test_headerless_and_empty(spark, reports):
    sites, _ = reports
    s1 = sites.where("site = 's1'").drop("site")
    path = write_site_report_csv(spark, s1, fx.CATALOGUE, _folder(), header=False)
    lines = _bytes(path).decode("utf-8").split("\r\n")
    assert sorted(lines[:-1]) == ["Ann,Zoe,APAC,Osaka,1,1,2024/07/04 09:00:00,0,", 'Fay,"Lee, ""Jr""",North America,Boston,1,0,,1,2024/08/01 09:00:00']
    empty = write_site_report_csv(spark, s1.where("false"), fx.CATALOGUE, _folder(), header=False)
    assert _bytes(empty) == b""


def test_fields_with_line_breaks_are_quoted(spark):
    from labtally.functions.text import csv_field
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a\nb",), ("c\rd",), ('e"f',), ("plain ",), (None,)], "v string")
    got = [r[0] for r in df.select(csv_field(F.col("v"))).collect()]
    assert got == ['"a\nb"', '"c\rd"', '"e""f"', "plain ", ""]
