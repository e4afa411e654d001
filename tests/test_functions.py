"""Column functions: calendar months, epoch seconds, parsing, folding, and
JDBC read ranges that cover every row exactly once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from labtally.functions.text import casefold, normalise_label
from labtally.functions.time import (
    as_of_literal,
    epoch_seconds_to_ts,
    parse_ts,
    subtract_months,
    to_epoch_seconds,
    window_bounds,
)
from labtally.sources.jdbc import range_predicates
from labtally.sources.pushdown import shift_months


def test_subtract_months_clamps_and_keeps_time(spark):
    row = spark.range(1).select(
        subtract_months(as_of_literal(datetime(2024, 8, 31, 12, 0, 0)), 6).alias("a"),
        subtract_months(as_of_literal(datetime(2025, 3, 31, 23, 59, 59)), 1).alias("b"),
        subtract_months(as_of_literal(datetime(2024, 1, 15, 0, 0, 0)), 13).alias("c"),
    ).first()
    assert row.a == datetime(2024, 2, 29, 12, 0, 0)
    assert row.b == datetime(2025, 2, 28, 23, 59, 59)
    assert row.c == datetime(2022, 12, 15)
    assert shift_months(datetime(2024, 8, 31, 12), -6) == row.a
    assert shift_months(datetime(2025, 3, 31, 23, 59, 59), -1) == row.b


def test_as_of_is_cut_to_whole_seconds(spark):
    lo, hi = window_bounds(datetime(2024, 8, 31, 12, 0, 0, 999999), 6)
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert row.hi == datetime(2024, 8, 31, 12, 0, 0)


def test_epoch_seconds_round_trip(spark):
    ts = [datetime(1970, 1, 1), datetime(2024, 2, 29, 12, 0, 0, 500000), datetime(1969, 12, 31, 23, 59, 59)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = df.select(to_epoch_seconds(F.col("t")).alias("s")).select("s", epoch_seconds_to_ts(F.col("s")).alias("back")).collect()
    assert [r.s for r in got] == [0, 1709208000, -1]
    assert [r.back for r in got] == [datetime(1970, 1, 1), datetime(2024, 2, 29, 12, 0, 0), datetime(1969, 12, 31, 23, 59, 59)]


def test_parse_ts_keeps_wall_clock_in_any_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024/03/10 02:30:00",)], "v string")
        got = df.select(parse_ts(F.col("v"), "yyyy/MM/dd HH:mm:ss")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime(2024, 3, 10, 2, 30, 0)


def test_parse_ts_rejects_malformed_text(spark):
    df = spark.createDataFrame([("2024/03/15 09:00:00",), ("",), ("2024/02/30 00:00:00",), ("2024/3/5 09:00:00",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_ts(F.col("v"), "yyyy/MM/dd HH:mm:ss")).collect()]
    assert got == [datetime(2024, 3, 15, 9), None, None, None, None]


def test_folding_and_label_normalisation(spark):
    df = spark.createDataFrame([("Straße",), ("API Gate – SSO",), ("  Cloud   Orchestrator ",), ("ＡＰＩ",)], "v string")
    got = df.select(casefold(F.col("v")).alias("f"), normalise_label(F.col("v")).alias("n")).collect()
    assert got[0].f == "strasse"
    assert got[1].n == "api gate - sso"
    assert got[2].n == "cloud orchestrator"
    assert got[3].n == "api"


def test_range_predicates_cover_every_row_once(spark):
    ids = [None, -5, 0, 1, 7, 8, 99, 100, 101, 10**12, None]
    df = spark.createDataFrame([(i,) for i in ids], "reservation_id bigint").withColumn("row", F.monotonically_increasing_id())
    preds = range_predicates("reservation_id", 0, 100, 4)
    seen = []
    for p in preds:
        seen += [r.row for r in df.where(p).collect()]
    assert sorted(seen) == sorted(r.row for r in df.collect())
