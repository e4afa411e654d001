"""Resumable tables and streams: stops, restarts, redelivery and half-written
attempts change nothing in what readers see."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest

from labtally.plans.lake import backfill_monthly_reports
from labtally.plans.reports import multi_site_usage_report
from labtally.sinks import state
from labtally.sinks.commits import CommitLog
from labtally.sinks.state import CurrentStateTable
from labtally.spec import RESERVATIONS_SCHEMA
from tests.sql_check import normalise


def _root(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"labtally-{name}-"), "t")


def test_uncommitted_attempt_is_invisible(spark):
    log = CommitLog(spark, _root("log"))
    spark.range(3).write.parquet(log.new_location("data", "a"))
    assert log.committed_units() == set()
    done = log.new_location("data", "a")
    spark.range(5).write.parquet(done)
    log.record("a", done)
    assert log.read(spark.range(1).schema).count() == 5


def test_backfill_resumes_and_reruns(spark, data_root):
    tables = f"{data_root}/sf0.001"
    months = (date(2025, 4, 1), date(2025, 6, 1))
    straight = backfill_monthly_reports(spark, tables, _root("straight"), *months)
    stopped_root = _root("stopped")
    backfill_monthly_reports(spark, tables, stopped_root, months[0], date(2025, 5, 1))
    resumed = backfill_monthly_reports(spark, tables, stopped_root, *months)
    assert resumed.completed_months() == {date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1)}
    schema = multi_site_usage_report(spark, tables).schema
    from pyspark.sql import types as T

    full = T.StructType([*schema.fields, T.StructField("report_month", T.DateType())])
    a, b = straight.read(full).collect(), resumed.read(full).collect()
    assert normalise(a) == normalise(b)
    again = backfill_monthly_reports(spark, tables, stopped_root, *months, rerun={date(2025, 5, 1)})
    c = again.read(full)
    assert c.groupBy("report_month", "user_name").count().where("count > 1").count() == 0
    assert normalise(c.collect()) == normalise(a)


def _batch(spark, rows):
    return spark.createDataFrame(rows, RESERVATIONS_SCHEMA)


def test_current_state_upserts_and_ignores_redelivery(spark):
    # Reservation extracts made up for the test: re-versioned ids, repeats and a redelivered batch.
    t0 = datetime(2025, 1, 1)
    def e(d):
        return t0 + timedelta(days=d)

    b0 = [(1, "s", "a@x", "L1", "v1", e(0), e(1)), (2, "s", "b@x", "L1", None, e(0), e(1)), (2, "s", "b@x", "L1", None, e(0), e(1))]
    b1 = [(1, "s", "a@x", "L2", "v9", e(0), e(5)), (3, "t", "c@x", None, "v3", None, e(5)), (1, "t", "z@x", "L1", "v1", e(0), e(5))]
    b2 = [(2, "s", "b@x", "L1", "v2", e(0), e(9))] + b1
    table = CurrentStateTable(spark, _root("state"))
    assert table.load_batch(0, _batch(spark, b0))
    assert table.load_batch(1, _batch(spark, b1))
    assert not table.load_batch(1, _batch(spark, b1))
    table.compact()
    resumed = CurrentStateTable(spark, table.root)
    assert resumed.last_loaded() == 1
    resumed.load_batch(2, _batch(spark, b2))
    got = {(r.site, r.reservation_id): (r.lab, r.vm_name, r.extracted_at) for r in resumed.current().collect()}
    assert got == {
        ("s", 1): ("L2", "v9", e(5)),
        ("s", 2): ("L1", "v2", e(9)),
        ("t", 3): (None, "v3", e(5)),
        ("t", 1): ("L1", "v1", e(5)),
    }


def test_a_batch_is_stored_without_a_shuffle(spark, monkeypatch):
    early, late = (datetime(2025, 1, d) for d in (1, 2))
    table = CurrentStateTable(spark, _root("plain"))
    with monkeypatch.context() as patch:
        patch.setattr(state, "latest_rows", lambda rows: pytest.fail("rows are compared while a batch is loaded"))
        table.load_batch(0, _batch(spark, [(1, "s", "a@x.example", "L", vm, early, at) for vm, at in (("v2", late), ("v1", early))]))
    assert [(r.vm_name, r.extracted_at) for r in table.current().collect()] == [("v2", late)]


def test_a_batch_with_a_lower_number_is_read_after_compaction(spark):
    # Made-up extracts that arrive out of order.
    row = lambda i: [(i, "s", "a@x", "L1", "v1", datetime(2025, 1, 1), datetime(2025, 1, i))]
    table = CurrentStateTable(spark, _root("order"))
    table.load_batch(5, _batch(spark, row(5)))
    table.compact()
    assert table.load_batch(3, _batch(spark, row(3)))
    assert {r.reservation_id for r in table.current().collect()} == {3, 5}
    table.compact()
    assert {r.reservation_id for r in table.current().collect()} == {3, 5}
