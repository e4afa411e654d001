"""Jobs over the versions of reservations and over how many start together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labtally.operators import demand, history
from labtally.sources.tables import load_inputs, read_table
from labtally.spec import Catalogue


def reservation_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every reservation with the period in which it was on record."""
    return history.version_history(read_table(spark, tables_dir, "reservations"))


def reservation_state_at_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was on record for each reservation when it started, and whether it changed later."""
    return history.state_at_start(read_table(spark, tables_dir, "reservations"))


def reservation_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start times as epoch seconds and back, as report windows are exchanged with the sites."""
    return history.epoch_seconds(read_table(spark, tables_dir, "reservations"))


def peak_reservation_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour that each site and lab category ever had."""
    inputs = load_inputs(spark, tables_dir)
    return demand.peak_load(inputs.reservations, Catalogue.from_frame(inputs.lab_catalog))


def double_booked_machines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations of one machine by different people within half an hour."""
    return demand.double_bookings(read_table(spark, tables_dir, "reservations"))


RESERVATION_VERSION_HISTORY_SQL = """WITH versions AS (SELECT DISTINCT * FROM reservations),
compared AS (
  SELECT *, row(email, lab, vm_name, start_ts) IS DISTINCT FROM
            lag(row(email, lab, vm_name, start_ts)) OVER (PARTITION BY site, reservation_id ORDER BY extracted_at) AS changed
  FROM versions)
SELECT site, reservation_id, email, lab, vm_name, start_ts, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY site, reservation_id ORDER BY extracted_at) AS valid_to
FROM compared WHERE changed"""

_LATEST = """latest AS (
  SELECT * FROM reservations
  QUALIFY row_number() OVER (PARTITION BY site, reservation_id ORDER BY extracted_at DESC) = 1)"""

RESERVATION_STATE_AT_START_SQL = f"""WITH {_LATEST},
known AS (
  SELECT l.site, l.reservation_id, v.extracted_at, v.email, v.lab, v.vm_name
  FROM latest l JOIN reservations v ON v.site = l.site AND v.reservation_id = l.reservation_id AND v.extracted_at <= l.start_ts
  QUALIFY row_number() OVER (PARTITION BY l.site, l.reservation_id ORDER BY v.extracted_at DESC) = 1)
SELECT l.site, l.reservation_id, l.start_ts, l.email, l.lab, l.vm_name, k.extracted_at AS known_at,
       k.email AS email_at_start, k.lab AS lab_at_start, k.vm_name AS vm_at_start,
       k.extracted_at IS NOT NULL AND (k.email IS DISTINCT FROM l.email OR k.lab IS DISTINCT FROM l.lab
                                       OR k.vm_name IS DISTINCT FROM l.vm_name) AS changed_since
FROM latest l LEFT JOIN known k ON k.site = l.site AND k.reservation_id = l.reservation_id
WHERE l.start_ts IS NOT NULL"""

RESERVATION_EPOCH_SECONDS_SQL = """SELECT reservation_id, site, extracted_at,
       CAST(floor(epoch_us(start_ts) / 1000000) AS BIGINT) AS start_epoch, date_trunc('second', start_ts) AS start_second
FROM reservations"""

PEAK_RESERVATION_LOAD_SQL = f"""WITH {_LATEST},
counted AS (
  SELECT l.site, c.category_key, l.start_ts FROM latest l LEFT JOIN lab_catalog c ON l.lab = c.lab_name
  WHERE l.start_ts IS NOT NULL AND l.vm_name IS NOT NULL),
loads AS (
  SELECT *, count(*) OVER (PARTITION BY site, category_key ORDER BY start_ts
                           RANGE BETWEEN CURRENT ROW AND INTERVAL '3599.999999 seconds' FOLLOWING) AS load
  FROM counted)
SELECT site, category_key, min_by(start_ts, (-load, start_ts)) AS peak_start, max(load) AS peak_reservations
FROM loads GROUP BY site, category_key"""
