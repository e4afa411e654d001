"""Daily category counts that close, and a side table for rows that come too late.

A day (by start time) closes once the watermark, the latest extraction time seen
so far minus the allowed lateness, passes the day's end.  Reservations booked
ahead therefore close no day before it is over.  A closed day's
count is final and written once.  A row that arrives for a day already
closed is not counted there; it goes to the late-row table with the batch
it came in, so nothing is lost and the closed counts never change.

Each micro-batch commits its on-time counts, its late rows, the days it
closed and the new watermark under its batch id, so a batch replayed after a
restart is applied once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from labtally.sinks.commits import CommitLog
from labtally.spec import RESERVATIONS_SCHEMA, Catalogue

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("category_key", T.StringType()),
        T.StructField("reservations", T.LongType()),
    ]
)

LATE_SCHEMA = T.StructType([*RESERVATIONS_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("category_key", T.StringType())])


class LateRowTables:
    """The folders of one late-row job: open counts, closed days, late rows, progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.open = CommitLog(spark, f"{root}/open_counts")
        self.closed = CommitLog(spark, f"{root}/closed_days")
        self.late = CommitLog(spark, f"{root}/late_rows")
        self.progress = CommitLog(spark, f"{root}/progress")

    def watermark(self) -> datetime | None:
        latest = self.progress.latest()
        if not latest:
            return None
        note = latest[max(latest)].note
        return datetime.fromisoformat(note) if note else None


def _day_end(day_col):
    return F.date_add(day_col, 1).cast("timestamp_ntz")


def _write(log: CommitLog, unit: str, rows: DataFrame) -> None:
    if unit in log.committed_units():
        return
    location = log.new_location("batches", unit)
    rows.write.parquet(location)
    log.record(unit, location)


def start_late_row_watermark(
    stream: DataFrame,
    catalogue: Catalogue,
    root: str,
    checkpoint_dir: str,
    lateness: timedelta = timedelta(days=2),
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily category counts with closing days and the late-row table under ``root``."""
    tables = LateRowTables(stream.sparkSession, root)
    counted = stream.where(F.col("start_ts").isNotNull() & F.col("vm_name").isNotNull()).select(
        *RESERVATIONS_SCHEMA.fieldNames(),
        F.to_date("start_ts").alias("day"),
        catalogue.category_of(F.col("lab")).alias("category_key"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        unit = f"{int(batch_id):012d}"
        if unit in tables.progress.committed_units():
            return
        wm_prev = tables.watermark()
        if wm_prev is None:
            late_cond = F.lit(False)
        else:
            late_cond = _day_end(F.col("day")) <= F.lit(wm_prev.isoformat(sep=" ")).cast("timestamp_ntz")
        _write(tables.late, unit, batch.where(late_cond))
        on_time = batch.where(~late_cond).groupBy("site", "day", "category_key").agg(
            F.count(F.lit(1)).alias("reservations")
        )
        _write(tables.open, unit, on_time)
        batch_max = batch.agg(F.max("extracted_at").alias("m")).first().m
        candidates = [w for w in (wm_prev, batch_max - lateness if batch_max else None) if w is not None]
        wm_new = max(candidates) if candidates else None
        if wm_new is not None and wm_new != wm_prev:
            wm_lit = F.lit(wm_new.isoformat(sep=" ")).cast("timestamp_ntz")
            closing = _day_end(F.col("day")) <= wm_lit
            if wm_prev is not None:
                closing = closing & (_day_end(F.col("day")) > F.lit(wm_prev.isoformat(sep=" ")).cast("timestamp_ntz"))
            finals = (
                tables.open.read(COUNT_SCHEMA)
                .where(closing)
                .groupBy("site", "day", "category_key")
                .agg(F.sum("reservations").cast("long").alias("reservations"))
            )
            _write(tables.closed, unit, finals)
        tables.progress.record(unit, "", wm_new.isoformat() if wm_new else "")

    writer = counted.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def late_row_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site, day and category: counted rows, rows diverted as late, and
    whether the day has closed (open days show their running count)."""
    tables = LateRowTables(spark, root)
    keys = ["site", "day", "category_key"]
    closed = tables.closed.read(COUNT_SCHEMA).withColumn("closed", F.lit(True))
    totals = (
        tables.open.read(COUNT_SCHEMA)
        .groupBy(*keys)
        .agg(F.sum("reservations").cast("long").alias("reservations"))
    )
    closed_keys = closed.select(*[F.col(k).alias(f"_{k}") for k in keys])
    running = totals.join(
        closed_keys, [totals[k].eqNullSafe(closed_keys[f"_{k}"]) for k in keys], "left_anti"
    ).withColumn("closed", F.lit(False))
    counts = closed.unionByName(running)
    late = (
        tables.late.read(LATE_SCHEMA)
        .groupBy("site", "day", "category_key")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    joined = counts.join(late, [counts[k].eqNullSafe(late[k]) for k in keys], "full")
    return joined.select(
        *[F.coalesce(counts[k], late[k]).alias(k) for k in keys],
        F.coalesce(counts["reservations"], F.lit(0)).cast("long").alias("reservations"),
        F.coalesce(late["late_rows"], F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce(counts["closed"], F.lit(True)).alias("closed"),
    )
