"""Resumable tables: a monthly report history and a current-state table.

Both keep their rows in commit-logged folders (see ``commits``): work for a
unit is written to a fresh folder and becomes visible with its commit row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labtally.sinks.commits import CommitLog
from labtally.spec import RESERVATIONS_SCHEMA

STATE_KEY = ["site", "reservation_id"]


class MonthlyHistory:
    """Consolidated reports by report month, one row per (report_month, user_name).

    Writing a month again replaces that month's rows: the newest commit of a
    month is the one readers see.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def completed_months(self) -> set[date]:
        return {date.fromisoformat(u) for u in self.log.committed_units()}

    def write_month(self, month: date, rows: DataFrame) -> None:
        unit = month.isoformat()
        location = self.log.new_location("months", unit)
        rows.withColumn("report_month", F.lit(unit).cast("date")).write.parquet(location)
        self.log.record(unit, location)

    def read(self, schema: T.StructType) -> DataFrame:
        return self.log.read(schema)


class CurrentStateTable:
    """The latest version of every reservation, loaded batch by batch.

    A batch is identified by a non-negative integer that grows with arrival.
    Loading a batch that is already committed changes nothing; rows equal in
    ``(reservation_id, extracted_at)`` are identical, so a batch delivered
    again under another number changes nothing either.  Reads take the newest
    compacted snapshot plus every batch committed after it, as it came, and keep, per
    ``(site, reservation_id)``, the row with the greatest ``extracted_at``.
    Every ``compact_every`` batches the table folds itself into a new
    snapshot, so a read never has to merge more than that many batches.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.batches = CommitLog(spark, f"{self.root}/batches")
        self.snapshots = CommitLog(spark, f"{self.root}/snapshots")

    @staticmethod
    def _unit(batch_id: int) -> str:
        return f"{int(batch_id):012d}"

    def last_loaded(self) -> int | None:
        units = self.batches.committed_units()
        return max(int(u) for u in units) if units else None

    def load_batch(self, batch_id: int, rows: DataFrame) -> bool:
        """Upsert one batch; returns False when the batch was already loaded."""
        unit = self._unit(batch_id)
        if unit in self.batches.committed_units():
            return False
        location = self.batches.new_location("data", unit)
        rows.select(*RESERVATIONS_SCHEMA.fieldNames()).write.parquet(location)
        self.batches.record(unit, location)
        if self.compact_every and len(self._open_batches()[1]) >= self.compact_every:
            self.compact()
        return True

    def _open_batches(self) -> tuple[str | None, list[str]]:
        """The last snapshot and the committed batches that it does not hold, whatever their numbers."""
        snapshots = self.snapshots.latest()
        last = max(snapshots) if snapshots else None
        folded = set(snapshots[last].note.split()) if last else set()
        return last, sorted(self.batches.committed_units() - folded)

    def current(self) -> DataFrame:
        return self._state(*self._open_batches())

    def _state(self, snapshot: str | None, batches: list[str]) -> DataFrame:
        rows = self.batches.read(RESERVATIONS_SCHEMA, batches)
        if snapshot is not None:
            rows = rows.unionByName(self.snapshots.read(RESERVATIONS_SCHEMA, [snapshot]))
        return latest_rows(rows)

    def compact(self) -> None:
        """Fold every committed batch into a new snapshot, bounding read cost."""
        snapshot, batches = self._open_batches()
        if not batches:
            return
        unit = self._unit(int(snapshot) + 1 if snapshot else 0)
        location = self.snapshots.new_location("data", unit)
        self._state(snapshot, batches).write.parquet(location)
        folded = self.snapshots.latest()[snapshot].note.split() if snapshot else []
        self.snapshots.record(unit, location, " ".join([*folded, *batches]))


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per ``(site, reservation_id)`` the row with the greatest ``extracted_at``."""
    others = [c for c in RESERVATIONS_SCHEMA.fieldNames() if c not in (*STATE_KEY, "extracted_at")]
    return (
        rows.groupBy(*STATE_KEY)
        .agg(
            F.max_by(F.struct(*[F.col(c) for c in others]), F.col("extracted_at")).alias("_row"),
            F.max("extracted_at").alias("extracted_at"),
        )
        .select("reservation_id", "site", *[F.col(f"_row.{c}").alias(c) for c in others], "extracted_at")
        .select(*RESERVATIONS_SCHEMA.fieldNames())
    )
