"""An append-only log of finished units of work.

Resumable jobs (a backfill month, a loaded batch, a streamed micro-batch)
write each unit's rows to a folder no other attempt uses, then append one
commit row naming that folder.  Readers see committed folders only, so a job
stopped half way leaves nothing visible, a rerun writes a new attempt, and no
step ever deletes or rewrites earlier files.  The log holds one row per unit,
so it stays small enough to read on the driver.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("unit", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class CommitLog:
    """Commit records under ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_commits"

    def new_location(self, kind: str, unit: str) -> str:
        """A folder for one attempt at one unit."""
        return f"{self.root}/{kind}/unit={unit}/attempt={uuid.uuid4().hex}"

    def record(self, unit: str, location: str, note: str = "") -> None:
        stamp = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        row = self.spark.createDataFrame([(unit, location, stamp, note)], _LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def entries(self) -> list:
        if not path_exists(self.spark, self.path):
            return []
        return sorted(self.spark.read.schema(_LOG_SCHEMA).parquet(self.path).collect(), key=lambda r: r.committed_at)

    def latest(self) -> dict[str, object]:
        """The most recent commit of every unit."""
        out: dict[str, object] = {}
        for r in self.entries():
            out[r.unit] = r
        return out

    def committed_units(self) -> set[str]:
        return set(self.latest())

    def read(self, schema: T.StructType, units: list[str] | None = None) -> DataFrame:
        """Rows of the latest commit of every (or every listed) unit."""
        latest = self.latest()
        chosen = [latest[u].location for u in (units if units is not None else sorted(latest)) if u in latest]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*chosen)
