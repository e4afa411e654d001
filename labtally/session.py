"""Session settings and the shared work folder.

Jobs that write files (exports, lake tables, checkpoints) put run folders
under the cluster's ``spark.checkpoint.dir``, which must name storage that
every executor and the driver share.  Each run takes a new folder, so no run
ever clears another's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution with skew-join splitting,
# a UTC session and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark remove the checkpoint files of this application once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "labtally", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without that setting falls back to a fresh
    temporary folder on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="labtally-")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name no earlier run has used, under the shared work folder."""
    return f"{work_root(spark)}/labtally/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared work folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = new_run_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
