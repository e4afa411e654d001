"""Roll reservation totals up management chains.

Managers are free text; a chain step exists where a manager's text equals a
user name in the consolidated report.  Ancestor pairs are expanded one level
per round (each person paired with every manager above them, at the smallest
depth), so the work is the sum of chain lengths, and a cycle in the manager
texts ends because a pair is never added twice.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.session import ensure_checkpoint_dir


def ancestor_pairs(report: DataFrame) -> DataFrame:
    """``(user_name, ancestor, depth)`` for every manager above each person."""
    ensure_checkpoint_dir(report.sparkSession)
    edges = report.where(F.col("manager").isNotNull()).select(
        F.col("user_name").alias("_child"), F.col("manager").alias("_parent")
    )
    frontier = edges.select(
        F.col("_child").alias("user_name"), F.col("_parent").alias("ancestor"), F.lit(1).alias("depth")
    ).where(F.col("user_name") != F.col("ancestor")).checkpoint()
    pairs = frontier
    for depth in count(2):
        step = (
            frontier.join(edges, frontier["ancestor"] == edges["_child"])
            .select("user_name", F.col("_parent").alias("ancestor"), F.lit(depth).alias("depth"))
            .where(F.col("user_name") != F.col("ancestor"))
            .dropDuplicates(["user_name", "ancestor"])
        )
        fresh = step.join(pairs.select("user_name", "ancestor"), ["user_name", "ancestor"], "left_anti").checkpoint()
        if fresh.isEmpty():
            return pairs
        pairs = pairs.unionByName(fresh).checkpoint()
        frontier = fresh


def manager_chain_rollup(report: DataFrame) -> DataFrame:
    """Per manager text: direct reports and their reservations, everyone
    below in the chain and their reservations, and the deepest level below."""
    totals = report.select("user_name", "total_count")
    pairs = ancestor_pairs(report).join(totals, ["user_name"])
    rolled = pairs.groupBy(F.col("ancestor").alias("manager")).agg(
        F.count(F.when(F.col("depth") == 1, F.lit(1))).alias("direct_reports"),
        F.sum(F.when(F.col("depth") == 1, F.col("total_count")).otherwise(F.lit(0))).cast("long").alias("direct_total"),
        F.count(F.lit(1)).alias("chain_members"),
        F.sum("total_count").cast("long").alias("chain_total"),
        F.max("depth").cast("int").alias("chain_depth"),
    )
    own = totals.select(F.col("user_name").alias("manager"), F.col("total_count").alias("own_total"))
    return rolled.join(own, ["manager"], "left").withColumn("in_report", F.col("own_total").isNotNull())
