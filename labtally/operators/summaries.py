"""Summaries of the consolidated report: by region, manager and location,
category adoption, rankings and category pairs.

All of them start from the consolidated report (one row per user name).
Rankings avoid one window over a whole region: ranks come from a histogram
of totals, and top lists are cut per hash bucket before the final ranking.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.operators.activity import top_k
from labtally.spec import Catalogue


def region_category_summary(report: DataFrame, catalogue: Catalogue) -> DataFrame:
    """People, active people and summed counts per region of the consolidated report."""
    return report.groupBy("region").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("total_count") > 0, F.lit(1))).alias("active_members"),
        F.sum("total_count").cast("long").alias("total_count"),
        *[F.sum(c).cast("long").alias(c) for c in catalogue.count_columns()],
    )


def manager_team_summary(report: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Team size, active members, total and most used category per manager text."""
    sums = report.groupBy("manager").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.count(F.when(F.col("total_count") > 0, F.lit(1))).alias("active_members"),
        F.sum("total_count").cast("long").alias("total_count"),
        *[F.sum(c.count_col).cast("long").alias(c.key) for c in catalogue.categories],
    )
    # Largest sum first, smaller key on ties; null when every category sum is 0.
    ranked = F.array_min(
        F.array(*[F.struct((-F.col(c.key)).alias("neg"), F.lit(c.key).alias("key")) for c in catalogue.categories])
    )
    best = F.greatest(*[F.col(c.key) for c in catalogue.categories])
    top = F.when(best > 0, ranked["key"])
    return sums.select("manager", "team_size", "active_members", "total_count", top.alias("top_category"))


def location_usage_summary(report: DataFrame) -> DataFrame:
    """People, total and reservations per person per region and location."""
    return (
        report.groupBy("region", "location")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("total_count").cast("long").alias("total_count"))
        .withColumn("per_member", F.col("total_count") / F.col("members"))
    )


def _unpivot_counts(df: DataFrame, catalogue: Catalogue, keep: list[str], value: str) -> DataFrame:
    pairs = ", ".join(f"'{c.key}', `{c.count_col}`" for c in catalogue.categories)
    return df.selectExpr(*keep, f"stack({len(catalogue.categories)}, {pairs}) AS (category_key, {value})")


def category_adoption_by_region(report: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Per region and category: people, people with a count above 0, and their share."""
    per_region = report.groupBy("region").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.count(F.when(F.col(c.count_col) > 0, F.lit(1))).alias(c.count_col) for c in catalogue.categories],
    )
    long = _unpivot_counts(per_region, catalogue, ["region", "members"], "adopters")
    return long.select(
        "region",
        "category_key",
        "members",
        F.col("adopters").cast("long").alias("adopters"),
        (F.col("adopters") / F.col("members")).alias("adoption_rate"),
    )


def top_users_per_category(report: DataFrame, catalogue: Catalogue, k: int = 10) -> DataFrame:
    """The ``k`` heaviest users of every category (ties by name), from the consolidated report."""
    long = _unpivot_counts(report, catalogue, ["user_name"], "reservation_count").where(
        F.col("reservation_count") > 0
    )
    ranked = top_k(long, ["category_key"], [F.col("reservation_count").desc(), F.col("user_name").asc()], k)
    return ranked.select("category_key", "rank", "user_name", F.col("reservation_count").cast("long"))


def usage_rank_in_region(report: DataFrame) -> DataFrame:
    """Rank = 1 + rows of the region with a larger total (ties share a rank).

    Computed from the histogram of totals per region, which has one row per
    distinct total, instead of ordering every row of a region in one task.
    """
    hist = report.groupBy("region", "total_count").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("region").orderBy(F.col("total_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.withColumn("region_rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("long")).select(
        F.col("region").alias("_region"), F.col("total_count").alias("_total"), "region_rank"
    )
    joined = report.join(
        ranks,
        report["region"].eqNullSafe(ranks["_region"]) & (report["total_count"] == ranks["_total"]),
        "inner",
    )
    return joined.select("user_name", "region", "total_count", "region_rank")


def category_cross_usage(report: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Users of both categories of each pair, counted in one pass over the report."""
    pairs = list(combinations(catalogue.categories, 2))
    counts = report.agg(
        *[
            F.count(F.when((F.col(a.count_col) > 0) & (F.col(b.count_col) > 0), F.lit(1))).alias(f"{a.key}__{b.key}")
            for a, b in pairs
        ]
    )
    stack = ", ".join(f"'{a.key}', '{b.key}', `{a.key}__{b.key}`" for a, b in pairs)
    return counts.selectExpr(f"stack({len(pairs)}, {stack}) AS (cat_a, cat_b, users_both)").select(
        "cat_a", "cat_b", F.col("users_both").cast("long")
    )


def month_over_month(now: DataFrame, prev: DataFrame) -> DataFrame:
    """Full outer comparison of two reports by user name, with the change in total."""
    a = now.select("user_name", F.col("total_count").alias("total_now"))
    b = prev.select("user_name", F.col("total_count").alias("total_prev"))
    return a.join(b, ["user_name"], "full").select(
        "user_name",
        "total_now",
        "total_prev",
        (F.coalesce("total_now", F.lit(0)) - F.coalesce("total_prev", F.lit(0))).cast("long").alias("delta"),
    )


def usage_quantiles_by_region(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of totals per region (rank error 1/accuracy)."""
    q = F.percentile_approx("total_count", [0.5, 0.9, 0.99], accuracy)
    return report.groupBy("region").agg(F.count(F.lit(1)).alias("members"), q.alias("_q")).select(
        "region",
        "members",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
