"""Groups of emails the report treats as one person, and groups tied by machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.operators.graph import person_components


def shared_vm_components(reservations: DataFrame) -> DataFrame:
    """Per site, emails connected through VMs they both reserved (transitively)."""
    links = (
        reservations.where(F.col("email").isNotNull() & F.col("vm_name").isNotNull())
        .select("site", F.col("email").alias("person"), F.col("vm_name").alias("item"))
        .distinct()
    )
    comps = person_components(links, scope="site")
    return comps.select("site", F.col("person").alias("email"), "component_id", "component_size")


def identity_clusters(employees: DataFrame) -> DataFrame:
    """Emails connected by sharing an exact full name anywhere, transitively,
    with how many distinct names each cluster carries."""
    rows = employees.where(F.col("email").isNotNull())
    named = rows.where(F.col("full_name").isNotNull()).select(
        F.col("email").alias("person"), F.col("full_name").alias("item")
    ).distinct()
    comps = person_components(named).select(F.col("person").alias("email"), "component_id")
    emails = rows.select("email").distinct()
    labelled = emails.join(comps, ["email"], "left").withColumn(
        "cluster_id", F.coalesce(F.col("component_id"), F.col("email"))
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    names = (
        rows.join(labelled.select("email", "cluster_id"), ["email"])
        .groupBy("cluster_id")
        .agg(F.count_distinct("full_name").alias("names"))
    )
    return (
        labelled.join(sizes, ["cluster_id"])
        .join(names, ["cluster_id"], "left")
        .select("email", "cluster_id", "cluster_size", F.coalesce("names", F.lit(0)).cast("long").alias("names"))
    )
