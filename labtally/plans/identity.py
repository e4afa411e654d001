"""Jobs that find groups of emails tied together by machines or names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labtally.operators import identity as ops
from labtally.sources.tables import load_inputs


def shared_vm_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, clusters of emails that used the same VMs."""
    return ops.shared_vm_components(load_inputs(spark, tables_dir).reservations)


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of emails that share a full name, as the name-pooled report merges them."""
    return ops.identity_clusters(load_inputs(spark, tables_dir).employees)
