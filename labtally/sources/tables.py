"""Lake tables read with declared schemas.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder
of part files, possibly partitioned by ``site``).  Filters on ``site`` and
column selections reach the Parquet scan, so a single-site job reads only that
site's row groups and only the columns it uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labtally.spec import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never an inferred one)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ReportInputs:
    """The four tables every usage report reads."""

    employees: DataFrame
    reservations: DataFrame
    lab_catalog: DataFrame
    region_presets: DataFrame

    def for_site(self, site: str) -> "ReportInputs":
        """The same inputs restricted to one site database."""
        from pyspark.sql import functions as F

        return ReportInputs(
            self.employees.where(F.col("site") == F.lit(site)),
            self.reservations.where(F.col("site") == F.lit(site)),
            self.lab_catalog,
            self.region_presets,
        )


def load_inputs(spark: SparkSession, root: str) -> ReportInputs:
    """The four report inputs under ``root``, each with its declared schema."""
    return ReportInputs(
        read_table(spark, root, "employees"),
        read_table(spark, root, "reservations"),
        read_table(spark, root, "lab_catalog"),
        read_table(spark, root, "region_presets"),
    )
