"""Where a site's roster and reservations come from.

A site is either a slice of the lake tables (``LakeSite``) or a live site
database read over JDBC (``JdbcSite``).  Each returns both tables with the
declared schemas and a ``site`` column, so any mix of sites unions into one
plan keyed by site.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.sources.tables import read_table
from labtally.spec import EMPLOYEES_SCHEMA, RESERVATIONS_SCHEMA


@dataclass(frozen=True)
class LakeSite:
    """One site's rows of the lake tables under ``root``."""

    name: str
    root: str

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        site = F.col("site") == F.lit(self.name)
        return (
            read_table(spark, self.root, "employees").where(site),
            read_table(spark, self.root, "reservations").where(site),
        )


@dataclass(frozen=True)
class JdbcSite:
    """A site database reached over JDBC.

    ``employees_table`` and ``reservations_table`` name the source tables; the
    reservations read is split into ``num_partitions`` id ranges plus one range
    for null ids, so every row is read exactly once in parallel.
    """

    name: str
    url: str
    properties: dict = field(default_factory=dict)
    employees_table: str = "employees"
    reservations_table: str = "reservations"
    id_bounds: tuple[int, int] | None = None
    num_partitions: int = 8

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        from labtally.sources.jdbc import read_jdbc_table

        emp = read_jdbc_table(spark, self.url, self.employees_table, EMPLOYEES_SCHEMA, self.properties, site=self.name)
        res = read_jdbc_table(
            spark,
            self.url,
            self.reservations_table,
            RESERVATIONS_SCHEMA,
            self.properties,
            site=self.name,
            split_column="reservation_id",
            bounds=self.id_bounds,
            num_partitions=self.num_partitions,
        )
        return emp, res


def read_sites(spark: SparkSession, sites: list) -> tuple[DataFrame, DataFrame]:
    """Union the roster and reservations of every site.

    A site whose read fails raises and fails the job; a site with no rows
    simply adds nothing.
    """
    if not sites:
        raise ValueError("at least one site is required")
    names = [s.name for s in sites]
    if len(set(names)) != len(names):
        raise ValueError("site names must be unique")
    pairs = [s.read(spark) for s in sites]
    emp = pairs[0][0]
    res = pairs[0][1]
    for e, r in pairs[1:]:
        emp = emp.unionByName(e)
        res = res.unionByName(r)
    return emp, res
