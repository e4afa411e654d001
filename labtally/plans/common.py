"""Settings shared by the packaged jobs and helpers to resolve them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.sources.tables import ReportInputs, load_inputs
from labtally.spec import Catalogue, preset_regions

# Report time of the packaged jobs.  A fixed time makes every run of a job over
# the same tables give the same rows; pass ``as_of`` to report at another time.
REPORT_AS_OF = datetime(2025, 8, 31, 12, 0, 0)

# The same time as SQL text, for the check queries.
REPORT_AS_OF_SQL = "TIMESTAMP '2025-08-31 12:00:00'"

# Category keys of the report columns, c01 to c10, for the check queries.
CATEGORY_KEYS = [f"c{i:02d}" for i in range(1, 11)]


def per_category(template: str, sep: str = ",\n       ") -> str:
    """Repeat a SQL fragment for every category.

    ``{k}`` is the key; ``{cnt}`` and ``{dt}`` are the 1-based positions of the
    category's count and date among the fields of an exported report line.
    """
    return sep.join(
        template.format(k=k, cnt=4 + 2 * i, dt=5 + 2 * i) for i, k in enumerate(CATEGORY_KEYS, start=1)
    )


def default_site(employees: DataFrame) -> str:
    """The first site of the roster in binary order: one aggregated value."""
    row = employees.agg(F.min("site").alias("site")).first()
    if row is None or row.site is None:
        raise ValueError("the roster names no site")
    return row.site


def resolve(spark: SparkSession, tables_dir: str, preset: int) -> tuple[ReportInputs, Catalogue, list[str]]:
    """The report inputs, the catalogue and the preset's regions for a job over ``tables_dir``."""
    inputs = load_inputs(spark, tables_dir)
    catalogue = Catalogue.from_frame(inputs.lab_catalog)
    regions = preset_regions(inputs.region_presets, preset)
    return inputs, catalogue, regions
