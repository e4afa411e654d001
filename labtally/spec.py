"""Input schemas, the category catalogue and region presets.

Every job reads its inputs with the schemas declared here instead of inferring
them, so a wrongly typed source fails at the scan rather than producing a
silently different report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

RESERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("reservation_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("lab", T.StringType()),
        T.StructField("vm_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

LAB_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("lab_name", T.StringType()),
        T.StructField("category_no", T.IntegerType()),
        T.StructField("category_key", T.StringType()),
        T.StructField("category_label", T.StringType()),
    ]
)

REGION_PRESETS_SCHEMA = T.StructType(
    [
        T.StructField("preset_code", T.IntegerType()),
        T.StructField("region", T.StringType()),
    ]
)

SITE_REPORT_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "employees": EMPLOYEES_SCHEMA,
    "reservations": RESERVATIONS_SCHEMA,
    "lab_catalog": LAB_CATALOG_SCHEMA,
    "region_presets": REGION_PRESETS_SCHEMA,
    "site_report_exports": SITE_REPORT_EXPORTS_SCHEMA,
}

# Attribute columns of a report row, in output order.
ROSTER_ATTRIBUTES = ["manager", "region", "location"]

# Display headers of the fixed leading report columns, in output order.
LEADING_HEADERS = ["User Name", "Manager", "Region", "Location", "Reservations Total Count"]

# Header of every last-reservation column in the exchanged files.
LAST_RESERVATION_HEADER = "Last Reservation"

# Layout of dates inside exchanged site reports, and inside the consolidated CSV.
EXCHANGE_DATE_FORMAT = "yyyy/MM/dd HH:mm:ss"
CSV_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The default report period and region set of the scheduled job.
DEFAULT_MONTHS = 6
DEFAULT_PRESET = 3

# Largest catalogue the report accepts; each category adds two output columns.
MAX_CATEGORIES = 200
MAX_CATALOGUE_ROWS = 5000

# Largest region preset table that is gathered on the driver.
MAX_PRESET_ROWS = 10000


@dataclass(frozen=True)
class Category:
    """One report category: its key, display label and the lab names it covers."""

    key: str
    number: int
    label: str
    lab_names: tuple[str, ...]

    @property
    def count_col(self) -> str:
        return f"{self.key}_count"

    @property
    def last_col(self) -> str:
        return f"{self.key}_last"


@dataclass(frozen=True)
class Catalogue:
    """Ordered report categories.  The output schema of every report follows it."""

    categories: tuple[Category, ...]

    @classmethod
    def from_frame(cls, lab_catalog: DataFrame) -> "Catalogue":
        """Gather the catalogue table on the driver after checking its size.

        The catalogue decides the report's column set, so it must be known when
        the plan is built.  It is configuration, not data, and is bounded here.
        """
        rows = (
            lab_catalog.select("lab_name", "category_no", "category_key", "category_label")
            .limit(MAX_CATALOGUE_ROWS + 1)
            .collect()
        )
        if len(rows) > MAX_CATALOGUE_ROWS:
            raise ValueError(f"lab catalogue has more than {MAX_CATALOGUE_ROWS} rows")
        grouped: dict[str, dict] = {}
        for r in rows:
            if r.category_key is None or r.lab_name is None:
                continue
            entry = grouped.setdefault(
                r.category_key,
                {"number": r.category_no, "label": r.category_label, "labs": set()},
            )
            entry["labs"].add(r.lab_name)
        cats = tuple(
            Category(key, v["number"], v["label"], tuple(sorted(v["labs"])))
            for key, v in sorted(grouped.items(), key=lambda kv: (kv[1]["number"], kv[0]))
        )
        if len(cats) > MAX_CATEGORIES:
            raise ValueError(f"lab catalogue has more than {MAX_CATEGORIES} categories")
        return cls(cats)

    @property
    def keys(self) -> list[str]:
        return [c.key for c in self.categories]

    def count_columns(self) -> list[str]:
        return [c.count_col for c in self.categories]

    def last_columns(self) -> list[str]:
        return [c.last_col for c in self.categories]

    def measure_columns(self) -> list[str]:
        """Count and last-reservation columns, each count beside its date."""
        out = []
        for c in self.categories:
            out += [c.count_col, c.last_col]
        return out

    def report_columns(self, include_region: bool = True) -> list[str]:
        attrs = ROSTER_ATTRIBUTES if include_region else ["manager", "location"]
        return ["user_name", *attrs, "total_count", *self.measure_columns()]

    def category_of(self, lab: Column) -> Column:
        """Category key of a lab value by exact name, null when no category lists it."""
        expr = None
        for c in self.categories:
            cond = lab.isin(list(c.lab_names))
            expr = F.when(cond, F.lit(c.key)) if expr is None else expr.when(cond, F.lit(c.key))
        return F.lit(None).cast("string") if expr is None else expr

    def category_no_of(self, lab: Column) -> Column:
        expr = None
        for c in self.categories:
            cond = lab.isin(list(c.lab_names))
            value = F.lit(c.number).cast("int")
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return F.lit(None).cast("int") if expr is None else expr

    def positional_headers(self) -> list[str]:
        """Headers of an exchanged site report: dates numbered after the first."""
        out = list(LEADING_HEADERS)
        for i, c in enumerate(self.categories):
            suffix = "" if i == 0 else f".{i}"
            out += [c.label, LAST_RESERVATION_HEADER + suffix]
        return out

    def display_headers(self, include_region: bool = True) -> list[str]:
        """Headers of the consolidated CSV: every date column reads Last Reservation."""
        lead = list(LEADING_HEADERS)
        if not include_region:
            lead.remove("Region")
        out = lead
        for c in self.categories:
            out += [c.label, LAST_RESERVATION_HEADER]
        return out


def preset_regions(region_presets: DataFrame, preset: int) -> list[str]:
    """Regions of one preset, gathered on the driver after a size check."""
    rows = (
        region_presets.where(F.col("preset_code") == F.lit(preset))
        .select("region")
        .distinct()
        .limit(MAX_PRESET_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_PRESET_ROWS:
        raise ValueError(f"region preset {preset} has more than {MAX_PRESET_ROWS} regions")
    return sorted(r.region for r in rows if r.region is not None)
