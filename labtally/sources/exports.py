"""Stored site-report exports: positional text lines bound to the report schema.

Remote sites deliver finished site reports as lines of text fields.  Fields
bind by position: user name, manager, region, location, total count, then a
count and a last-reservation date per category.  A line is valid when it has
exactly that many fields, every count is plain ASCII digits, and every
non-empty date is a real date-time written ``yyyy/MM/dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.functions.time import parse_ts
from labtally.spec import EXCHANGE_DATE_FORMAT, Catalogue

EXPORT_KEY = ["site", "exported_at", "line_no"]

_DIGITS = r"\A[0-9]+\z"


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _positions(catalogue: Catalogue) -> dict:
    n = len(catalogue.categories)
    counts = {"total_count": 4}
    dates = {}
    for i, c in enumerate(catalogue.categories):
        counts[c.count_col] = 5 + 2 * i
        dates[c.last_col] = 6 + 2 * i
    return {"width": 5 + 2 * n, "counts": counts, "dates": dates}


def parse_exports(exports: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Type every distinct export line and say why a line is invalid.

    Returns ``site, exported_at, line_no``, the report columns, and ``problem``
    (null for a valid line, else ``field_count``, ``bad_count`` or ``bad_date``).
    Repeated deliveries of a line (equal key) count once.
    """
    pos = _positions(catalogue)
    lines = exports.dropDuplicates(EXPORT_KEY)

    text_cols = [
        _field(0).alias("user_name"),
        _field(1).alias("manager"),
        _field(2).alias("region"),
        _field(3).alias("location"),
    ]
    count_ok = F.lit(True)
    count_cols = []
    for name, i in pos["counts"].items():
        raw = _field(i)
        value = raw.try_cast("long")
        count_ok = count_ok & F.coalesce(raw.rlike(_DIGITS) & value.isNotNull(), F.lit(False))
        count_cols.append(value.alias(name))
    date_ok = F.lit(True)
    date_cols = []
    for name, i in pos["dates"].items():
        raw = _field(i)
        blank = raw.isNull() | (raw == F.lit(""))
        parsed = parse_ts(raw, EXCHANGE_DATE_FORMAT)
        good = blank | parsed.isNotNull()
        date_ok = date_ok & good
        date_cols.append(F.when(blank, F.lit(None)).otherwise(parsed).cast("timestamp_ntz").alias(name))

    width_ok = F.coalesce(F.size("fields") == F.lit(pos["width"]), F.lit(False))
    problem = (
        F.when(~width_ok, F.lit("field_count"))
        .when(~count_ok, F.lit("bad_count"))
        .when(~date_ok, F.lit("bad_date"))
    )
    ordered = ["user_name", "manager", "region", "location", "total_count", *catalogue.measure_columns()]
    typed = lines.select(*EXPORT_KEY, *text_cols, *count_cols, *date_cols, problem.alias("problem"))
    return typed.select(*EXPORT_KEY, *ordered, "problem")


def valid_export_rows(parsed: DataFrame) -> DataFrame:
    """Valid typed lines, without the problem column."""
    return parsed.where(F.col("problem").isNull()).drop("problem")


def latest_exports(exports: DataFrame) -> DataFrame:
    """Only the lines of each site's most recent export.

    The per-site maximum is one row per site, so the join back is a small
    broadcast-sized build side decided at run time.
    """
    latest = exports.groupBy("site").agg(F.max("exported_at").alias("exported_at"))
    return exports.join(latest, ["site", "exported_at"], "left_semi")
