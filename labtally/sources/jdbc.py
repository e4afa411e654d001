"""Reading site database tables over JDBC with declared schemas.

Spark's JDBC source is used with explicit partition predicates rather than
``partitionColumn`` bounds: the predicates are half-open id ranges that tile
the whole id domain plus ``IS NULL``, so every row, including rows with a
null key, is read exactly once however the ids are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def range_predicates(column: str, lo: int, hi: int, parts: int) -> list[str]:
    """Predicates that together select every row exactly once.

    The first range is open below and the last open above, so ids outside
    ``[lo, hi]`` are still read; null ids get their own predicate.
    """
    parts = max(1, int(parts))
    if hi < lo:
        lo, hi = hi, lo
    step = max(1, -(-(hi - lo + 1) // parts))
    cuts = [lo + step * i for i in range(1, parts) if lo + step * i <= hi]
    preds = []
    prev = None
    for cut in cuts:
        preds.append(f"{column} < {cut}" if prev is None else f"{column} >= {prev} AND {column} < {cut}")
        prev = cut
    preds.append(f"{column} IS NOT NULL" if prev is None else f"{column} >= {prev}")
    preds.append(f"{column} IS NULL")
    return preds


def _custom_schema(schema: T.StructType) -> str:
    names = {
        T.StringType: "STRING",
        T.LongType: "BIGINT",
        T.IntegerType: "INT",
        T.TimestampNTZType: "TIMESTAMP_NTZ",
        T.DoubleType: "DOUBLE",
    }
    return ", ".join(f"{f.name} {names[type(f.dataType)]}" for f in schema.fields)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict,
    site: str | None = None,
    split_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table`` with the declared column types, tagged with ``site``.

    Timestamps are read without time zone.  With ``split_column`` the read runs as
    parallel range queries; the source is asked for the smallest and largest
    value unless ``bounds`` gives them.
    """
    if split_column and bounds is None:
        bounds = column_bounds(spark, url, table, split_column, properties)
    source_cols = [f.name for f in schema.fields if f.name != "site"]
    props = dict(properties)
    props.setdefault("customSchema", _custom_schema(T.StructType([f for f in schema.fields if f.name != "site"])))
    props.setdefault("preferTimestampNTZ", "true")
    projected = f"(SELECT {', '.join(source_cols)} FROM {table}) src"
    if split_column and bounds:
        preds = range_predicates(split_column, bounds[0], bounds[1], num_partitions)
        df = spark.read.jdbc(url, projected, predicates=preds, properties=props)
    else:
        df = spark.read.jdbc(url, projected, properties=props)
    cols = []
    for f in schema.fields:
        if f.name == "site":
            cols.append(F.lit(site).cast("string").alias("site"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    """The smallest and largest value of a source column, or nothing if it holds none."""
    query = f"SELECT min({column}) AS low, max({column}) AS high FROM {table}"
    low, high = read_jdbc_query(spark, url, query, properties).first()
    return None if low is None else (int(low), int(high))


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """Run ``query`` inside the source database and return only its result rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.option("preferTimestampNTZ", "true").load()
