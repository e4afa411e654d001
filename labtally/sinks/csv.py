"""CSV files of finished reports.

Lines are assembled from column expressions and written by Spark's text
writer with CR LF line ends.  Fields use minimal quoting: only a field with a
comma, double quote, CR or LF is quoted, with inner quotes doubled.  Every
report is a single file, header first; the consolidated file keeps the report's
order and starts with a UTF-8 byte-order mark so that spreadsheet programs read
it as UTF-8.  A new report replaces an earlier file of its name and leaves all
other files in the folder alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.functions.text import csv_field
from labtally.functions.time import format_ts
from labtally.session import new_run_dir
from labtally.spec import CSV_DATE_FORMAT, EXCHANGE_DATE_FORMAT, Catalogue

BOM = "﻿"
LINE_END = "\r\n"


def _header_line(names: list[str]) -> str:
    def quote(v: str) -> str:
        if any(ch in v for ch in ',"\r\n'):
            return '"' + v.replace('"', '""') + '"'
        return v

    return ",".join(quote(n) for n in names)


def format_lines(
    report: DataFrame, columns: list[str], date_columns: set[str], date_format: str, keep: list[str] | None = None
) -> DataFrame:
    """One CSV line per report row; dates as ``date_format``, nulls empty.
    ``keep`` columns are carried along for ordering."""
    fields = []
    for c in columns:
        value = format_ts(F.col(c), date_format) if c in date_columns else F.col(c)
        fields.append(csv_field(value))
    return report.select(*[F.col(k).alias(f"_{k}") for k in (keep or [])], F.concat_ws(",", *fields).alias("line"))


def _write_single_file(spark: SparkSession, header: str | None, lines: DataFrame, folder: str, file_name: str) -> str:
    """Write the header and the lines, in their order, as one file; an earlier file of that name is replaced.

    The file gets its name once it is complete, so a failed write leaves the earlier file in place.

    Tasks write the lines as parts in a new folder.  Only the bytes of the parts
    pass through one place, where they are joined in order.
    """
    staging = new_run_dir(spark, "csv-parts")
    lines.select("line").write.option("lineSep", LINE_END).text(staging)
    jvm, parts_path, parts_fs = _hadoop_fs(spark, staging)
    _, target, fs = _hadoop_fs(spark, f"{folder.rstrip('/')}/{file_name}")
    parts = sorted((s.getPath() for s in parts_fs.listStatus(parts_path) if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    unfinished = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}.unfinished")
    out = fs.create(unfinished, False)
    try:
        if header is not None:
            out.write(bytearray((header + LINE_END).encode("utf-8")))
        for part in parts:
            source = parts_fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(unfinished), fs.makeQualified(target), overwrite)
    parts_fs.delete(parts_path, True)
    return fs.makeQualified(target).toString()


def _hadoop_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_consolidated_csv(
    spark: SparkSession,
    report: DataFrame,
    catalogue: Catalogue,
    folder: str,
    include_region: bool = True,
    file_name: str = "usage_report.csv",
) -> str:
    """Write the consolidated report as one UTF-8 CSV with a byte-order mark.

    Header: the display names, each date column headed ``Last Reservation``.
    Rows are written by total, largest first, then by user name; dates read
    ``yyyy-MM-dd HH:mm:ss``.  Returns the file's path.
    """
    columns = catalogue.report_columns(include_region)
    header = BOM + _header_line(catalogue.display_headers(include_region))
    body = format_lines(
        report, columns, set(catalogue.last_columns()), CSV_DATE_FORMAT, keep=["total_count", "user_name"]
    )
    return _write_single_file(spark, header, body.orderBy(F.col("_total_count").desc(), F.col("_user_name").asc()), folder, file_name)


def write_site_report_csv(
    spark: SparkSession,
    report: DataFrame,
    catalogue: Catalogue,
    folder: str,
    header: bool = True,
    file_name: str = "site_report.csv",
) -> str:
    """Write a site report as exchanged between sites: positional header
    (dates numbered ``Last Reservation.1`` on), dates as ``yyyy/MM/dd HH:mm:ss``,
    no byte-order mark.  ``header=False`` writes data lines only, for appending
    to other exchange files.  Returns the file's path."""
    columns = catalogue.report_columns(True)
    body = format_lines(report, columns, set(catalogue.last_columns()), EXCHANGE_DATE_FORMAT)
    names = _header_line(catalogue.positional_headers()) if header else None
    return _write_single_file(spark, names, body, folder, file_name)


def _starts_with_bom(spark: SparkSession, file_path: str) -> bool:
    jvm, path, fs = _hadoop_fs(spark, file_path)
    stream = fs.open(path)
    try:
        first = [stream.read() for _ in range(3)]
    finally:
        stream.close()
    return first == [0xEF, 0xBB, 0xBF]


def read_lines(spark: SparkSession, file_path: str) -> DataFrame:
    """The lines of a written CSV file in file order, numbered from 1.

    Lines split at CR LF only, so a quoted field holding a bare LF stays in its
    line.  Line numbers come from each partition's row offset plus the sizes of
    the partitions before it (one small row per partition), without pulling
    the file through one task.  A leading byte-order mark, which the text
    reader drops, is put back on line 1.
    """
    raw = spark.read.option("lineSep", LINE_END).text(file_path).withColumn("_id", F.monotonically_increasing_id())
    raw = raw.withColumn("_part", F.shiftright(F.col("_id"), 33))
    sizes = raw.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(F.broadcast(offsets), ["_part"]).select(
        (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    if _starts_with_bom(spark, file_path):
        numbered = numbered.withColumn(
            "line", F.when(F.col("line_no") == 1, F.concat(F.lit(BOM), F.col("line"))).otherwise(F.col("line"))
        )
    return numbered
