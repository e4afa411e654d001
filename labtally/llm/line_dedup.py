"""Removing lines that repeat, exactly or nearly, across a corpus.

Lines are compared by their sets of six-character shingles, in lower case and
without punctuation.  MinHash signatures in many short bands bring together
nearly every pair of lines that is 0.8 similar; each such pair is verified on the
exact Jaccard similarity.  Linked lines form components, and each component
keeps one line: the first in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.codes import blocks, char_shingles, min_hashes, permutations
from labtally.llm.near import band_buckets, by_tile, link_similar, tiles
from labtally.operators.graph import connected_components
from labtally.session import ensure_checkpoint_dir

SHINGLE = 6
THRESHOLD = 0.8
#: 16 bands of 6 values find a pair at the threshold with a chance of 0.992, and seldom bring others together.
BANDS, ROWS = 16, 6
#: Lines are hashed so many characters at a time, which then stay in a core's cache.
CHARS_AT_ONCE = 1 << 17
#: Size of the filter for lines that may be similar to another: 4 MB.
FILTER_BITS = 1 << 25


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, item)`` of every line that is not blank; equal lines have equal ``item``."""
    exploded = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return exploded.where(F.trim("line") != "").withColumn("item", F.xxhash64("line"))


def _line_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers, offsets = permutations(BANDS * ROWS)
    for batch in batches:
        items, first = np.unique(batch.column(0).to_numpy(), return_index=True)
        for start, block in blocks(batch.column(1).take(pa.array(first)).to_pylist(), CHARS_AT_ONCE):
            buckets = band_buckets(min_hashes(*char_shingles(block, SHINGLE), multipliers, offsets), BANDS)
            item = np.repeat(items[start : start + len(block)], BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(buckets.ravel().view(np.int64)), pa.array(item)], ["bucket", "item"])


def _among(wanted: DataFrame) -> Callable[[Column], Column]:
    """A test that all ``wanted`` items pass and most others fail, so that few lines are shuffled.

    It is a table of ``FILTER_BITS`` bits, whatever the number of items.
    """
    word = F.shiftrightunsigned("item", 6).bitwiseAND(FILTER_BITS // 64 - 1)
    words = wanted.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(item & 63 as int)))").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"]] = words["bits"]

    @F.pandas_udf("boolean")
    def test(items: pd.Series) -> pd.Series:
        values = items.to_numpy().view(np.uint64)
        held = table[(values >> np.uint64(6)) & np.uint64(len(table) - 1)].view(np.uint64)
        return pd.Series((held >> (values & np.uint64(63)) & np.uint64(1)).astype(bool))

    return test


def _settled(step: DataFrame) -> DataFrame:
    """``step`` written as a checkpoint, with the shuffle files of the work before it given free.

    Spark removes such files once the driver's JVM has collected their plans, which may take
    long in a driver with little to do.
    """
    written = step.checkpoint()
    step.sparkSession.sparkContext._jvm.System.gc()
    return written


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, removed)``: the numbers, from 0, of the lines that another line stands for."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs)
    places = lines.select("doc_id", "line_no", "item").checkpoint()
    keys = lines.select("item", "line").mapInArrow(_line_buckets, "bucket long not null, item long not null").repartition("bucket")
    found = _settled(tiles(keys))
    held = places.groupBy("item").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    # One copy of each line that shares a bucket with another line.
    wanted = held.join(found.select("item").distinct(), "item").select("item", "doc_id")
    likely = lines.where(_among(wanted)(F.col("item"))).select("item", "doc_id", "line")
    texts = likely.join(wanted.hint("shuffle_hash"), ["item", "doc_id"])
    links = by_tile(found.join(texts.select("item", "line"), "item"), link_similar("line", char_shingles, SHINGLE, threshold), "src long, dst long")
    groups = connected_components(_settled(links)).withColumnRenamed("node", "item")
    shared = (
        held.join(groups, "item", "left")
        .where("n > 1 or root is not null")
        .select("item", F.coalesce("root", "item").alias("root"), "doc_id")
    )
    keeper = shared.groupBy("root").agg(F.min("doc_id").alias("keeper"))
    repeats = places.join(shared.drop("doc_id").join(keeper, "root"), "item")
    first = F.min("line_no").over(Window.partitionBy("doc_id", "root"))
    return (
        repeats.withColumn("first", first)
        .where("doc_id != keeper or line_no != first")
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))
    )


def dedup_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines_removed``, ``lines_left`` (not blank).

    Blank lines always stay.  A null or empty text stays as it is, as does a row
    without an id.  Rows that repeat an id count as one document: they lose
    the same lines.  Every row and every other column is returned; columns of ``docs``
    named like the two counts are replaced by them.
    """
    others = [c for c in docs.columns if c not in ("lines_removed", "lines_left")]
    return _deduped(docs, threshold).select(*[f"doc.{c}" for c in others], "lines_removed", "lines_left")


def _deduped(docs: DataFrame, threshold: float) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with its counts of lines."""
    removed = repeated_lines(docs.select("doc_id", "text"), threshold)
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    joined = docs.select("doc_id", rest, F.split("text", "\n").alias("lines")).join(removed.hint("shuffle_hash"), "doc_id", "left")
    left = F.when(F.col("removed").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"), lambda i: F.get("lines", i))
    )
    counted = joined.select("rest", left.alias("left"), F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"))
    text = F.array_join("left", "\n").alias("text")
    return counted.select(
        F.struct(*[text if c == "text" else F.col(f"rest.{c}") for c in docs.columns]).alias("doc"),
        "lines_removed",
        F.coalesce(F.size(F.filter("left", lambda line: F.trim(line) != "")), F.lit(0)).alias("lines_left"),
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out; a document of which no line is left goes."""
    return _deduped(docs, THRESHOLD).where("lines_removed = 0 or lines_left > 0").select("doc.*")


def document_lines(spark, tables_dir: str) -> DataFrame:
    """Every document with its text after repeated lines are taken out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs)
