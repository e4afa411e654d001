"""MinHash fingerprints of documents.

A fingerprint has one byte for each of 256 universal hash permutations of the
text's five-word shingles.  The share of equal bytes, less what chance gives,
estimates the Jaccard similarity of two texts.  Bands of eight bytes are joined
in Spark to find near copies, which are verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from labtally.llm.codes import blocks, min_hashes, permutations, word_shingles
from labtally.llm.near import band_buckets, by_tile, link_similar, tiles
from labtally.operators.graph import connected_components
from labtally.session import ensure_checkpoint_dir

WORDS = 5
VALUES = 256
THRESHOLD = 0.8
#: 32 bands of 8 bytes find a pair at the threshold with a chance of 0.997.
BANDS = 32


def fingerprints(texts: list[str | None], words: int = WORDS) -> np.ndarray:
    """One row of ``VALUES`` bytes for each text; null is empty."""
    multipliers, offsets = permutations(VALUES)
    rows = [min_hashes(*word_shingles(block, words), multipliers, offsets).astype(np.uint8) for _, block in blocks(texts)]
    return np.concatenate(rows) if rows else np.zeros((0, VALUES), np.uint8)


@F.pandas_udf(StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text in hexadecimal digits."""
    for series in texts:
        yield pd.Series([row.tobytes().hex() for row in fingerprints(series.tolist())], dtype="object")


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """The similarity of two texts, from 0 to 1, as their fingerprints show it."""
    left, right = (np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(len(s), -1) for s in (one, other))
    chance = 1 / 256
    return pd.Series(np.maximum(0, ((left == right).mean(axis=1) - chance) / (1 - chance)))


@F.pandas_udf(ArrayType(LongType()))
def _buckets(prints: pd.Series) -> pd.Series:
    values = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), -1)
    return pd.Series(list(band_buckets(values, BANDS).view(np.int64)))


def near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs`` (``doc_id`` integer, ``text``).

    ``class_id`` is the smallest id of all documents linked with this one by a
    similarity of ``threshold`` or more, directly or through others.  A null
    text is empty, and texts without words are alike only if equal.  Rows with a
    null id are left out; rows that repeat an id are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = named.select("doc_id", F.sha2("text", 256).alias("digest"), fingerprint("text").alias("print")).checkpoint()
    # Equal texts are one item, named by its smallest id.
    first = signed.groupBy("digest").agg(F.min("doc_id").alias("item"))
    prints = signed.join(first.withColumnRenamed("item", "doc_id"), ["digest", "doc_id"])
    keys = prints.select(F.explode(_buckets("print")).alias("bucket"), F.col("doc_id").alias("item"))
    compared = tiles(keys).join(named.withColumnRenamed("doc_id", "item"), "item")
    groups = connected_components(by_tile(compared, link_similar("text", word_shingles, WORDS, threshold), "src long, dst long"))
    return (
        signed.select("doc_id", "digest")
        .join(first, "digest")
        .join(groups.withColumnRenamed("node", "item"), "item", "left")
        .select("doc_id", F.coalesce("root", "item").alias("class_id"))
    )
