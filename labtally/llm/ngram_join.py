"""Similarity join of documents on their word n-grams.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more.  Documents with the same words are one class and are
compared once.  Classes that share a band of their MinHash signature are
candidates.  Their signatures are compared a few values at a time, and a pair
is dropped as soon as the posterior probability that it reaches the threshold
is below a tolerance (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search", 2012).  The rest is verified on the whole
texts, so every link reported is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.codes import U64, blocks, min_hashes, mix, permutations, word_hashes, word_shingles
from labtally.llm.near import BAND_SHIFT, TILE, Sets, band_buckets, by_tile, distinct_shingles, group_ends, pairs, repeated, roots, tiles
from labtally.operators.graph import connected_components
from labtally.session import ensure_checkpoint_dir

WORDS = 5
THRESHOLD = 0.8
#: 24 bands of 6 values find a pair at the threshold with a chance of 0.999.
BANDS, ROWS = 24, 6
#: A pair is dropped when it reaches the threshold with a lower probability than this.
TOLERANCE = 1e-4
#: So many signature values are compared before each look at that probability.
STEP = 24

_SIGNATURE = "doc_id long, content long, content_2 long, buckets array<long>, signature binary"


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers, offsets = permutations(BANDS * ROWS)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, block in blocks(texts):
                values, counts = word_shingles(block, words)
                signature = min_hashes(values, counts, multipliers, offsets).astype(np.uint16)
                buckets = band_buckets(signature, BANDS)
                content = _contents(block, values, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(start, len(block)),
                        pa.array(content[0].view(np.int64)),
                        pa.array(content[1].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32), pa.array(buckets.ravel().view(np.int64))),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                    ],
                    ["doc_id", "content", "content_2", "buckets", "signature"],
                )

    return run


def _contents(texts: list[str], shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that stand for the whole sequence of a text's words."""
    hashes, first = word_hashes(texts)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    spread = np.append(mix(hashes + mix(place.astype(U64) + U64(7))), U64(0))
    # A text without words has one shingle, made of its own characters.
    lone = np.where(np.diff(first) == 0, shingles[np.cumsum(counts) - counts], U64(0))
    total = lambda values: np.where(np.diff(first) == 0, U64(0), np.add.reduceat(values, first[:-1]))
    return mix(total(spread) + lone), mix(total(mix(spread ^ U64(0x5555555555555555))) + lone + U64(1))


@cache
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each step, the matches a pair needs to stay, under a uniform prior for its similarity."""
    needed = []
    for seen in range(STEP, BANDS * ROWS + 1, STEP):
        below, matches = 0.0, 0
        while True:
            # P(similarity >= threshold | matches of seen) = P(Binomial(seen + 1, threshold) <= matches)
            below += comb(seen + 1, matches) * threshold**matches * (1 - threshold) ** (seen + 1 - matches)
            if below >= tolerance:
                break
            matches += 1
        needed.append(matches)
    return tuple(needed)


def _prune(threshold: float, tolerance: float):
    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.filter(pa.array(~repeated(table)))
        ends = group_ends(table)
        band = table["bucket"].to_numpy() >> BAND_SHIFT
        side, cross = table["side"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
        buckets = band_buckets(signature, BANDS)
        found = [(np.zeros(0, np.int64),) * 2]
        for left, right in pairs(ends):
            wanted = ~cross[left] | (side[left] != side[right])
            left, right = left[wanted], right[wanted]
            # Of all buckets where two items meet, the one of the lowest band has the pair.
            own = (buckets[left] == buckets[right]).argmax(axis=1) == band[left]
            left, right = left[own], right[own]
            matches = np.zeros(len(left), np.int64)
            for step, needed in enumerate(fewest_matches(threshold, tolerance)):
                part = slice(step * STEP, (step + 1) * STEP)
                matches += (signature[left, part] == signature[right, part]).sum(axis=1)
                stay = matches >= needed
                left, right, matches = left[stay], right[stay], matches[stay]
            found.append((left, right))
        left, right = (np.concatenate(x) for x in zip(*found, strict=True))
        members = np.unique(np.concatenate((left, right)))
        if len(members):
            offsets = np.append(0, np.cumsum(np.bincount(left, minlength=table.num_rows)[members]))
            partners = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), table["item"].combine_chunks().take(pa.array(right)))
            kept = table.select([*TILE, "item", "copies"]).take(pa.array(members)).append_column("partners", partners)
            yield from kept.combine_chunks().to_batches()

    return work


def _verify(words: int, threshold: float):
    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.filter(pa.array(~repeated(table)))
        ends, item, copies = group_ends(table), table["item"].to_numpy(), table["copies"].to_numpy()
        values = distinct_shingles(table["text"].to_pylist(), word_shingles, words)
        partners = table["partners"].combine_chunks()
        offsets, partners = partners.offsets.to_numpy(), partners.values.to_numpy()
        found, start, sets = [(np.zeros(0, np.int64),) * 2], 0, None
        for row in np.flatnonzero(np.diff(offsets)):
            right = row + 1 + np.searchsorted(item[row + 1 : ends[row]], partners[offsets[row] : offsets[row + 1]])
            if ends[row] != ends[start] or sets is None:
                start = int(np.searchsorted(ends, ends[row]))
                sets = Sets(values[start : ends[row]])
            low, high = right.min(), right.max() + 1
            right = right[sets.similarity(row - start, low - start, high - start)[right - low] >= threshold]
            found.append((np.full(len(right), row), right))
        left, right = (np.concatenate(x) for x in zip(*found, strict=True))
        links = np.bincount(left, copies[right], len(item)) + np.bincount(right, copies[left], len(item))
        linked = np.flatnonzero(links)
        if len(linked):
            yield pa.RecordBatch.from_arrays(
                [pa.array(item[linked]), pa.array(links[linked].astype(np.int64)), pa.array(item[roots(len(item), left, right)[linked]])],
                ["item", "links", "root"],
            )

    return work


def similar_documents(
    docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD, tolerance: float = TOLERANCE
) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every row of ``docs`` (``doc_id`` integer, ``text``).

    ``class_id`` is the smallest id of all documents linked with this one,
    directly or through others; ``n_links`` counts the other documents at least
    ``threshold`` similar to it, equal ones included.

    A null text counts as empty.  Texts without words are alike only if equal.
    A text of fewer than ``words`` words is one shingle.  Rows that repeat an id
    count as one document for the classes.  A row without an id is compared
    with nothing: its class is null and it has no links.  An empty table gives
    an empty result.  Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = named.mapInArrow(_signatures(words), _SIGNATURE).checkpoint()
    same = ["content", "content_2"]
    classes = signed.groupBy(*same).agg(F.min("doc_id").alias("item"), F.count(F.lit(1)).alias("copies"))
    first = signed.join(classes.withColumnRenamed("item", "doc_id"), [*same, "doc_id"]).withColumnRenamed("doc_id", "item")
    keys = first.select(F.explode("buckets").alias("bucket"), "item")
    near = by_tile(
        tiles(keys).join(first.select("item", "copies", "signature"), "item"),
        _prune(threshold, tolerance),
        "bucket long, low int, high int, item long, copies long, partners array<long>",
    )
    verified = by_tile(
        near.join(named.withColumnRenamed("doc_id", "item"), "item"),
        _verify(words, threshold),
        "item long, links long, root long",
    ).checkpoint()
    links = verified.groupBy("item").agg(F.sum("links").alias("links"))
    groups = connected_components(verified.where("item != root").select(F.col("item").alias("src"), F.col("root").alias("dst")))
    return (
        signed.select("doc_id", *same)
        .join(classes, same)
        .join(groups.withColumnRenamed("node", "item"), "item", "left")
        .join(links, "item", "left")
        .select("doc_id", F.coalesce("root", "item").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        .unionByName(docs.where(F.col("doc_id").isNull()).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that another document of their class stands for.

    The document with the smallest id of a class stays, with all its columns;
    so does every row without an id.
    """
    classes = similar_documents(docs.select("doc_id", "text"))
    others = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def document_links(spark, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
