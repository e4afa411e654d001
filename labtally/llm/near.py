"""Finding similar items that share a signature band.

Items meet in buckets, one for each band of their signature.  A bucket may
hold any number of items, so it is cut into tiles: pairs of blocks of about
``BLOCK`` items.  Each tile is one small unit of work, and every two items of a
bucket meet in exactly one tile of it.  Pairs exist only as array positions
inside a task; what leaves a task is a row for each item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.codes import U64, blocks, mix

#: A function of ``codes`` that gives the shingles of texts and their number in each.
Shingler = Callable[[list[str], int], tuple[np.ndarray, np.ndarray]]

BLOCK = 1024
#: Rows are gathered up to so many bytes before they are worked on.
GATHER_BYTES = 16 << 20
PAIRS_AT_ONCE = 1 << 19
TILE = ["bucket", "low", "high"]
#: A bucket number has the band above these bits and a hash of the band's values below.
BAND_SHIFT = 58


def tiles(keys: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(bucket, low, high, side, item)`` for every bucket that holds several items.

    ``keys`` has ``(bucket, item)``, in any number of copies.  Buckets with the same items as
    another are left out; the one with the lowest number stays.
    """
    in_order = keys.select("bucket", "item").repartition("bucket").sortWithinPartitions("bucket")
    members = in_order.mapInArrow(in_company, "bucket long not null, item long not null").repartition("bucket").distinct()
    contents = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("item").alias("first"),
        F.max("item").alias("last"),
        F.expr("bit_xor(xxhash64(item))").alias("all"),
    )
    shared = (
        contents.groupBy("n", "first", "last", "all").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("n") / block).cast("int").alias("parts"))
    )
    side = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")
    return (
        members.join(shared, "bucket")
        .select("bucket", "item", side.alias("side"), F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
        .select("bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "item")
    )


def in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ``(bucket, item)`` rows in the order of buckets, those whose bucket holds several items.

    Every such item comes out at least once, and one batch is held at a time, however large a bucket is.
    """
    bucket = item = np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last row goes on to the next batch, where its bucket may meet another item.
        bucket = np.append(bucket[-1:], batch.column(0).to_numpy())
        item = np.append(item[-1:], batch.column(1).to_numpy())
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        several = np.minimum.reduceat(item, starts) != np.maximum.reduceat(item, starts)
        kept = np.repeat(several, np.diff(np.append(starts, len(bucket))))
        yield pa.RecordBatch.from_arrays([pa.array(bucket[kept]), pa.array(item[kept])], ["bucket", "item"])


def by_tile(rows: DataFrame, work: Callable[[pa.Table], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` on tables that hold whole tiles, in the order of tile and item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, TILE):
            yield from work(table)

    return rows.repartition(*TILE).sortWithinPartitions(*TILE, "item").mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``GATHER_BYTES`` that never split a group."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        if sum(t.nbytes for t in held) < GATHER_BYTES:
            continue
        table = pa.concat_tables(held)
        same = np.ones(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            same &= values == values[-1]
        cut = table.num_rows - int(same[::-1].argmin()) if not same.all() else 0
        if cut:
            yield table.slice(0, cut)
        held = [table.slice(cut)]
    if held:
        yield pa.concat_tables(held)


def group_ends(table: pa.Table) -> np.ndarray:
    """For each row of a sorted table, the row after the last one of its tile."""
    change = np.zeros(table.num_rows, bool)
    change[0] = True
    for key in TILE:
        values = table[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(change)
    return np.repeat(np.append(starts[1:], len(change)), np.diff(np.append(starts, len(change))))


def repeated(table: pa.Table) -> np.ndarray:
    """Rows that repeat the tile and item of the row before."""
    same = np.zeros(table.num_rows, bool)
    same[1:] = True
    for key in [*TILE, "item"]:
        values = table[key].to_numpy()
        same[1:] &= values[1:] == values[:-1]
    return same


def pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two rows of each tile, as two arrays of row numbers, some at a time."""
    rows = np.arange(len(ends))
    partners = ends - rows - 1
    total = np.cumsum(partners)
    start = 0
    while start < len(ends):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
        count = partners[start:stop]
        left = np.repeat(rows[start:stop], count)
        if len(left):
            first = np.cumsum(count) - count
            yield left, left + 1 + np.arange(len(left)) - np.repeat(first, count)
        start = stop


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The lowest row number that each row is linked with, directly or through others."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while True:
            further = label[label]
            if (further == label).all():
                break
            label = further
        open_ = label[left] != label[right]
        left, right = left[open_], right[open_]
    return label


class Sets:
    """The distinct shingles of some texts, for counting what two of them share."""

    def __init__(self, values: list[np.ndarray]):
        self.size = np.array([len(v) for v in values], np.int64)
        self.start = np.append(0, np.cumsum(self.size))
        known, self.numbers = np.unique(np.concatenate(values), return_inverse=True)
        self.flag = np.zeros(len(known), np.int64)

    def similarity(self, text: int, low: int, high: int) -> np.ndarray:
        """Jaccard similarity of ``text`` with each text from ``low`` up to ``high``."""
        own = self.numbers[self.start[text] : self.start[text + 1]]
        self.flag[own] = 1
        shared = np.add.reduceat(self.flag[self.numbers[self.start[low] : self.start[high]]], self.start[low:high] - self.start[low])
        self.flag[own] = 0
        return shared / (self.size[low:high] + self.size[text] - shared)


def jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard similarity of two sets, each an array without repeats."""
    both = np.concatenate((one, other))
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / (len(both) - shared)


def distinct_shingles(texts: list[str | None], shingle: Shingler, length: int) -> list[np.ndarray]:
    """The set of shingles of each whole text, as a sorted array."""
    out: list[np.ndarray] = []
    for _, block in blocks(texts):
        shingles, counts = shingle(block, length)
        ends = np.cumsum(counts).tolist()
        for start, end in zip([0, *ends], ends, strict=False):
            part = shingles[start:end]
            part.sort()
            fresh = np.ones(len(part), bool)
            np.not_equal(part[1:], part[:-1], out=fresh[1:])
            out.append(part[fresh])
    return out


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """The bucket number of every band of every signature."""
    grouped = signatures.reshape(len(signatures), bands, -1).astype(U64)
    weight = mix(np.arange(1, grouped.shape[2] + 1, dtype=U64)) | U64(1)
    band = np.arange(bands, dtype=U64) << U64(BAND_SHIFT)
    return (mix((grouped * weight).sum(axis=2, dtype=U64)) >> U64(64 - BAND_SHIFT)) | band


def link_similar(column: str, shingle: Shingler, length: int, threshold: float) -> Callable[[pa.Table], Iterator[pa.RecordBatch]]:
    """Work for ``by_tile`` that links texts of ``threshold`` similarity or more, as ``(src, dst)`` items.

    What comes out connects the same items as all similar pairs would.
    """

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.filter(pa.array(~repeated(table)))
        ends, item, side = group_ends(table), table["item"].to_numpy(), table["side"].to_numpy()
        cross = table["low"].to_numpy() != table["high"].to_numpy()
        values = distinct_shingles(table[column].to_pylist(), shingle, length)
        label = np.arange(len(item))
        start = 0
        while start < len(item):
            end = int(ends[start])
            if end - start == 2:
                if jaccard(*values[start:end]) >= threshold:
                    label[start + 1] = start
            elif end - start > 2:
                _link_tile(Sets(values[start:end]), label[start:end], side[start:end] if cross[start] else None, threshold)
            start = end
        linked = np.flatnonzero(label != np.arange(len(item)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(item[linked]), pa.array(item[label[linked]])], ["src", "dst"])

    return work


def _link_tile(sets: Sets, label: np.ndarray, side: np.ndarray | None, threshold: float) -> None:
    """Give linked texts of a tile the same label; with ``side``, only texts of different sides are compared."""
    for text in range(len(label) - 1):
        # Texts that are linked already, through others, need no comparison.
        wanted = label[text + 1 :] != label[text]
        if side is not None:
            wanted &= side[text + 1 :] != side[text]
        wanted = np.flatnonzero(wanted) + text + 1
        if len(wanted):
            alike = wanted[sets.similarity(text, wanted[0], wanted[-1] + 1)[wanted - wanted[0]] >= threshold]
            if len(alike):
                joined = np.append(label[alike], label[text])
                label[np.isin(label, joined)] = joined.min()
