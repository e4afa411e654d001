"""Aligning the tokens of two tokenizers, and counting which ids stand for each other.

Both tokenizers spell the same text, so each token covers a range of its bytes.  Two
tokens are linked where their ranges overlap: for the start of every token, an as-of
merge finds the token of the other side that covers it, and the links of both
directions are put together.  Where tokens of both sides end at the same byte, the text is
cut into groups that stand for each other as a whole.

The links tell which id pairs belong together: a pair counts once for each document
that holds it, over the whole corpus.  Few pairs make up most links, so the most
frequent are sent to every task, and only the others are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.codes import blocks
from labtally.llm.tokens import WordEncoder, byte_level, sentence_pieces, tokenizer_dir
from labtally.session import new_run_dir

#: Characters that a task aligns at a time.
CHARS_AT_ONCE = 1 << 19
#: The counts of so many pairs are sent to every task: 9 MB.
FREQUENT = 1 << 20
#: A task sums up its counts before they pass this number of pairs.
PAIRS_HELD = 1 << 21
#: An id pair is one number: the first id, then this many bits for the second.
SHIFT = 20

_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def same_bytes(ids: np.ndarray, counts: np.ndarray, spelled: list[bytes], texts: list[bytes]) -> np.ndarray:
    """Whether the ids of each text spell that text."""
    ends = np.cumsum(counts).tolist()
    parts = list(map(spelled.__getitem__, ids.tolist()))
    return np.array([b"".join(parts[a:b]) == t for a, b, t in zip([0, *ends], ends, texts, strict=False)], bool)


def links(start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping tokens of two sides that cover the same bytes, as token numbers.

    Documents follow each other in one range of bytes, so the place of a token also
    tells its document.
    """
    a = pd.DataFrame({"at": start_a, "a": np.arange(len(start_a))})
    b = pd.DataFrame({"at": start_b, "b": np.arange(len(start_b))})
    covered_a, covered_b = pd.merge_asof(a, b, on="at"), pd.merge_asof(b, a, on="at")
    # Tokens that start together find each other in both directions.
    later = ~np.isin(start_b, start_a, assume_unique=True)
    return np.concatenate((covered_a["a"], covered_b["a"][later])), np.concatenate((covered_a["b"], covered_b["b"][later]))


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
    """Both sides' ids in order, each with the mark that follows it: ``a1,a2|b1;a3|b2,b3;``."""
    last_a, last_b = (np.append(np.diff(g) != 0, True) for g in (group_a, group_b))
    out = np.empty(len(ids_a) + len(ids_b), object)
    for ids, last, mark, place in (
        (ids_a, last_a, "|", np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)),
        (ids_b, last_b, ";", np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")),
    ):
        known, number = np.unique(ids.astype(np.int64) * 2 + last, return_inverse=True)
        out[place] = np.array([f"{k >> 1}{mark if k & 1 else ','}" for k in known.tolist()], object)[number]
    return out.tolist()


@cache
def _sides(byte_level_path: str, pieces_path: str) -> tuple[WordEncoder, list[bytes], list[bytes]]:
    """The encoder of both sides, kept for the tasks of one worker, and the bytes of each side's ids."""
    (a, spelled_a), (b, spelled_b) = byte_level(byte_level_path, special_as_text=True), sentence_pieces(pieces_path)
    return WordEncoder(a, b), spelled_a, spelled_b


def _align_block(texts: list[str], encode: WordEncoder, spelled_a: list[bytes], spelled_b: list[bytes]) -> dict[str, list | np.ndarray]:
    """The alignment of some texts, with the distinct id pairs of each and how often they are linked."""
    spaced = [" " + t for t in texts]
    (ids_a, count_a), (ids_b, count_b) = encode(spaced)
    # A byte-level vocabulary spells every text.
    good = same_bytes(ids_b, count_b, spelled_b, [t.encode() for t in spaced]) & np.array([t != "" for t in texts], bool)
    sides = []
    for ids, counts, spelled in ((ids_a, count_a, spelled_a), (ids_b, count_b, spelled_b)):
        ids = ids[np.repeat(good, counts)]
        ends = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled))[ids])
        sides.append((ids, np.where(good, counts, 0), ends, np.concatenate(([0], ends[:-1])) if len(ends) else ends))
    (ids_a, count_a, end_a, start_a), (ids_b, count_b, end_b, start_b) = sides
    doc = np.repeat(np.arange(len(texts)), count_a)
    left, right = links(start_a, start_b) if len(ids_a) else (np.zeros(0, np.int64),) * 2
    shared = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
    marks = written_groups(ids_a, ids_b, group_a, group_b) if len(ids_a) else []
    cuts = np.cumsum(count_a + count_b).tolist()
    pair = (doc[left] << (2 * SHIFT)) | (ids_a[left].astype(np.int64) << SHIFT) | ids_b[right]
    pair, times = np.unique(pair, return_counts=True)
    of = pair >> (2 * SHIFT)
    n = len(texts)
    return {
        "n_a": count_a,
        "n_b": count_b,
        "n_groups": np.bincount(doc[np.searchsorted(end_a, shared)], minlength=n),
        "n_links": np.bincount(doc[left], minlength=n),
        "groups": ["".join(marks[i:j])[:-1] for i, j in zip([0, *cuts], cuts, strict=False)],
        "pairs": np.split(pair & ((1 << (2 * SHIFT)) - 1), np.searchsorted(of, np.arange(1, n))),
        "times": np.split(times.astype(np.int32), np.searchsorted(of, np.arange(1, n))),
    }


def _align(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(path_a, path_b)
        for batch in batches:
            for first, texts in blocks(batch.column(2).to_pylist(), CHARS_AT_ONCE):
                found = _align_block(texts, *sides)
                for name in ("pairs", "times"):
                    found[name] = pa.array([part.tobytes() for part in found[name]], pa.binary())
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_pydict({"row": rows.column(0), "doc_id": rows.column(1), **found})

    return run


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each pair occurs, summed up within the task as far as memory allows."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        pair, docs = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(docs)], ["pair", "docs"])

    for batch in batches:
        for raw in batch.column(0):
            held.append(np.frombuffer(raw.as_buffer(), np.int64))
            size += len(held[-1])
            if size > PAIRS_HELD:
                yield summed()
                held, size = [], 0
    if held:
        yield summed()


def _look_up(pairs: np.ndarray, docs: np.ndarray, best: np.ndarray):
    """Sums over each document's links of frequent pairs; the other pairs get a row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, pair, times in zip(*(batch.column(i) for i in range(3)), strict=True):
                pair, times = np.frombuffer(pair.as_buffer(), np.int64), np.frombuffer(times.as_buffer(), np.int32).astype(np.int64)
                place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                known = pairs[place] == pair
                place, seen, other = place[known], times[known], np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(other) + 1, row.as_py())),
                        pa.array([None, *pair[other].tolist()], pa.int64()),
                        pa.array(np.append(0, times[other])),
                        pa.array(np.append((seen * best[place]).sum(), np.zeros(len(other), np.int64))),
                        pa.array(np.append((seen * docs[place]).sum(), np.zeros(len(other), np.int64))),
                    ],
                    ["row", "pair", "times", "n_best", "count_sum"],
                )

    return run


def align(docs: DataFrame, byte_level: str, pieces: str, frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The alignment of every document, what the corpus says of its links, and the table of id pairs.

    ``docs`` has ``doc_id`` (integer) and ``text``.  The first result has, for each of its
    rows, the numbers of tokens of both sides, of groups and of links, and the ``groups`` as
    text (``a1,a2|b1;a3|b2``).  The second has ``n_best``, the links whose pair is the most
    frequent of its first id (ties included), and ``count_sum``, the documents of each link's
    pair summed over the links.  Both have the number of the ``row``, to be joined by after
    what is not needed of the groups is gone.  The third has ``id_a``, ``id_b``, ``docs`` and ``best``.

    Both sides encode the text with a space before it, and special tokens as plain text.  A
    text that is null or empty, or that one side cannot spell, has no tokens.  Rows that
    repeat an id, or have none, are documents of their own.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-links")
    named = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    named.mapInArrow(_align(byte_level, pieces), _ALIGNED).write.option("compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.schema(_ALIGNED).parquet(f"{folder}/aligned")

    id_a = F.shiftright("pair", SHIFT)
    counted = aligned.select("pairs").mapInArrow(_count_pairs, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counted.write.parquet(f"{folder}/counts")
    counts = spark.read.schema("pair long, docs long").parquet(f"{folder}/counts")
    # There are no more highest counts than ids in the first vocabulary.
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("docs").alias("highest"))
    rated = counts.withColumn("id_a", id_a).join(F.broadcast(highest), "id_a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))

    top = rated.orderBy(F.desc("docs"), "pair").limit(frequent).toPandas().sort_values("pair")
    if top.empty:
        top = pd.DataFrame({"pair": [-1], "docs": [0], "best": [False]})
    look_up = _look_up(top["pair"].to_numpy(np.int64), top["docs"].to_numpy(np.int64), top["best"].to_numpy(np.int64))
    looked = aligned.select("row", "pairs", "times").mapInArrow(look_up, "row long, pair long, times long, n_best long, count_sum long")
    looked.write.parquet(f"{folder}/looked")
    looked = spark.read.schema("row long, pair long, times long, n_best long, count_sum long").parquet(f"{folder}/looked")
    rare = looked.where("pair is not null").join(rated, "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum")
    )
    sums = looked.where("pair is null").select("row", "n_best", "count_sum").unionByName(rare)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times"), sums, rated.select(id_a.alias("id_a"), F.col("pair").bitwiseAND((1 << SHIFT) - 1).alias("id_b"), "docs", "best")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, with a digest of the groups."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aligned, sums, _ = align(docs, f"{tokenizer_dir()}/byte_bpe_50k.json", f"{tokenizer_dir()}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups").join(sums, "row").drop("row")
