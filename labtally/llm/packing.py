"""Packing documents into training sequences that each hold the target mix of sources.

Every source is a queue of tokens, served by deficit round-robin.  In each round a
queue earns its share of one sequence as credit and sends as many packets of
``PACKET`` tokens as its credit covers; what is left over stays with it for the
following rounds.  The packets of all rounds form one stream, which is cut into
sequences.  So every sequence has the target proportions, but for a packet or two of each
source, until a queue runs dry.

What a queue has sent after any number of rounds follows from its credit and its length
alone.  A task can therefore tell the place of each of its tokens in the stream without
waiting for the tasks before it, and no token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.llm.codes import blocks
from labtally.llm.tokens import WordEncoder, byte_level, ranges, tokenizer_dir
from labtally.session import new_run_dir

LENGTH = 2048
PACKET = 128
#: The id that ends a document.
END = 1
#: Credit is counted in so many parts of a token, and is one part a round at least.
PARTS = 32
#: The largest sources have a queue each; all others share the last one.
QUEUES = 64
#: The places of the queues' parts are sent to every task up to so many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000
#: Tokens that a task places at a time.
TOKENS_AT_ONCE = 1 << 20

_TOKENS = "doc_id long, source string, part int, before long, doc_tokens long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@cache
def _encoder(path: str) -> tuple[WordEncoder, type]:
    """The encoder, kept for the tasks of one worker, and the type that holds its ids."""
    tokenizer, spelled = byte_level(path)
    return WordEncoder(tokenizer), np.uint16 if len(spelled) <= 1 << 16 else np.uint32


def _tokenise(path: str):
    """Documents as token ids, with the tokens of the same source before them in their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = _encoder(path)
        part, sent = TaskContext.get().partitionId(), {}
        for batch in batches:
            doc_ids, sources = batch.column(0), batch.column(1).to_pylist()
            for first, texts in blocks(batch.column(2).to_pylist(), TOKENS_AT_ONCE):
                ((ids, counts),) = encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, END).astype(width)
                counts = counts + 1
                before = []
                for source, count in zip(sources[first : first + len(texts)], counts.tolist(), strict=True):
                    before.append(sent.get(source, 0))
                    sent[source] = before[-1] + count
                raw = ids.tobytes()
                cuts = np.concatenate(([0], np.cumsum(counts))) * ids.itemsize
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.slice(first, len(texts)),
                        batch.column(1).slice(first, len(texts)),
                        pa.array(np.full(len(texts), part, np.int32)),
                        pa.array(before, pa.int64()),
                        pa.array(counts),
                        pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                    ],
                    ["doc_id", "source", "part", "before", "doc_tokens", "ids"],
                )

    return run


class Schedule:
    """The place in the stream of every token of every queue."""

    def __init__(self, sizes: list[int], weights: list[float], length: int = LENGTH):
        self.sizes, self.length = np.array(sizes, np.int64), length
        total = sum(weights) or 1
        self.credit = np.array([max(1, round(length * PARTS * w / total)) for w in weights], np.int64)
        self.whole = int(self.sizes.sum()) // length
        # The last tokens, fewer than a sequence, make sequences of 1024, 512, ... tokens, which need no padding.
        rest = int(self.sizes.sum()) % length
        tail = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        self.tail = self.whole * length + np.cumsum([0, *tail])

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Tokens that a queue has sent after some rounds."""
        return np.minimum(self.sizes[queue], rounds * self.credit[queue] // (PARTS * PACKET) * PACKET)

    def places(self, queue: np.ndarray, packet: np.ndarray) -> np.ndarray:
        """How many tokens of other queues are sent before each packet."""
        rounds = -(-(packet + 1) * PARTS * PACKET // self.credit[queue])
        others = np.zeros(len(queue), np.int64)
        for other in range(len(self.sizes)):
            # In the same round, queues take turns in the order of their numbers.
            others += np.where(queue == other, 0, self.sent(other, rounds - (queue < other)))
        return others

    def sequences(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each place of the stream and the offset there."""
        number = place // self.length
        offset = place - number * self.length
        late = np.flatnonzero(number >= self.whole)
        if len(late):
            short = np.searchsorted(self.tail, place[late], side="right") - 1
            number[late], offset[late] = self.whole + short, place[late] - self.tail[short]
        return number, offset


def _cut(schedule: Schedule):
    """Documents, each with its queue and place there, cut into the pieces that lie in one sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, raw = batch.column("doc_id"), batch.column("ids")
            queue, start, count = (batch.column(c).to_numpy() for c in ("queue", "start", "doc_tokens"))
            block = np.cumsum(count) // TOKENS_AT_ONCE
            for rows in np.split(np.arange(len(count)), np.flatnonzero(np.diff(block)) + 1):
                if not len(rows):
                    continue
                joined = b"".join(raw.slice(rows[0], len(rows)).to_pylist())
                ids = np.frombuffer(joined, np.uint16 if len(joined) == 2 * count[rows].sum() else np.uint32).astype("<u4")
                doc = np.repeat(rows, count[rows])
                own = ranges(start[rows], count[rows])
                fresh = np.diff(doc, prepend=-1) != 0
                packets = np.flatnonzero(fresh | (own % PACKET == 0))
                others = schedule.places(queue[doc[packets]], own[packets] // PACKET)
                place = own + np.repeat(others, np.diff(np.append(packets, len(own))))
                sequence, offset = schedule.sequences(place)
                firsts = np.flatnonzero(fresh | (np.diff(place, prepend=-2) != 1) | (np.diff(sequence, prepend=-1) != 0))
                lengths = np.diff(np.append(firsts, len(own)))
                of = doc[firsts]
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.take(pa.array(of)),
                        pa.array(own[firsts] - start[of]),
                        pa.array(lengths),
                        pa.array(count[of]),
                        pa.array(sequence[firsts]),
                        pa.array(offset[firsts]),
                        pa.array([ids[a : a + n].tobytes() for a, n in zip(firsts, lengths, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return run


def pack(docs: DataFrame, tokenizer: str, weights: dict[str | None, float] | None = None, length: int = LENGTH) -> DataFrame:
    """The pieces of all documents (``doc_id`` integer, ``source``, ``text``) in sequences of ``length`` tokens.

    A row is the part of a document in one sequence: ``start`` counts the document's
    tokens before it, ``doc_tokens`` all of them with the closing id, and ``ids`` holds
    the piece's ``length`` ids, 32 bits each, little-endian.  The sequences are full, and
    the last few have lengths that are powers of two.

    ``weights`` gives the target share of each source, up to a common factor; sources
    without one, and all without ``weights``, count as their number of tokens.  A source
    that runs dry leaves its place to the others, so every token is packed.

    A null or empty text is the closing id alone.  A null source is a source like any
    other.  Rows that repeat an id, or have none, are documents of their own.  Other
    columns are not read, and an empty table has no pieces.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    docs.select(F.col("doc_id").cast("long"), "source", "text").mapInArrow(_tokenise(tokenizer), _TOKENS).write.parquet(f"{folder}/tokens")
    tokens = spark.read.schema(_TOKENS).parquet(f"{folder}/tokens")
    tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n")).write.parquet(f"{folder}/parts")
    parts = spark.read.schema("source string, part int, n long").parquet(f"{folder}/parts")

    totals = parts.groupBy("source").agg(F.sum("n").alias("n"))
    own = [(r.source, r.n) for r in totals.orderBy(F.desc("n"), "source").limit(QUEUES - 1).collect()]
    rest = (totals.agg(F.sum("n")).first()[0] or 0) - sum(n for _, n in own)
    sizes = [n for _, n in own] + [rest]
    targets = [(weights or {}).get(s, n) for s, n in own] + [rest]

    queue = F.lit(len(own))
    for number, (source, _) in enumerate(own):
        queue = F.when(F.col("source").eqNullSafe(F.lit(source)), number).otherwise(queue)
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("queue", queue).select(
        "queue", F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")
    )
    if parts.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    placed = tokens.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    rows = placed.select("doc_id", "queue", (F.col("ahead") + F.col("before")).alias("start"), "doc_tokens", "ids")
    return rows.mapInArrow(_cut(Schedule(sizes, targets, length)), _PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack(docs, f"{tokenizer_dir()}/byte_bpe_50k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
