"""Scoring documents for toxic language.

Two Kneser-Ney models, one of toxic and one of ordinary documents, give the
likelihood of every run of six characters.  Rare runs are smoothed by counts that
both models share: after how many different characters the last five of the run
occur anywhere in the corpus.  The difference of the log-likelihoods is summed over
each word and normalised by its length, so a few toxic words stand out in a text of
any length.  A document's evidence is the mean of its four most toxic words, and a
logistic curve turns it into a probability.

The shared counts are a Spark table with a row for every run of five characters in
the corpus.  The models take from it the runs of the labelled documents; for any
other run the shared count cancels out, and its evidence is one constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.codes import SPACE, U64, blocks, folded, gram_hashes
from labtally.llm.quality import held_out, labelled_sample
from labtally.session import ensure_checkpoint_dir

RUN = 6
DISCOUNT = 0.75
WORDS = 4
TOXIC = 0.5
#: A task hands on its distinct runs when it holds so many.
HELD_RUNS = 4_000_000
#: A run of five and the character before it share one 64-bit value: 43 bits of hash and a code point.
CODE_BITS = U64(21)


def _padded(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters with spaces after each text, so that no run reaches into the next; places of the characters; starts of the texts."""
    codes, starts, _ = folded(texts)
    places = np.arange(len(codes)) + np.repeat(np.arange(len(texts)) * (RUN - 1), np.diff(starts))
    padded = np.full(len(codes) + len(texts) * (RUN - 1), SPACE, np.uint32)
    padded[places] = codes
    return padded, places, starts


def _tails(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The hash of the last five characters of each run."""
    return gram_hashes(padded, RUN - 1)[places + 1] >> CODE_BITS


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(parts))
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _corpus_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of many texts, each as a character and the five that follow it."""

    def rows(values: np.ndarray) -> Iterator[pa.RecordBatch]:
        for part in np.array_split(values, len(values) // 100_000 + 1):
            before = (part & ((U64(1) << CODE_BITS) - U64(1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array((part >> CODE_BITS).astype(np.int64)), pa.array(before)], ["tail", "before"])

    held, fresh, size = np.zeros(0, U64), [], 0
    for batch in batches:
        for _, block in blocks(batch.column(0).to_pylist()):
            padded, places, _ = _padded(block)
            fresh.append(_distinct([_tails(padded, places) << CODE_BITS | padded[places].astype(U64)]))
            size += len(fresh[-1])
            if size > HELD_RUNS:
                held, fresh, size = _distinct([held, *fresh]), [], 0
                if len(held) > HELD_RUNS:
                    yield from rows(held)
                    held = held[:0]
    yield from rows(_distinct([held, *fresh]))


def _labelled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs in documents of each half and label."""
    for batch in batches:
        groups = batch.column(1).to_numpy()
        for start, block in blocks(batch.column(0).to_pylist()):
            padded, places, starts = _padded(block)
            runs, first, number = np.unique(gram_hashes(padded, RUN)[places], return_index=True, return_inverse=True)
            group = np.repeat(groups[start : start + len(block)], np.diff(starts))
            counts = np.bincount(number * 4 + group, minlength=4 * len(runs)).reshape(-1, 4)
            columns = [runs.view(np.int64), _tails(padded, places)[first].astype(np.int64), *counts.T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["run", "tail", "n0", "n1", "n2", "n3"])


class RunTable:
    """Finds the places of hashes in a sorted array, by an index of their leading bits."""

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.keys = np.append(keys, U64(0))
        bits = max(1, self.size.bit_length() + 1)
        self.shift = U64(64 - bits)
        self.starts = np.searchsorted(keys >> self.shift, np.arange((1 << bits) + 1, dtype=U64)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash; ``size`` for those that are not there."""
        slots = (hashes >> self.shift).astype(np.int64)
        at, end = self.starts[slots], self.starts[slots + 1]
        open_ = np.flatnonzero((at < end) & (self.keys[at] != hashes))
        while len(open_):
            at[open_] += 1
            open_ = open_[(at[open_] < end[open_]) & (self.keys[at[open_]] != hashes[open_])]
        return np.where(at < end, at, self.size)


def measure_texts(texts: list[str | None], runs: RunTable, evidence: list[np.ndarray]) -> np.ndarray:
    """The mean evidence of the most toxic words of each text, a column for each model; 0 without words."""
    out = np.zeros((len(texts), len(evidence)))
    for start, block in blocks(texts):
        padded, places, starts = _padded(block)
        codes, found = padded[places], runs.find(gram_hashes(padded, RUN)[places])
        first = np.flatnonzero(np.append(True, codes[:-1] == SPACE))
        length = np.sqrt(np.diff(np.append(first, len(codes))))
        bounds = np.searchsorted(first, starts)
        for model, values in enumerate(evidence):
            words = np.add.reduceat(values[found], first) / length
            for i in range(len(block)):
                own = words[bounds[i] : bounds[i + 1]]
                if len(own) > WORDS:
                    own = np.partition(own, len(own) - WORDS)[-WORDS:]
                # A short text has fewer words, and each missing one counts as ordinary.
                out[start + i, model] = own.sum() / WORDS if starts[i + 1] - starts[i] > 1 else 0.0
    return out


class ToxicityModel:
    """``runs``: sorted hashes; ``backoff``: the shared chance of each; ``counts``: occurrences by half, label and run."""

    def __init__(self, runs: np.ndarray, backoff: np.ndarray, counts: np.ndarray):
        self.runs = RunTable(runs)
        self.evidence = _evidence(backoff, counts.sum(axis=0))
        self.curve = (0.0, 0.0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        slope, offset = self.curve
        return 1 / (1 + np.exp(-np.clip(measure_texts(texts, self.runs, [self.evidence])[:, 0] * slope + offset, -30, 30)))


def _evidence(backoff: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The difference of the two models' log-likelihoods for each run, and last for a run that neither has seen."""
    if not counts[0].any() or not counts[1].any():
        return np.zeros(len(backoff) + 1, np.float32)
    logs = []
    for own in counts:
        spared = DISCOUNT * np.count_nonzero(own)
        chance = np.append(np.maximum(own - DISCOUNT, 0) + spared * backoff, spared)
        logs.append(np.log(chance / own.sum(dtype=np.float64)))
    return (logs[1] - logs[0]).astype(np.float32)


def fit_curve(measured: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method with a small ridge."""
    if not len(labels):
        return 0.0, 0.0
    x = np.column_stack([measured, np.ones(len(labels))])
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        weight = chance * (1 - chance)
        step = np.linalg.solve((x * weight[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (labels - chance) - 1e-2 * curve)
        curve += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def shared_counts(docs: DataFrame) -> DataFrame:
    """``(tail, kinds)``: after how many different characters each run of five occurs in the texts of ``docs``."""
    ensure_checkpoint_dir(docs.sparkSession)
    runs = docs.select("text").mapInArrow(_corpus_runs, "tail long, before int")
    # Dealt by the run of five, the rows are made distinct and counted where they are.
    return runs.repartition("tail").distinct().groupBy("tail").agg(F.count("*").alias("kinds")).checkpoint()


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the ``toxic`` labels (0 or 1) of ``labels`` and on the texts of all documents.

    The curve is fitted on scores from the other half of the labelled documents, so
    it shows how well the models do on documents that they have not seen.  The
    driver holds the distinct runs of the labelled documents, of which there are
    ``LABELLED_ROWS`` at most.  A label that is repeated counts each time.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(2)).cast("int")
    known = labelled_sample(docs.select("doc_id", "text"), labels, "toxic").select("text", "label", half.alias("half"), "doc_id")
    shared = shared_counts(docs)
    total = shared.agg(F.sum("kinds")).first()[0] or 1
    counted = (
        known.select("text", (F.col("half") * 2 + F.col("label")).alias("group"))
        .mapInArrow(_labelled_runs, "run long, tail long, n0 long, n1 long, n2 long, n3 long")
        .groupBy("run", "tail").agg(*[F.sum(f"n{i}").cast("int").alias(f"n{i}") for i in range(4)])
        .join(shared, "tail")
        .select("run", "kinds", "n0", "n1", "n2", "n3")
        .toArrow()
    )
    runs = counted["run"].to_numpy().view(U64)
    order = np.argsort(runs)
    backoff = counted["kinds"].to_numpy()[order] / total
    counts = np.stack([counted[f"n{i}"].to_numpy()[order] for i in range(4)]).reshape(2, 2, -1)
    model = ToxicityModel(runs[order], backoff, counts)
    table, other_half = model.runs, [_evidence(backoff, counts[1 - own]) for own in (0, 1)]
    del counted, runs, order, backoff, counts

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            both = measure_texts(frame["text"].tolist(), table, other_half)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "measured": both[np.arange(len(frame)), frame["half"].to_numpy()]})

    rows = known.select("doc_id", "text", "label", "half").mapInPandas(measure, "doc_id long, label int, measured double").toPandas()
    rows = rows.sort_values(["doc_id", "measured"])
    model.curve = fit_curve(rows["measured"].to_numpy(), rows["label"].to_numpy(np.float64))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(model.score(series.tolist()))

    return run(text)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model that never saw the labels of the held-out ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
