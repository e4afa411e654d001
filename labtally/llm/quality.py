"""A quality classifier: gradient-boosted trees over statistics of a document.

The statistics are counts of kinds of characters, words and lines, worked out for
many texts at once.  Trees are grown on histograms of the statistics, one level at
a time, and stored as flat arrays, so scoring is a few array steps for each level
however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.codes import blocks, code_points, word_hashes

#: The classifier is fitted on so many labelled documents at most, chosen by a hash of their ids.
LABELLED_ROWS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, LEAST_WEIGHT, RIDGE = 0.15, 2.0, 1.0

#: Kinds of characters: other symbols, lower case, upper case, other letters, digits, white space, line ends, punctuation.
KINDS = 8
_PUNCTUATION = ".,;:!?'\"()-"
STATISTICS = ("chars", "words", "word_chars", "distinct_words", "commonest_word", "lines", "symbols", "lower", "upper", "letters", "digits", "spaces", "line_ends", "punctuation", "exclamation", "symbol_runs")


@cache
def _kind_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = 1 if char.islower() else 2 if char.isupper() else 3
        elif char.isalnum():
            table[code] = 4
        elif char.isspace():
            table[code] = 6 if char == "\n" else 5
    table[[ord(c) for c in _PUNCTUATION]] = 7
    return table


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; null is empty.  Counts are logarithms, the rest are shares."""
    rows = [np.zeros((0, len(STATISTICS)), np.float32)]
    for _, block in blocks(texts):
        codes, starts = code_points(block)
        kinds = _kind_table()[codes]
        kinds[starts[1:] - 1] = KINDS  # the 0 after each text
        first = starts[:-1]
        count = np.stack([np.add.reduceat(kinds == k, first, dtype=np.int64) for k in range(KINDS)], axis=1)
        size = np.maximum(np.diff(starts) - 1, 1)
        exclamations = np.add.reduceat(codes == ord("!"), first, dtype=np.int64)
        # Symbols that follow a symbol, as in rows of signs.
        marks = kinds % 7 == 0
        runs = np.add.reduceat(np.append(False, marks[1:] & marks[:-1]), first, dtype=np.int64)
        hashes, word = word_hashes(block)
        words = np.diff(word)
        distinct, commonest = np.zeros(len(block)), np.zeros(len(block))
        for i in np.flatnonzero(words):
            repeats = np.unique(hashes[word[i] : word[i + 1]], return_counts=True)[1]
            distinct[i], commonest[i] = len(repeats) / words[i], repeats.max() / words[i]
        letters = count[:, 1:5].sum(axis=1)
        shares = count[:, [0, 1, 2, 3, 4, 5, 6, 7]] / size[:, None]
        rows.append(
            np.column_stack(
                [np.log1p(size), np.log1p(words), letters / np.maximum(words, 1), distinct, commonest, np.log1p(count[:, 6]), shares, exclamations / size, runs / size]
            ).astype(np.float32)
        )
    return np.concatenate(rows)


class Trees:
    """Boosted trees in flat arrays: node ``n`` of a tree has the children ``2n + 1`` and ``2n + 2``."""

    def __init__(self, base: float):
        self.base = base
        self.feature = np.zeros((0, 2**DEPTH - 1), np.int64)
        self.limit = np.zeros((0, 2**DEPTH - 1), np.float32)
        self.leaf = np.zeros((0, 2**DEPTH), np.float32)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total = np.full(len(values), self.base)
        rows = np.arange(len(values))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (values[rows, feature[node]] > limit[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(values: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit on rows of statistics and labels of 0 and 1.

    Without rows every score is 0.5; with labels of one kind it is near that label.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    trees = Trees(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return trees
    limits = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])).astype(np.float32) for v in values.T]
    binned = np.stack([np.searchsorted(cuts, v, side="left") for cuts, v in zip(limits, values.T, strict=True)])
    total = np.full(len(labels), trees.base)
    features, cuts, leaves = [], [], []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        feature, limit = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf, np.float32)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            width, offset = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            split = np.full(width, BINS)
            for f, column in enumerate(binned):
                place = (node - offset) * BINS + column
                g, w = (np.bincount(place, x, width * BINS).reshape(width, BINS).cumsum(axis=1) for x in (gradient, weight))
                all_g, all_w = g[:, -1:], w[:, -1:]
                gain = g**2 / (w + RIDGE) + (all_g - g) ** 2 / (all_w - w + RIDGE) - all_g**2 / (all_w + RIDGE)
                gain[(w < LEAST_WEIGHT) | (all_w - w < LEAST_WEIGHT)] = 0
                gain[:, len(limits[f]) :] = 0
                at = gain.argmax(axis=1)
                for n in np.flatnonzero(gain.max(axis=1) > best):
                    best[n], split[n], feature[offset + n], limit[offset + n] = gain[n, at[n]], at[n], f, limits[f][at[n]]
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(labels))] > split[node - offset])
        last = node - (2**DEPTH - 1)
        leaf = LEARNING_RATE * np.bincount(last, gradient, 2**DEPTH) / (np.bincount(last, weight, 2**DEPTH) + RIDGE)
        total += leaf[last]
        features.append(feature)
        cuts.append(limit)
        leaves.append(leaf)
    trees.feature, trees.limit, trees.leaf = np.stack(features), np.stack(cuts), np.stack(leaves).astype(np.float32)
    return trees


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with ``label`` for ``most`` labelled documents at most, always the same ones."""
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id")


def train_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fit on the ``quality`` labels (0 or 1) of the documents in ``labels``; other values count as unlabelled."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "doc_id": frame["doc_id"], "values": list(statistics(frame["text"].tolist()))})

    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality").select("doc_id", "text", "label")
    rows = sample.mapInPandas(measure, "label int, doc_id long, values array<float>").toPandas().sort_values("doc_id", kind="stable")
    values = np.stack(rows["values"].tolist()) if len(rows) else np.zeros((0, len(STATISTICS)), np.float32)
    return fit_trees(values.astype(np.float32), rows["label"].to_numpy(np.float64))


def quality_score(text: Column, trees: Trees) -> Column:
    """The probability, from 0 to 1, that a text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(trees.score(statistics(series.tolist())))

    return run(text)


#: Documents with a lower score are rejected.
GOOD = 0.7


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier, fitted on all ``labels``, does not reject."""
    trees = train_quality(docs, labels)
    return docs.where(quality_score(F.col("text"), trees) >= GOOD)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents that are kept out of fitting, by a checksum of their id."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The quality score of every document, from a classifier that never saw the held-out ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    trees = train_quality(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
