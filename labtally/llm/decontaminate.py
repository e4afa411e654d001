"""Finding benchmark passages in documents.

Text is compared in lower case and without punctuation.  A passage of m characters
that occurs with at most k edits shares at least m + 1 - q(k + 1) of its q-grams
with the document, and they lie within k diagonals (the q-gram lemma).  Shared
q-grams are counted in overlapping bands of diagonals; a band that reaches the
bound marks a region, and a banded alignment decides whether the passage is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.codes import SPACE, blocks, folded, gram_hashes, inside_runs

GRAM = 8
#: Edits allowed for each character of a passage.
EDIT_SHARE = 0.1
#: Shorter passages (after folding) are found only as they are, in whole words; those
#: under ``GRAM`` characters, a word or two, prove nothing and are not searched.
EDITED_CHARS = 25
#: Passages searched in one go hold so many characters at most; more take further goes.
PASSAGE_CHARS = 4_000_000

_LEAK = "array<struct<item_id: long, start: int, end: int, edits: int>>"


class Passages:
    """Benchmark passages and an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items, self.edit_share = items, edit_share

    def __getstate__(self) -> dict:
        return {"items": self.items, "edit_share": self.edit_share}

    @cached_property
    def index(self) -> None:
        """Builds the index, once in each task."""
        codes, starts, _ = folded([text for _, text in self.items])
        lengths = np.diff(starts) - 1  # without the closing space
        wanted = np.flatnonzero(lengths >= GRAM)
        self.codes = [codes[starts[i] : starts[i] + lengths[i]] for i in wanted]
        self.ids = [self.items[i][0] for i in wanted]
        self.length = np.array([len(c) for c in self.codes], np.int64)
        # More edits than this would leave no q-gram that must be shared.
        edits = np.minimum((self.length * self.edit_share).astype(np.int64), (self.length + 1) // GRAM - 2)
        self.edits = np.where(self.length < EDITED_CHARS, 0, edits)
        self.bound = self.length + 1 - GRAM * (self.edits + 1)
        joined, first = np.concatenate([*self.codes, np.zeros(0, np.uint32)]), np.append(0, np.cumsum(self.length))
        places, counts = inside_runs(first, GRAM)
        grams = gram_hashes(joined, GRAM)[places] if len(places) else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(grams, kind="stable")
        self.grams, self.gram_first = np.unique(grams[order], return_index=True)
        self.gram_first = np.append(self.gram_first, len(grams))
        self.gram_item, self.gram_place = item[order], (places - first[item])[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.grams >> np.uint64(42)] = True

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """The leaks in each text, as item id, first and last place in the text, and edits."""
        self.index
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        codes, starts, places = folded(texts)
        if len(codes) < GRAM or not len(self.grams):
            return out
        origin = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
        grams = gram_hashes(codes, GRAM)
        hits = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        known = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        real = self.grams[known] == grams[hits]
        hits, known = hits[real], known[real]
        done = (-1, -1, 0, 0)
        for text, item, low, high in self._regions(hits, known, starts):
            # Neighbouring bands show the same occurrence.
            if done[:2] == (text, item) and low <= done[2] and done[3] <= high:
                continue
            leak = align(self.codes[item], codes[low:high], int(self.edits[item]))
            if leak:
                first, last, edits = leak
                begins = low + first == starts[text] or codes[low + first - 1] == SPACE
                if self.length[item] < EDITED_CHARS and not (begins and codes[low + last] == SPACE):
                    continue
                done = (text, item, low + first, low + last)
                out[text].append((self.ids[item], int(places[low + first] - origin[text]), int(places[low + last - 1] - origin[text]) + 1, edits))
        return [list({(i, e): (i, s, e, k) for i, s, e, k in found}.values()) for found in out]

    def _regions(self, hits: np.ndarray, known: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item and range of codes of every band of diagonals that reaches its item's bound."""
        count = self.gram_first[known + 1] - self.gram_first[known]
        if not len(count):
            return
        entry = np.repeat(self.gram_first[known] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        item, hit = self.gram_item[entry], np.repeat(hits, count)
        # Diagonals start at the item's length, so none is below 0.
        diagonal = hit - self.gram_place[entry] + self.length[item]
        width = self.edits[item] + 1
        band = diagonal // width
        # Entries in the order of item and band; each band is taken with the next one,
        # as any width of diagonals lies within two neighbours.
        keys = item << np.int64(40) | band
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        after = np.append(first[1:], len(order))
        after[:-1] = np.where(keys[1:] == keys[:-1] + 1, after[1:], after[:-1])
        item, band, place = keys >> 40, keys & ((1 << 40) - 1), self.gram_place[entry]
        for at in np.flatnonzero(after - first >= self.bound[item]):
            i, width = int(item[at]), int(self.edits[item[at]]) + 1
            # A q-gram of the passage counts once, however often the text repeats it.
            if len(np.unique(place[order[first[at] : after[at]]])) < self.bound[i]:
                continue
            start = int(band[at]) * width - int(self.length[i])
            low, high = start - width, start + 3 * width + int(self.length[i])
            # A region that touches two texts is searched in both.
            first_text = max(int(np.searchsorted(starts, max(low, 0), side="right")) - 1, 0)
            last_text = int(np.searchsorted(starts, min(high, int(starts[-1])), side="left"))
            for text in range(first_text, last_text):
                inside = max(low, int(starts[text])), min(high, int(starts[text + 1]))
                if inside[1] - inside[0] >= self.length[i] - self.edits[i]:
                    yield text, i, *inside


def align(passage: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Where ``passage`` occurs in ``region`` with the fewest edits: start, end and edits; None above ``most``."""
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0 and exact % region.itemsize == 0:
        return exact // region.itemsize, exact // region.itemsize + len(passage), 0
    end, edits = _best_end(passage, region, most, free_start=True)
    if edits > most:
        return None
    back, _ = _best_end(passage[::-1], region[:end][::-1], most, free_start=False)
    return end - back, end, edits


def _best_end(passage: np.ndarray, region: np.ndarray, most: int, free_start: bool) -> tuple[int, int]:
    """The end with the fewest edits; without ``free_start`` the passage starts at 0 and only its band is kept."""
    size = len(region)
    steps = np.arange(size + 1)
    row = np.zeros(size + 1, np.int64) if free_start else steps.copy()
    for place, code in enumerate(passage, 1):
        # Diagonals further than the region's slack cannot hold a match within the budget.
        low, high = max(0, place - most - 1), min(size, place + most + 1 + (size if free_start else 0))
        after = np.full(size + 1, most + 1 + len(passage))
        after[low : high + 1] = row[low : high + 1] + 1
        inner = slice(max(low, 1), high + 1)
        before = slice(inner.start - 1, high)
        after[inner] = np.minimum(after[inner], row[before] + (region[before] != code))
        # An inserted character costs 1 for each step to the right.
        after = np.minimum.accumulate(after - steps) + steps
        row = after
        if row.min() > most:
            return 0, most + 1
    end = int(row.argmin())
    return end, int(row[end])


def leaks(text: Column, passages: Passages) -> Column:
    """The passages found in a text: ``item_id``, ``start`` and ``end`` in its characters, and ``edits``."""

    @F.pandas_udf(_LEAK)
    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            found = [leak for _, block in blocks(texts.tolist()) for leak in passages.find(block)]
            yield pd.Series([[dict(zip(("item_id", "start", "end", "edits"), x, strict=True)) for x in leak] for leak in found], dtype="object")

    return run(text)


def read_passages(benchmark: DataFrame) -> list[Passages]:
    """The passages of ``benchmark`` (``item_id``, ``text``), in groups of bounded size.

    A benchmark is small next to a corpus: it is a few thousand questions.  Null and
    short texts are left out.
    """
    groups, size = [[]], 0
    for item, text in benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if size + len(text) > PASSAGE_CHARS and groups[-1]:
            groups.append([])
            size = 0
        groups[-1].append((item, text))
        size += len(text)
    return [Passages(g) for g in groups]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark passages in its whole ``text``.

    A null or empty text has none.  Repeated passages are each reported.  An empty
    benchmark finds nothing.
    """
    return docs.withColumn("leaks", F.concat(*[leaks(F.col("text"), p) for p in read_passages(benchmark)]))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*docs.columns)


def document_leaks(spark, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))
