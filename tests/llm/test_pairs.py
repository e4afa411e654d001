"""Near-duplicate documents and lines against brute force over small rows."""

import itertools
import re

import pyarrow as pa
import pytest

from labtally.llm import fingerprint, line_dedup, ngram_join
from labtally.llm.near import in_company

BASE = [f"word{i} plain text number {i * 7}" for i in range(12)]


def text(*changed: int) -> str:
    """A text of the same sentences, with some replaced."""
    return " ".join(f"other{i}" if i in changed else s for i, s in enumerate(BASE))


# Invented texts: exact and near copies, no words, no letters, null, one word, one very long text.
TEXTS = [text(), text(3), text(3, 4), text(3, 4, 5), text(), "", None, "...", "***", "one", "One.", "a b c d", "x y " * 30_000, "x y " * 30_000 + "z"]


def shingles(value: str | None) -> set:
    words = re.findall(r"[^\W_]+", (value or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {value or ""}


def brute_force(rows: dict) -> dict:
    sets, root, links = {i: shingles(t) for i, t in rows.items()}, {i: i for i in rows}, dict.fromkeys(rows, 0)
    for a, b in itertools.combinations(sorted(rows), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (root[i], links[i]) for i in rows}


def test_similar_documents_match_brute_force(spark):
    rows = dict(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows.items()], "doc_id long, text string, links int, item string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert found == brute_force(rows)
    classes = {r.doc_id: r.class_id for r in fingerprint.near_copies(docs).collect()}
    assert classes == {i: c for i, (c, _) in found.items()}
    kept = ngram_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in found.values()})


def test_a_group_larger_than_a_tile_loses_no_link(spark, monkeypatch):
    rows = {i: text(i % 12) + f" ending {i}" for i in range(60)}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "tiles", lambda keys: ngram_join_tiles(keys, 7))
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert found == brute_force(rows)


ngram_join_tiles = ngram_join.tiles


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None)], "doc_id long, text string")
    assert [tuple(r) for r in ngram_join.similar_documents(docs).collect()] == [(None, None, 0)] * 2
    assert ngram_join.one_of_each_class(docs).count() == 2
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0
    assert line_dedup.dedup_lines(docs).count() == 2
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


LINE = "This sentence is long enough to be compared with another one that differs by little"


@pytest.mark.parametrize("copies", [1, 2])
def test_lines_keep_their_first_occurrence(spark, copies):
    rows = [
        (5, f"{LINE}.\n\nonly here\n---", "a"),
        (2, f"only there\n{LINE}!\n{LINE}?", "b"),
        (7, f"{LINE.upper()}", "c"),
        (8, "", "d"),
        (9, None, "e"),
        (3, "===\n---\n", "f"),
    ] * copies
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    found = {r.doc_id: (r.text, r.lines_removed, r.lines_left) for r in line_dedup.dedup_lines(docs).collect()}
    assert found == {
        5: ("\nonly here", 2, 1),
        2: (f"only there\n{LINE}!", 1, 2),
        7: ("", 1, 0),
        8: ("", 0, 0),
        9: (None, 0, 0),
        3: ("===\n---\n", 0, 2),
    }
    assert line_dedup.dedup_lines(docs).count() == len(rows)
    assert {r.doc_id for r in line_dedup.without_repeated_lines(docs).collect()} == {2, 3, 5, 8, 9}


# Invented short lines: some differ in one word that changes what is said, others hardly at all.
SHORT = [
    "The answer to question one is true", "The answer to question one is false", "Born in Paris in 1970", "Born in Paris in 1985",
    "Water boils at 100 degrees", "Water boils at 212 degrees", "Patient is allergic to penicillin", "Patient is not allergic to penicillin",
    "Subscribe to our newsletter to get all the latest news every week", "Subscribe to our newsletters to get all the latest news every week!", "subscribe to our newsletter, to get all the latest news every week.",
    "Chapter 1", "Chapter 2", "chapter 1:", "We met her brother in Oslo last May when it rained the whole day", "We met her brothers in Oslo last May when it rained the whole day",
    "今天早上我们在车站等了很久才坐上去海边的火车", "今天早上我们在车站等了很久才坐上去海边的火车了", "...", "---", "a", "A.", "b",
]


def character_similarity(one: str, other: str) -> float:
    folded = [" ".join(re.findall(r"[^\W_]+", t.lower())) + " " for t in (one, other)]
    if " " in folded:
        return float(one == other)
    a, b = ({t[i : i + 6] for i in range(max(1, len(t) - 5))} for t in folded)
    return len(a & b) / len(a | b)


def test_short_lines_match_brute_force(spark):
    root = list(range(len(SHORT)))
    for a, b in itertools.combinations(root[:], 2):
        if character_similarity(SHORT[a], SHORT[b]) >= 0.8:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(SHORT)), "doc_id long, text string")
    kept = {r.doc_id for r in line_dedup.dedup_lines(docs).where("lines_left = 1").collect()}
    assert kept == set(root)
    assert set(range(9)) <= kept
    assert not {9, 10, 13, 15, 17, 21} & kept


def test_line_dedup_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "a line\na line", 7, 8, "r", "w")], "doc_id long, text string, lines_left long, lines long, removed string, rest string")
    assert [tuple(r) for r in line_dedup.without_repeated_lines(docs).collect()] == [(1, "a line", 7, 8, "r", "w")]
    found = line_dedup.dedup_lines(docs)
    assert found.columns == ["doc_id", "text", "lines", "removed", "rest", "lines_removed", "lines_left"]
    assert tuple(found.first()) == (1, "a line", 8, "r", "w", 1, 1)


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_items_alone_in_their_bucket_are_left_out_in_one_pass(size):
    buckets = {-5: [7], 1: [4, 4, 4, 4, 4], 2: [9, 9, 9, 9, -9, 9, 3], 3: [1, 2], 8: [6, 6]}
    rows = [{"bucket": bucket, "item": item} for bucket, items in buckets.items() for item in items]
    batches = [pa.RecordBatch.from_pylist(rows[i : i + size]) for i in range(0, len(rows), size)]
    found = {(r["bucket"], r["item"]) for batch in in_company(iter([batches[0][:0], *batches])) for r in batch.to_pylist()}
    assert found == {(2, 9), (2, -9), (2, 3), (3, 1), (3, 2)}
