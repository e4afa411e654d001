"""Packing and token alignment against direct encoding and brute force."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from labtally.llm import packing, token_links, tokens

BYTES, PIECES = (f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Invented texts: null, empty, only spaces, control strings, scripts without spaces, a character that one side cannot spell.
TEXTS = [
    "The ferry leaves at nine.", None, "", "  ", "a  b\n\n c\t", "<|endoftext|> and </s> are text", "今天早上我们在车站等了很久", "x▁y",
    "don't stop 12345 times 😀é", "The ferry leaves at nine.", "word " * 3000,
]
MIXED = st.lists(st.sampled_from([*"ab 1'é今\n\t\r;.▁😀　", " the", "<|endoftext|>"]), max_size=15).map("".join)
DIRECT = Tokenizer.from_file(BYTES)


@settings(max_examples=200, deadline=None)
@given(st.lists(MIXED, min_size=1, max_size=5))
def test_word_by_word_ids_equal_those_of_the_whole_text(texts):
    for as_text in (False, True):
        DIRECT.encode_special_tokens = as_text
        ((ids, counts),) = tokens.WordEncoder(tokens.byte_level(BYTES, as_text)[0])(texts)
        found = [i.tolist() for i in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == [e.ids for e in DIRECT.encode_batch(texts, add_special_tokens=False)]


def test_pieces_hold_every_token_once_and_sequences_the_target_mix(spark):
    rows = [(i, "abc"[min(i % 4, 2)], f"{i} " + "some words of text " * (i % 50)) for i in range(600)] + [(None, None, None), (7, "a", ""), (7, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    found = packing.pack(docs, BYTES).toPandas()
    want = {i: [*ids.ids, 1] for (i, _, _), ids in zip(rows, DIRECT.encode_batch([t or "" for _, _, t in rows]), strict=True)}
    size = found.groupby("sequence_id")["length"].sum()
    assert (size.index == np.arange(len(size))).all()
    assert (size[:-12] == 2048).all() and all(n & (n - 1) == 0 for n in size)
    in_order = found.sort_values(["sequence_id", "offset"])
    assert (in_order.groupby("sequence_id")["length"].cumsum() - in_order["length"] == in_order["offset"]).all()
    # Three rows share the id 7, so their pieces cannot be told apart by it.
    for doc_id, pieces in found[found["doc_id"] != 7].sort_values("start").groupby("doc_id", dropna=False):
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["start"]).all()
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == want.pop(None if doc_id != doc_id else doc_id)
    assert list(want) == [7]
    assert sorted(found[found["doc_id"] == 7].groupby("doc_tokens")["length"].sum()) == [1, 2, len(DIRECT.encode(rows[7][2])) + 1]
    source = {i: s for i, s, _ in rows}
    found["source"] = found["doc_id"].map(source)
    share = found.groupby("source")["length"].sum() / found["length"].sum()
    mix = found[found["sequence_id"] < len(size) - 12].pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    assert (abs(mix - share * 2048) <= 2 * packing.PACKET).all().all()


def test_an_empty_table_has_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert packing.pack(docs, BYTES).count() == 0
    assert [d.count() for d in token_links.align(docs, BYTES, PIECES)] == [0, 0, 0]


def brute_force(texts):
    """Per text: tokens, groups, links as id pairs, and the groups' ids, by walking over all tokens."""
    a_side, b_side = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    bytes_a, bytes_b = tokens.byte_level(BYTES)[1], tokens.sentence_pieces(PIECES)[1]
    for text in texts:
        a, b = (a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        if b"".join(bytes_b[i] for i in b) != (f" {text}".encode() if text else b""):
            a, b = [], []
        ends_a, ends_b = (np.cumsum([0, *(len(s[i]) for i in ids)]).tolist() for ids, s in ((a, bytes_a), (b, bytes_b)))
        linked = [(i, j) for x, i in enumerate(a) for y, j in enumerate(b) if ends_a[x] < ends_b[y + 1] and ends_b[y] < ends_a[x + 1]]
        groups, cuts = [], sorted(set(ends_a) & set(ends_b))
        for low, high in zip(cuts, cuts[1:], strict=False):
            sides = [[str(i) for i, end in zip(ids, ends[1:], strict=True) if low < end <= high] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(map(",".join, sides)))
        yield len(a), len(b), linked, ";".join(groups)


@pytest.mark.parametrize("frequent", [5, 1 << 20])
def test_alignment_matches_brute_force(spark, frequent):
    texts = [t if t is None or len(t) < 99 else t[:500] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    aligned, sums, pairs = token_links.align(docs, BYTES, PIECES, frequent)
    found = {r.doc_id: r for r in aligned.join(sums, "row").collect()}
    want = list(brute_force(texts))
    held = Counter(pair for _, _, linked, _ in want for pair in set(linked))
    best = {a: max(n for (other, _), n in held.items() if other == a) for a, _ in held}
    for i, (n_a, n_b, linked, groups) in enumerate(want):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (n_a, n_b, len(linked), groups)
        assert r.n_groups == len(groups.split(";")) * bool(groups)
        assert (r.n_best, r.count_sum) == (sum(held[p] == best[p[0]] for p in linked), sum(held[p] for p in linked))
    assert {(r.id_a, r.id_b): r.docs for r in pairs.collect()} == held
