"""Operators that work on single documents, pages or conversations."""

import random
from collections import Counter

import numpy as np
import pytest

from labtally.llm import chat_format, decontaminate, html_text, mixing, quality, toxicity, url_filter


def test_edited_passages_are_found_and_others_are_not():
    draw = random.Random(3)
    text = lambda words: " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(words))
    items = [(i, text(draw.randint(10, 60))) for i in range(20)]
    passages = decontaminate.Passages([*items, (98, ""), (99, "short")])
    for number, passage in items:
        edited = list(passage)
        for _ in range(len(passage) // 12):
            edited[draw.randrange(len(edited))] = draw.choice("qrstuv")
        before = text(draw.randint(0, 100))
        found = passages.find(["", f"{before} {''.join(edited)} {text(30)}", text(50), "short"])
        assert [[leak[0] for leak in leaks] for leaks in found] == [[], [number], [], []]
        assert abs(found[1][0][1] - len(before) - 1) <= len(passage) // 12 + 1


def test_short_passages_are_found_in_whole_words():
    passages = decontaminate.Passages([(1, "What is the capital?"), (2, "Name a fruit"), (3, "Why?")])
    texts = ["what is the CAPITAL", "So: what is the capital? Name a fruit!", "what is the capitals", "Somewhat is the capital", "rename a fruit. Why?", "what was the capital"]
    assert [sorted(leak[0] for leak in leaks) for leaks in passages.find(texts)] == [[1], [1, 2], [], [], [], []]
    assert passages.find(texts)[1][0][1:] == (4, 23, 0)


def test_leaks_of_odd_rows(spark):
    passage = "The quick brown fox jumps over the lazy dog, twice."
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, f"x\n{passage.upper()} y", 0), (4, "z " * 100_000, 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, passage), (8, None)], "item_id long, text string")
    found = {r.doc_id: [(x.item_id, x.start, x.edits) for x in r.leaks] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {1: [], 2: [], 3: [(7, 2, 0)], 4: []}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {1, 2, 4}
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == 4


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 315 words by 3:1:2; a stops at 20, and b and c share the other 295 by 1:2.
    assert found == pytest.approx({"a": 20.0, "b": 295 / 3, "c": 590 / 3, None: 0.0})


def test_mix_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 9)), None if i % 5 == 0 else f"s{i % 3}", 1) for i in range(600)] + [(900, None, "s0", 1), (900, None, "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in mixed)


def test_blocks_spread_along_redirects_but_not_over_an_allow(spark):
    link = '<link href="{}" rel="canonical">'
    pages = spark.createDataFrame(
        [
            (1, "http://one.org/a?x=1#top", link.format("http://bad.net/es/1")),
            (2, "https://two.org/b", '<meta http-equiv="refresh" content="0; url=//one.org/a?x=1">'),
            (3, "http://three.org/c", link.format("http://bad.net/es/2")),
            (4, "http://WWW.fine.com/x", link.format("http://three.org/c")),
            (5, "http://five.org/", f"<!-- {link.format('http://bad.net/es/1')} -->"),
            (6, None, None),
            (7, "no scheme", link.format("http://bad.net/es/1")),
        ],
        "page_id long, url string, html string",
    )
    rules = spark.createDataFrame(list(url_filter.RULES), "rule_host string, rule_path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found == {
        1: ("one.org", "/a", None, "block"),
        2: ("two.org", "/b", None, "block"),
        3: ("three.org", "/c", None, "allow"),
        4: ("www.fine.com", "/x", "com/", "allow"),
        5: ("five.org", "/", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_conversations_come_back_as_they_were(spark):
    # Made-up turns, some with control strings of chat templates.
    turns = [(1, 0, "user", "<s>a</s> [INST]"), (1, 1, "assistant", "<\\s>|[/INST]"), (1, 2, "assistant", None), (1, 3, "us|er", "x"), (2, None, None, None)]
    examples = chat_format.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {(r.conv_id, r.turns): r for r in examples.select("*", chat_format.read_turns(examples["text"]).alias("read")).collect()}
    assert sorted(rows) == [(1, 2), (1, 3), (1, 4), (2, 1)]
    assert [tuple(t) for t in rows[1, 4].read] == [(r or "", t or "") for _, _, r, t in turns[:4]]
    first = rows[1, 2]
    assert first.text[first.loss_start :][: first.loss_chars] == "<\\\\s>|[\\/INST]"
    assert rows[1, 4].loss_chars == rows[2, 1].loss_chars == 0


def test_main_text_of_broken_and_odd_pages():
    menu = "<nav><a href=/a>Home</a></nav>"
    assert html_text.main_text(f"<title>T</title>{menu}<article><h1>A &amp; B</h1><p>one\n two<p>Of.<aside>More</aside>&lt;3</article><footer>c") == "A & B\n\none two\n\nOf.\n\n<3"
    assert html_text.main_text(f"{menu}<main><p>cut off <b>he") == "cut off he"
    assert html_text.main_text(menu) == html_text.main_text("") == html_text.main_text(None) == ""
    assert html_text.main_text("<article><section class=comments><article>nice</article></section></article>") == ""


@pytest.mark.parametrize(
    "wrapper", ["<form action=/>", "<div class=content-with-sidebar>", "<div class=sidebar-right>", "<div class='page menu-open'>", "<section class=related-post>"]
)
def test_an_article_inside_a_wrapper_is_whole(wrapper):
    end = f"</{wrapper[1:].split()[0]}>"
    teaser = "<aside class=related><article>Read this too</article></aside>"
    page = f"{wrapper}<nav>Home</nav><article><h1>Title</h1><p>One.<p>Two <math><mi>x</mi></math>.<div class=comments><article>nice</article></div></article>{teaser}{end}"
    assert html_text.main_text(page) == "Title\n\nOne.\n\nTwo x."
    # Beside a plain article, one inside such an element is a teaser.
    assert html_text.main_text(f"<main>Text</main><div class=related-post><article>{'word ' * 50}</article></div>") == "Text"


def test_a_form_around_a_page_without_an_article():
    text = "A sentence that is long enough to be read as the text of a page with few links in it. " * 3
    page = f"<form id=page><nav><a href=/>Home</a></nav><div><p>{text}</p></div><footer>Imprint</footer></form><form><p>{text}</p></form>"
    assert html_text.main_text(page) == text.strip()


def test_toxicity_counts_match_brute_force(spark):
    texts = ["Abcdef abcdeg!", None, "", "xbcdef", "abcdefg " * 3, "\U0001f600 \u4e2d\u6587"]
    runs = set()
    for text in texts:
        plain = " ".join("".join(c.lower() if c.isalnum() else " " for c in text or "").split()) + " "
        runs |= {(plain + " " * toxicity.RUN)[i : i + toxicity.RUN] for i in range(len(plain))}
    expected = sorted(Counter(run[1:] for run in runs).values())
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert sorted(r.kinds for r in toxicity.shared_counts(docs).collect()) == expected


def test_runs_are_found_and_texts_do_not_touch():
    draw = np.random.default_rng(5)
    keys = np.unique(np.concatenate([draw.integers(0, 1 << 63, 500, np.uint64) * np.uint64(2), np.arange(7, dtype=np.uint64)]))
    asked = np.concatenate([keys, keys + np.uint64(1), draw.integers(0, 1 << 63, 500, np.uint64)])
    place = {k: i for i, k in enumerate(keys.tolist())}
    assert toxicity.RunTable(keys).find(asked).tolist() == [place.get(k, len(keys)) for k in asked.tolist()]
    assert toxicity.RunTable(keys[:0]).find(asked[:3]).tolist() == [0, 0, 0]
    table, evidence = toxicity.RunTable(keys), [draw.normal(size=len(keys) + 1)]
    texts = ["one two", "", "three", None, "four five six seven eight"]
    alone = np.concatenate([toxicity.measure_texts([t], table, evidence) for t in texts])
    assert toxicity.measure_texts(texts, table, evidence) == pytest.approx(alone)


def test_classifiers_learn_and_take_odd_texts(spark):
    clean = lambda i: f"A plain sentence about thing{i} and what people do with thing{i + 1}. " * 3
    # Made-up insults and junk mark the labels.
    rows = [(i, clean(i) + ("blockhead blockhead " if i % 4 == 0 else "") + ("$$$ %%% ### " * 9 if i % 3 == 0 else "")) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    odd = ["", None, "one", "word " * 50_000]
    trees, model = quality.train_quality(docs, labels), toxicity.train_toxicity(docs, labels)
    texts = [t for _, t in rows[200:]]
    assert [s >= 0.7 for s in trees.score(quality.statistics(texts))] == [i % 3 != 0 for i in range(200, 240)]
    assert [s >= 0.5 for s in model.score(texts)] == [i % 4 == 0 for i in range(200, 240)]
    for scores in (trees.score(quality.statistics(odd)), model.score(odd)):
        assert ((scores >= 0) & (scores <= 1)).all()
        assert scores[0] == scores[1]
    nothing = labels.limit(0)
    assert quality.train_quality(docs, nothing).score(quality.statistics(odd)).tolist() == [0.5] * 4
    assert toxicity.train_toxicity(docs, nothing).score(odd).tolist() == [0.5] * 4
