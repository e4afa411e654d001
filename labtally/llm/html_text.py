"""Extracting the main text of web pages.

A page is read as a flat list of text blocks.  Each block is described by its words,
the share of them inside links, the same of its neighbours, and by the kind of
element that holds it; a decision tree then says whether it belongs to the article
(after Kohlschütter et al., "Boilerplate Detection using Shallow Text Features",
2010).  The tree is trained on the small labelled table below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
_SILENT = "script|style|head|title|noscript|template|svg|iframe|object|select|textarea|button|canvas|video|audio"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*(?<!/)>.*?(?:</\1\s*>|(?=<body\b)|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.I | re.S,
)
#: Elements that start and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_HOLDERS = frozenset("article aside blockquote details dialog div dl fieldset figure footer form header li main menu nav ol section table ul".split())
_FURNITURE = frozenset("nav aside footer form menu dialog header".split())
#: Words in class, id or role names of elements that are not part of an article.
_HINTS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer gdpr login menu "
    "modal nav navbar navigation newsletter notice notification overlay pagination popup promo promotion related reply replies respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of reader comments, which may hold articles of their own.
_COMMENTS = frozenset("comment comments disqus replies reply respond".split())
#: A form that holds one of these elements is wrapped around the page.
_PAGE_PARTS = re.compile(r"<(?:main|article|nav|footer)\b", re.I)
_FORM_END = re.compile(r"</form\b", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class Block(NamedTuple):
    text: str
    words: int
    linked: float  # share of the words inside links
    article: bool  # inside an article or main element
    furniture: bool  # inside a menu, header, footer, form, advert, comment or the like
    wrapped: int = 0  # number of the article, if that itself lies inside something like furniture


#: Words and linked share of a block, of the one before and of the one after; inside an article; inside furniture; part of the main text.
LABELLED_BLOCKS = (
    # Pages that mark their article: everything in it counts, however short.
    (1, 0.0, 40, 0.0, 60, 0.0, 1, 0, 1),
    (2, 0.0, 5, 1.0, 3, 0.0, 1, 0, 1),
    (6, 0.0, 12, 0.0, 80, 0.0, 1, 0, 1),
    (8, 1.0, 50, 0.0, 45, 0.1, 1, 0, 1),
    (25, 0.2, 3, 0.0, 2, 0.0, 1, 0, 1),
    (90, 0.0, 8, 0.0, 70, 0.0, 1, 0, 1),
    (200, 0.05, 90, 0.0, 12, 0.0, 1, 0, 1),
    (3, 0.0, 1, 0.0, 1, 0.0, 1, 0, 1),
    (1, 0.0, 2, 1.0, 2, 1.0, 1, 0, 1),
    (4, 0.0, 1, 1.0, 6, 1.0, 1, 0, 1),
    (3, 1.0, 2, 1.0, 3, 1.0, 1, 0, 1),
    (12, 1.0, 4, 1.0, 8, 0.9, 1, 0, 1),
    (30, 0.9, 20, 0.8, 35, 0.8, 1, 0, 1),
    (2, 1.0, 60, 0.0, 1, 1.0, 1, 0, 1),
    (5, 0.7, 3, 1.0, 70, 0.0, 1, 0, 1),
    (9, 0.0, 2, 0.9, 5, 0.6, 1, 0, 1),
    # Furniture does not, however long.
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0),
    (2, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0),
    (12, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (60, 0.0, 70, 0.0, 50, 0.0, 0, 1, 0),
    (150, 0.0, 40, 0.0, 90, 0.0, 0, 1, 0),
    (14, 0.1, 55, 0.0, 0, 0.0, 0, 1, 0),
    (30, 0.0, 80, 0.0, 45, 0.0, 1, 1, 0),
    (5, 0.0, 60, 0.0, 60, 0.0, 1, 1, 0),
    (100, 0.0, 60, 0.0, 30, 0.0, 1, 1, 0),
    # Other pages: long text with few links, and short text next to it.
    (80, 0.0, 6, 0.0, 70, 0.0, 0, 0, 1),
    (35, 0.1, 60, 0.0, 40, 0.0, 0, 0, 1),
    (45, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1),
    (18, 0.0, 3, 1.0, 0, 0.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 75, 0.0, 0, 0, 1),
    (4, 0.0, 50, 0.0, 65, 0.0, 0, 0, 1),
    (3, 0.0, 40, 0.0, 2, 1.0, 0, 0, 1),
    (1, 0.0, 30, 0.0, 25, 0.0, 0, 0, 1),
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0),
    (3, 1.0, 60, 0.0, 2, 1.0, 0, 0, 0),
    (12, 0.9, 4, 1.0, 5, 1.0, 0, 0, 0),
    (40, 0.8, 30, 0.9, 35, 0.8, 0, 0, 0),
    (4, 0.6, 2, 1.0, 70, 0.0, 0, 0, 0),
    (3, 0.0, 2, 1.0, 4, 1.0, 0, 0, 0),
    (5, 0.0, 3, 1.0, 2, 0.5, 0, 0, 0),
    (2, 0.0, 4, 0.0, 3, 1.0, 0, 0, 0),
)


def grow_tree(rows: tuple[tuple[float, ...], ...], depth: int = 6) -> tuple | bool:
    """A decision tree: the label, or a column, a limit and the trees for values up to it and above."""
    positive = sum(r[-1] for r in rows)
    if depth == 0 or positive in (0, len(rows)):
        return 2 * positive >= len(rows)

    def impurity(part: list) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = (impurity(list(rows)), None, 0.0)
    for column in range(len(rows[0]) - 1):
        values = sorted({r[column] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            limit = (low + high) / 2
            sides = [[r for r in rows if (r[column] > limit) == above] for above in (False, True)]
            best = min(best, (sum(map(impurity, sides)), column, limit), key=lambda b: b[0])
    _, column, limit = best
    if column is None:
        return 2 * positive >= len(rows)
    return column, limit, *(grow_tree(tuple(r for r in rows if (r[column] > limit) == above), depth - 1) for above in (False, True))


@cache
def trained_tree() -> tuple | bool:
    return grow_tree(LABELLED_BLOCKS)


#: How an element is marked: not at all; as furniture, unless it turns out to hold the article; as furniture with all it holds.
_PLAIN, _WRAPPER, _FURNISHED = range(3)


def _mark(name: str, attributes: str, in_article: bool, around_page: bool) -> int:
    mark = _PLAIN
    if name == "form":
        mark = _PLAIN if around_page else _WRAPPER
    elif name in _FURNITURE and not (name == "header" and in_article):
        return _FURNISHED
    if not attributes or name in ("html", "body"):
        return mark
    if _HIDDEN.search(attributes):
        return _FURNISHED
    for names in _NAMES.findall(attributes):
        for word in "".join(names).lower().split():
            parts = re.split(r"[-_:]+", word)
            # "has-sidebar" and "content-with-sidebar" say what else the page holds.
            hints = _HINTS.intersection(takewhile(lambda part: part not in ("has", "with", "no", "without"), parts))
            if hints:
                mark = max(mark, _WRAPPER if hints.isdisjoint(_COMMENTS) else _FURNISHED)
    return mark


class _NextPlace:
    """The next match of a pattern at or after places that only grow."""

    def __init__(self, pattern: re.Pattern, text: str):
        self.pattern, self.text, self.place = pattern, text, -1

    def after(self, place: int) -> int:
        if self.place < place:
            match = self.pattern.search(self.text, place)
            self.place = match.start() if match else len(self.text)
        return self.place


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in their order; tags may be unclosed or cut off."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    held: list[tuple[str, bool, int, int]] = []  # open elements: name, inside an article, mark, number of the wrapped article
    in_link, place, wrapped_articles = False, 0, 0
    page_part, form_end = _NextPlace(_PAGE_PARTS, html), _NextPlace(_FORM_END, html)

    def close_block() -> None:
        text = " ".join(unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(unescape(p).split()) for p, link in parts if link)
            words = text.count(" ") + 1
            _, article, mark, wrapped = held[-1] if held else ("", False, _PLAIN, 0)
            found.append(Block(text, words, min(1.0, linked / words), article, mark != _PLAIN, wrapped))
        parts.clear()

    for token in _TOKEN.finditer(html):
        if token.start() > place:
            parts.append((html[place : token.start()], in_link))
        place = token.end()
        if not token[3]:
            continue
        closing, name = bool(token[2]), token[3].lower()
        if name == "a":
            in_link = not closing
        elif name in ("br", "td", "th"):
            parts.append((" ", False))
        elif name in _BLOCKS:
            close_block()
            in_link = False
            if name in _HOLDERS:
                if closing:
                    for at in range(len(held) - 1, -1, -1):
                        if held[at][0] == name:
                            del held[at:]
                            break
                elif not token[4].endswith("/"):
                    _, article, mark, wrapped = held[-1] if held else ("", False, _PLAIN, 0)
                    around_page = name == "form" and page_part.after(place) < form_end.after(place)
                    own = _mark(name, token[4], article, around_page)
                    opens = name in ("article", "main")
                    if opens and not article and mark == _WRAPPER:
                        wrapped_articles += 1
                        mark, wrapped = _PLAIN, wrapped_articles
                    held.append((name, article or opens, max(mark, own), wrapped))
    parts.append((html[place:], in_link))
    close_block()
    return _settle_wrapped(found)


def _settle_wrapped(blocks: list[Block]) -> list[Block]:
    """On a page without another article, the longest one inside a wrapper is its article; all others there are furniture."""
    if not any(b.wrapped for b in blocks):
        return blocks
    sizes: Counter[int] = Counter()
    for b in blocks:
        if b.article and not b.furniture:
            sizes[b.wrapped] += b.words
    chosen = 0 if 0 in sizes else max(sizes, key=sizes.get, default=0)
    return [b._replace(furniture=b.furniture or b.wrapped not in (0, chosen)) for b in blocks]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by empty lines; empty if there is none."""
    blocks = text_blocks(html or "")
    tree, kept = trained_tree(), []
    edge = Block("", 0, 0.0, False, False)
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge], strict=False):
        row = (block.words, block.linked, before.words, before.linked, after.words, after.linked, block.article, block.furniture)
        node = tree
        while isinstance(node, tuple):
            node = node[3] if row[node[0]] > node[1] else node[2]
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(html: Column) -> Column:
    """``main_text`` of a column; null counts as an empty page."""

    @F.pandas_udf("string")
    def run(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in pages:
            yield pd.Series([main_text(page) for page in series.tolist()], dtype="object")

    return run(html)


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
