"""Blocking pages by URL, with redirects and canonical links taken into account.

A rule list says which hosts and paths are blocked or allowed.  A blocked page is
often reachable under other addresses, so addresses that redirect to each other or
name the same canonical address are one component of a graph, and a block on one of
them holds for all.  An explicit allow comes first: on the address itself, and for
the component that holds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.operators.graph import connected_components

#: Host, path and verdict.  A rule holds for its host and all subdomains, where the path starts with the rule's.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NOT_MARKUP = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>", re.I | re.S)
_LINK_TAG = re.compile(r"<(?:link|meta)\b[^>]*>", re.I)
_ATTRIBUTE = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_REFRESH = re.compile(r""";\s*url\s*=\s*["']?([^"'\s]+)""", re.I)
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, with A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def address(url: Column) -> Column:
    """A URL without scheme and fragment, the name of a node of the graph; null without a ``://``."""
    return F.when(url.contains("://"), F.concat(url_host(url), url_path(url), F.regexp_extract(url, _AFTER_SCHEME, 3)))


def page_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)``: URLs of pages and the URLs that they redirect to or name as canonical."""
    # Most pages have no such tag and need not leave the JVM.
    likely = pages.where(F.col("url").contains("://") & F.col("html").rlike(r"(?i)canonical|http-equiv"))
    return likely.select("url", "html").mapInPandas(_read_links, "src string, dst string")


def _read_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [(url, _absolute(url, to)) for url, html in zip(frame["url"], frame["html"], strict=True) for to in link_targets(html)]
        yield pd.DataFrame(found, columns=["src", "dst"], dtype="object")


def link_targets(html: str) -> list[str]:
    """The targets of a page's canonical links and redirects, as written."""
    targets = []
    for tag in _LINK_TAG.findall(_NOT_MARKUP.sub("", html)):
        values = {name.lower(): unescape(one or two or bare).strip() for name, one, two, bare in _ATTRIBUTE.findall(tag)}
        if "canonical" in values.get("rel", "").lower().split():
            targets.append(values.get("href", ""))
        elif values.get("http-equiv", "").lower() == "refresh" and (target := _REFRESH.search(values.get("content", ""))):
            targets.append(target[1])
    return [t for t in targets if t]


def _absolute(url: str, target: str) -> str | None:
    """The full URL of a link's target; null if one of them is malformed."""
    try:
        return urljoin(url, target)
    except ValueError:
        return None


def longest_rule(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``rows`` (``host``, ``path``) with ``rule`` and ``rule_verdict`` of the longest rule that fits; null if none does.

    ``rules`` has ``rule_host``, ``rule_path``, ``verdict``.  Between rules of one length the host with more characters wins.
    """
    places = rows.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    rule = F.concat("rule_host", "rule_path")
    best = (
        places.withColumn("rule_host", suffix)
        .join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("size"), F.length("rule_host").alias("host_size"), rule.alias("rule"), "verdict")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict"))
    )
    return rows.join(best, ["host", "path"], "left")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``(page_id, url, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The longest fitting rule decides.  A page without one is blocked if its
    component holds an address that a rule blocks and none that a rule allows.
    ``links`` (``src``, ``dst`` as URLs) adds redirects known from elsewhere,
    such as a crawler's log.  A null URL, or one without ``://``, has an empty
    host and path and is allowed.  Null html has no links.
    """
    found = page_links(pages)
    if links is not None:
        found = found.unionByName(links.select("src", "dst"))
    groups = connected_components(found.select(address(F.col("src")).alias("src"), address(F.col("dst")).alias("dst")).dropna())
    place = F.concat(F.lit("http://"), "node")
    judged = longest_rule(groups.select("node", "root", url_host(place).alias("host"), url_path(place).alias("path")), rules)
    spread = judged.groupBy("root").agg(
        F.max(F.col("rule_verdict") == "block").alias("blocked"), F.max(F.col("rule_verdict") == "allow").alias("allowed")
    )
    aliases = groups.join(spread.where("blocked and not coalesce(allowed, false)").select("root"), "root").select("node", F.lit("block").alias("alias_verdict"))
    named = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), address(F.col("url")).alias("node"))
    return longest_rule(named, rules).join(aliases, "node", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Every page with the rule that fits its URL and the verdict."""
    rules = spark.createDataFrame(list(RULES), "rule_host string, rule_path string, verdict string")
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"), rules)
