"""Connected components of large sparse graphs as DataFrame jobs.

Used to find groups of emails tied together by shared virtual machines or by
shared full names.  People are linked through the shared item (a bipartite
edge per person and item), never by listing every pair of people, so an item
used by thousands of people costs thousands of edges, not millions.

The components come from the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is two aggregations and two joins over the edge list, the number
of rounds grows with the logarithm of the graph size, and the edge list ends
as stars centred on each component's smallest node.  Lineage is cut with
``checkpoint()`` after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(a, b)`` with ``a > b``; self loops dropped."""
    return (
        edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # m(x): the smallest of x and its smaller neighbours.
    m = e.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "x")
    joined = e.join(m, e["b"] == m["x"], "left")
    target = F.coalesce(F.least(F.col("b"), F.col("m")), F.col("b"))
    return joined.select(F.col("a"), target.alias("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    moved = e.join(m, ["a"]).where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = m.select("a", F.col("m").alias("b"))
    return moved.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and it is a root."""
    out = e.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if not out.where(F.col("n") > 1).isEmpty():
        return False
    roots_with_parent = e.select(F.col("b").alias("a")).distinct().join(out.select("a"), ["a"], "left_semi")
    return roots_with_parent.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of an undirected edge list (``src``, ``dst``) to the
    smallest node of its component, as ``(node, root)``.

    Nodes are strings compared in binary order.  Nodes without edges are not
    part of the input and do not appear.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _canonical(edges).checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    return e.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        e.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def node_id(kind: str, value: F.Column, scope: F.Column | None = None) -> F.Column:
    """A string node id: an optional scope, then the kind, then the value.

    Person nodes use kind ``"0"`` and item nodes ``"1"``, so the smallest node
    of any component that holds a person is its smallest person.
    """
    parts = [F.lit(kind), value]
    if scope is not None:
        parts = [scope, F.lit("\u0000"), *parts]
    return F.concat(*parts)


def person_components(links: DataFrame, scope: str | None = None) -> DataFrame:
    """Components of people linked through shared items.

    ``links`` has ``person`` and ``item`` (and ``scope`` when given); it
    returns ``(scope?, person, component_id, component_size)`` where the id is
    the smallest person of the component.  Items held by a single person link
    nobody and are left out of the graph, so only shared items reach the
    rounds; people with no shared item form their own component.
    """
    keys = [scope] if scope else []
    scope_col = F.col(scope) if scope else None
    pairs = links.select(*keys, "person", "item").distinct()
    shared_items = (
        pairs.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("_people")).where(F.col("_people") > 1)
    )
    shared = pairs.join(shared_items.select(*keys, "item"), [*keys, "item"], "left_semi")
    edges = shared.select(
        node_id("0", F.col("person"), scope_col).alias("src"),
        node_id("1", F.col("item"), scope_col).alias("dst"),
    )
    roots = connected_components(edges)
    people = pairs.select(*keys, "person").distinct().withColumn("node", node_id("0", F.col("person"), scope_col))
    labelled = people.join(roots, ["node"], "left").withColumn("root", F.coalesce("root", "node"))
    group = [*keys, "root"]
    sizes = labelled.groupBy(*group).agg(
        F.min("person").alias("component_id"), F.count(F.lit(1)).alias("component_size")
    )
    return labelled.join(sizes, group).select(*keys, "person", "component_id", "component_size")
