"""The tree of conversation beginnings, and what sharing them would save.

Conversations that start with the same turns share a path from the root.  Each node
is one such beginning.  The tree is walked as an Euler tour: every node is entered,
then its children are visited in the order of their ids, then it is left.  The tour is
a linked list of these arcs.  Ranking the list, by pointers that reach twice as far in each
round, gives the sum of everything that follows each arc, and the sum over a subtree is the
difference between entering and leaving its top.

A node is named by its depth and its smallest conversation, so the nodes of one
conversation form a path downwards.  The tour enters such a path without a break and
leaves it in a few runs, one for each node where other paths branch off.  Each run is a
single element of the list, which therefore grows with the number of branches, not of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.session import ensure_checkpoint_dir

#: Children of one node are ordered in ranges of so many conversation ids.
RANGE = 1 << 16
#: Two hashes name a beginning.
PREFIX = ["depth", "hash_a", "hash_b"]


def beginnings(turns: DataFrame) -> DataFrame:
    """A row for each turn, with the hashes of all turns up to it and of those before it.

    A hash is the exclusive or of the hashes of the numbered turns.
    """
    empty = F.lit("")
    role, text = F.coalesce("role", empty), F.coalesce("text", empty)
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("depth", F.row_number().over(in_order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    own = {"own_a": F.xxhash64("depth", "role", "text"), "own_b": F.xxhash64("text", "role", "depth")}
    hashed = placed.withColumns(own).withColumns({f"hash_{h}": F.bit_xor(f"own_{h}").over(so_far) for h in "ab"})
    return hashed.select(
        "conv_id",
        *PREFIX,
        *[F.col(f"hash_{h}").bitwiseXOR(F.col(f"own_{h}")).alias(f"above_{h}") for h in "ab"],
        F.octet_length("text").cast("long").alias("size"),
        F.lead("depth").over(so_far).isNull().alias("ends"),
    )


def _nodes(rows: DataFrame) -> DataFrame:
    """Every node with its smallest conversation, its parent's, and its number of children."""
    nodes = rows.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *[F.min(f"above_{h}").alias(f"above_{h}") for h in "ab"],
        F.max("size").alias("size"),
    ).checkpoint()
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("hash_a"), F.col("above_b").alias("hash_b")]
    families = nodes.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child"))
    grown = nodes.join(families, PREFIX, "left").fillna(0, ["n_children"])
    parents = grown.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("above_a"), F.col("hash_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id")
    )
    return grown.join(parents, ["depth", "above_a", "above_b"], "left")


def _with_next_sibling(nodes: DataFrame) -> DataFrame:
    """Add ``sibling``, the smallest conversation of the next child of the same parent.

    Children are ordered within ranges of ids, and the last of a range is followed by
    the first of the next range, so one node may have any number of children.
    """
    family = ["depth", "parent_conv_id"]
    ranged = nodes.withColumn("range", F.floor(F.col("conv_id") / RANGE))
    near = Window.partitionBy(*family, "range").orderBy("conv_id")
    firsts = ranged.where("depth > 0").groupBy(*family, "range").agg(F.min("conv_id").alias("first"))
    following = F.lead("first").over(Window.partitionBy(*family).orderBy("range"))
    far = firsts.select(*family, "range", following.alias("far")).where("far is not null")
    placed = ranged.withColumn("near", F.lead("conv_id").over(near)).join(far, [*family, "range"], "left")
    return placed.withColumn("sibling", F.coalesce("near", "far")).drop("range", "near", "far")


def sums_to_the_end(elements: DataFrame, values: list[str]) -> DataFrame:
    """For each ``element`` of linked lists, the sums of ``values`` from it to the end of its list.

    ``next`` is the element that follows, null at an end.  Each round adds what the next
    element has summed up and takes over its pointer, so a list of n elements takes log2(n)
    rounds.  An element that has reached its end meets itself, so no element is met by
    more than two and the number of partitions stays the same.
    """
    ensure_checkpoint_dir(elements.sparkSession)
    ranked = elements.select("element", "next", *values).checkpoint()
    goes_on = F.col("next").isNotNull()
    while not ranked.where(goes_on).isEmpty():
        ahead = ranked.select(F.col("element").alias("met"), F.col("next").alias("after"), *[F.col(v).alias(f"more_{v}") for v in values])
        ranked = (
            ranked.withColumn("met", F.coalesce("next", "element"))
            .join(ahead, "met")
            .select(
                "element",
                F.when(goes_on, F.col("after")).alias("next"),
                *[F.when(goes_on, F.col(v) + F.col(f"more_{v}")).otherwise(F.col(v)).alias(v) for v in values],
            )
            .checkpoint()
        )
    return ranked.drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``.  ``conversations``
    has the ``conv_id`` of all conversations; it is needed only for those without a turn,
    which end at the root.

    Nodes have ``depth`` and ``conv_id``, the smallest conversation that starts with the
    node's turns; ``parent_conv_id``, that of the parent; the numbers of such
    conversations, of children, and of childless nodes in the subtree; and ``saved_tokens``,
    the bytes of text in the subtree that need not be processed again if
    every beginning is processed once.

    Turns are ordered by ``turn``, null first, then by role and text; a null role or text
    is empty.  Repeated rows are turns of their own.  Rows without a ``conv_id`` are left
    out.  Without conversations there is no node.  Other columns are not read.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = beginnings(turns.where("conv_id is not null")).checkpoint()
    everyone = rows.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    nothing = F.lit(0).cast("long")
    silent = everyone.join(rows.where("depth = 1").select("conv_id", F.lit(False).alias("silent")), "conv_id", "left")
    at_root = silent.select(
        "conv_id", *[nothing.alias(c) for c in (*PREFIX, "above_a", "above_b", "size")], F.col("silent").isNull().alias("ends")
    )
    rows = rows.unionByName(at_root)

    # The nodes of one conversation, from the top of its path down.
    path = Window.partitionBy("conv_id").orderBy("depth")
    goes_on = F.lead("depth").over(path).isNotNull()
    nodes = _with_next_sibling(_nodes(rows)).withColumns(
        {
            "saved": (F.col("n_convs") - 1) * F.col("size"),
            "leaf": (F.col("n_children") == 0).cast("long"),
            "straight": goes_on & (F.col("n_children") == 1),
            "bottom": ~goes_on,
        }
    )
    # A run of exits starts at the next node below that is not followed by its path alone.
    down = path.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    nodes = nodes.withColumn("turned", F.first(F.when(~F.col("straight"), F.col("depth")), ignorenulls=True).over(down))
    above = path.rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumns({f"{v}_above": F.coalesce(F.sum(v).over(above), nothing) for v in ("saved", "leaf")}).checkpoint()

    enter = lambda conv: F.struct(F.col(conv).alias("conv"), F.lit(-1).cast("long").alias("turned"))
    leave = lambda conv, depth: F.struct(F.col(conv).alias("conv"), depth.alias("turned"))
    bottom = nodes.where("bottom").select(
        enter("conv_id").alias("element"),
        F.when(F.col("n_children") > 0, enter("first_child")).otherwise(leave("conv_id", F.col("depth"))).alias("next"),
        (F.col("saved_above") + F.col("saved")).alias("saved"),
        (F.col("leaf_above") + F.col("leaf")).alias("leaf"),
    )
    # A run of exits ends at its highest node; then comes a sibling, or the parent is left.
    top = nodes.groupBy("conv_id", "turned").agg(F.min_by(F.struct("depth", "sibling", "parent_conv_id"), "depth").alias("top"))
    onward = (
        F.when(F.col("top.depth") == 0, None)
        .when(F.col("top.sibling").isNotNull(), enter("top.sibling"))
        .otherwise(leave("top.parent_conv_id", F.col("top.depth") - 1))
    )
    exits = top.select(leave("conv_id", F.col("turned")).alias("element"), onward.alias("next"), nothing.alias("saved"), nothing.alias("leaf"))
    sums = sums_to_the_end(bottom.unionByName(exits), ["saved", "leaf"])
    into = sums.where("element.turned = -1").select(F.col("element.conv").alias("conv_id"), F.col("saved").alias("saved_in"), F.col("leaf").alias("leaf_in"))
    out = sums.where("element.turned >= 0").select("element.*", F.col("saved").alias("saved_out"), F.col("leaf").alias("leaf_out"))
    summed = nodes.join(into, "conv_id").join(out.withColumnRenamed("conv", "conv_id"), ["conv_id", "turned"])
    trie = summed.select(
        *PREFIX,
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *[(F.col(f"{v}_in") - F.col(f"{v}_above") - F.col(f"{v}_out")).alias(n) for v, n in (("leaf", "n_leaves"), ("saved", "saved_tokens"))],
    )
    return trie, rows.where("ends").select(*PREFIX, F.col("conv_id").alias("member"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of the numbers of each node, joined by commas; a node's rows follow each other."""
    key, digest, done = None, None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, members = np.column_stack([batch.column(i).to_numpy() for i in range(3)]), batch.column(3).to_pylist()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(members)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            own, text = keys[start].tolist(), ",".join(map(str, members[start:end])).encode()
            if own == key:
                digest.update(b"," + text)
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = own, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*PREFIX, "ends_sha256"])
            done = []
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, digest.hexdigest())], [*PREFIX, "ends_sha256"])


def trie_digests(trie: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of ``prefix_trie``, each with a digest of the conversations that end there, in order.

    A node may have any number of them, so they are read one after the other and never gathered.
    """
    in_order = ends.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "member")
    digests = in_order.mapInArrow(_digests, "depth long, hash_a long, hash_b long, ends_sha256 string")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return trie.join(digests, PREFIX, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop("hash_a", "hash_b")
