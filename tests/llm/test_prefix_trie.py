"""The tree of conversation beginnings against brute force over small invented conversations."""

import hashlib
import random
from collections import defaultdict

from labtally.llm import prefix_trie


def brute_force(conversations: dict) -> dict:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = {n: ",".join(str(c) for c in sorted(m) if conversations[c] == n) for n, m in members.items()}
    return {
        (min(m), len(n)): (
            min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest()
        )
        for n, m in members.items()
    }


def test_trie_matches_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    conversations = {i * 7: tuple((draw.choice(["user", ""]), draw.choice(["hi", "é", ""])) for _ in range(draw.choice([0, 1, 3, 5]))) for i in range(150)}
    conversations |= {i: (("user", "same"), ("assistant", f"{i}")) for i in range(2000, 2060)}
    rows = [(c, None if t == 0 else t, r or None, x or None, "z") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "z")], "conv_id long, turn int, role string, text string, depth string")
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    monkeypatch.setattr(prefix_trie, "RANGE", 16)
    found = prefix_trie.trie_digests(*prefix_trie.prefix_trie(turns, everyone)).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found
    } == brute_force(conversations)


def test_no_conversations_make_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert [d.count() for d in prefix_trie.prefix_trie(turns)] == [0, 0]
