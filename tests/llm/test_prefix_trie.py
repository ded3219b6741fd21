"""The conversation trie and its radix tree against plain nested dictionaries."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from deskroute.llm.prefix_trie import conversation_trie
from deskroute.llm.radix_tree import Node, insert

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    """Expected rows for {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below(child) for child in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below(n), digest(ends[n]))
        for n, m in members.items()
    )


def rows_of(trie):
    return sorted(tuple(r[c] for c in COLUMNS) for r in trie.collect())


def test_tree_finds_keys_in_every_layout():
    draw, root, expected = random.Random(1), Node(b""), defaultdict(list)
    for member in range(3000):
        key = bytes(draw.choice((0, 1, 7, 255)) if place else draw.randrange(256) for place in range(draw.randrange(5)))
        insert(root, key, member)
        expected[key].append(member)
    found, capacities, todo = [], set(), [(root, b"")]
    while todo:
        node, before = todo.pop()
        capacities.add(node.capacity)
        if node.members:
            found.append((before + node.path, node.members))
        todo.extend((child, before + node.path) for child in reversed(node.children()))
    assert found == sorted(expected.items())
    assert {4, 256} <= capacities


def test_trie_equals_nested_dictionaries(spark):
    # Made-up turns. Many conversations begin alike, and one is repeated often.
    draw = random.Random(5)
    say = lambda: (draw.choice(("user", "assistant", "")), draw.choice(("", "a", "é!", "long text " * 9)))
    talks = {c: [say() for _ in range(draw.randrange(6))] for c in range(300)}
    talks |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(300, 420)}
    talks[500] = [("user", "hello")] + [("user", str(n)) for n in range(400)]
    rows = [(c, n, role or None, text or None, "x") for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    expected = plain_trie(talks)
    assert rows_of(conversation_trie(table, ids)) == expected
    # Small pieces: nearly every node is met in several of them.
    assert rows_of(conversation_trie(table, ids, piece_bytes=200)) == expected


def test_trie_of_odd_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 1, "user", "a"), (3, None, "user", "a"), (3, 1, "user", "b"), (3, 1, "user", "b")]
    found = conversation_trie(spark.createDataFrame(rows, schema)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in found] == [(3, 0, 2), (3, 1, 2), (3, 2, 1), (3, 3, 1)]
    assert found[1].ends_sha256 == hashlib.sha256(b"").hexdigest()
