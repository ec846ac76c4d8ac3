import hashlib
from collections import defaultdict

import pytest

from farebox.llm.conversation_trie import trie_nodes

TURNS = "conv_id long, turn long, role string, text string"


def plain_nodes(rows, turnless=()):
    """The same nodes from a dictionary of all openings."""
    turns = defaultdict(list, {conv: [] for conv in turnless})
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in sorted(turns.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def sums(node):
        below = [sums(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in below) or 1, saved + sum(saved for _, saved in below)

    out = []
    for node, convs in members.items():
        ends = ",".join(str(conv) for conv in convs if len(turns[conv]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.append((convs[0], len(node), parent, len(convs), len(children[node]), *sums(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _talk(conv, *texts):
    """Made-up chat turns."""
    return [(conv, i, "user" if i % 2 else "assistant", text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("container", [1, 2, 1000])
def test_equals_all_openings(spark, container):
    rows = [
        *_talk(7, "a", "b", "c"), *_talk(3, "a", "b", "c"), *_talk(10, "a", "b"), *_talk(2, "a", "é ü", "c"), *_talk(90_000, "a", "b"),
        *_talk(5, "x", "x" * 70, "x"), *_talk(6, "x", "x" * 70, "y"), *_talk(11, *"deep and alone"), *_talk(12, ""),
        (13, None, None, None), (13, None, "user", "b"), (13, 0, "user", "b"), (13, 0, "user", "b"), (14, 5, "user", None), (15, 5, "us", "er"),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    lost = spark.createDataFrame([(1,), (4,)], "conv_id long")
    assert sorted(map(tuple, trie_nodes(turns, lost, container).collect()), key=str) == plain_nodes(rows, (1, 4))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_whole_tables(spark, request, tables):
    turns = spark.read.parquet(f"{request.getfixturevalue(tables)}/conversations.parquet").withColumnRenamed("extra", "id")
    want = plain_nodes([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])
    assert sorted(map(tuple, trie_nodes(turns, container=3).collect()), key=str) == want


def test_many_equal_conversations(spark):
    rows = [row for conv in range(400) for row in _talk(conv, "same", "words", "here")]
    assert sorted(map(tuple, trie_nodes(spark.createDataFrame(rows, TURNS), container=50).collect()), key=str) == plain_nodes(rows)


def test_no_conversations(spark):
    assert trie_nodes(spark.createDataFrame([], TURNS)).count() == 0
