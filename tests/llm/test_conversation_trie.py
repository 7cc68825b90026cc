"""The conversation tree against one built from all starts of all conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from linkrank.llm.conversation_trie import Node, conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def expected(rows):
    held = [(i, tuple((r or "", t or "") for r, t in turns or [])) for i, turns in rows if i is not None]
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in held:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, len(turns) == d))
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    least = {node: min(i for i, _ in own) for node, own in members.items()}
    digest = lambda own: hashlib.sha256(",".join(str(i) for i, ends in sorted(own) if ends).encode()).hexdigest()
    return sorted(
        (least[n], len(n), least[n[:-1]] if n else -1, len(own), len(children[n]), leaves[n], saved[n], digest(own)) for n, own in members.items()
    )


def found(spark, rows):
    nodes = conversation_trie(spark.createDataFrame([(i, turns, "x") for i, turns in rows], SCHEMA)).collect()
    return sorted(tuple(-1 if v is None else v for v in row) for row in nodes)


@pytest.mark.parametrize("batch", [2, 9, 10_000])
def test_tree_equals_all_starts(spark, batch):
    # Made-up turns; a third of the conversations are copies of one, and most begin alike.
    rng = random.Random(batch)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "ab", "é" * 5]))
    hot = [("user", "hello"), ("assistant", "hello to you")]
    rows = [(n, hot + [turn() for _ in range(rng.randrange(5))] if n % 3 else hot + [("user", "bye")]) for n in range(120)]
    rows += [(200, []), (201, None), (None, hot), (202, [(None, None)]), (203, [("", "")]), (204, [turn() for _ in range(300)]), (7, hot), (-5, hot)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        assert found(spark, rows) == expected(rows)
    finally:
        spark.conf.set(setting, before)


def test_no_conversations_no_nodes(spark):
    assert found(spark, []) == []


def test_nodes_keep_all_children_while_they_grow():
    top = Node(b"")
    for n in range(256):
        top.children.put(n * 7 % 256, Node(bytes([n * 7 % 256])))
        assert len(list(top.children)) == n + 1
    assert all(top.children.get(n).path == bytes([n]) for n in range(256))
