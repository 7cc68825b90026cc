"""The tree of conversations that begin alike, with what sharing each turn would save.

A turn is a fixed-width id and a conversation the bytes of its ids.  Conversations
are sorted by these bytes over all tasks, so neighbours share their first turns, and
every batch of them becomes one adaptive radix tree: its nodes grow with their number
of children, and stretches without a branch take one node.  Only depths at which a
whole turn ends are reported.

A batch knows all conversations below a turn unless the turn also leads to its first
or its last conversation.  These few turns on its two edges are merged with those of
the other batches afterwards, so neither a popular opening nor a conversation with
very many copies has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank import session
from linkrank.operators.joins import lookup_join

#: Bytes of a turn's id, a digest of its role and text.
TURN_BYTES = 16
TREE_ROWS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node binary, parent binary, edge long, chars long, ends string, first_end long"
)


class Children:
    """Child nodes by byte: up to 16 in a list that is searched, up to 48 behind an index, then a slot for each byte."""

    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def _place(self, byte: int) -> int:
        if self.keys is None:
            return byte
        return self.keys[byte] - 1 if len(self.keys) == 256 else self.keys.find(byte)

    def get(self, byte: int) -> Node | None:
        place = self._place(byte)
        return self.nodes[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        place = self._place(byte)
        if place < 0:
            self._grow()
            place = byte if self.keys is None else len(self.nodes)
            if self.keys is not None:
                self.nodes.append(node)
                if len(self.keys) == 256:
                    self.keys[byte] = place + 1
                else:
                    self.keys.append(byte)
        self.nodes[place] = node

    def _grow(self) -> None:
        if self.keys is not None and len(self.nodes) == 16 and len(self.keys) == 16:
            index = bytearray(256)
            for place, byte in enumerate(self.keys, 1):
                index[byte] = place
            self.keys = index
        elif self.keys is not None and len(self.nodes) == 48:
            self.nodes = [self.nodes[place - 1] if place else None for place in self.keys]
            self.keys = None

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node)


class Node:
    """``path`` holds the bytes from the node above; ``rows`` the conversations that end here.

    The other fields describe everything below: the range of rows, the smallest
    conversation, and of turns whose conversations all are in this tree the topmost
    ones, the number of leaves and the characters saved.
    """

    __slots__ = ("path", "children", "rows", "low", "high", "least", "tops", "leaves", "saved")

    def __init__(self, path: bytes):
        self.path, self.children, self.rows = path, Children(), []


def shared_length(a: bytes, b: bytes) -> int:
    if b.startswith(a):
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))


def radix_tree(keys: list[bytes]) -> Node:
    root = Node(b"")
    for row, key in enumerate(keys):
        node, rest = root, key
        while rest:
            child = node.children.get(rest[0])
            if child is None:
                child = Node(rest)
                node.children.put(rest[0], child)
            elif (shared := shared_length(child.path, rest)) < len(child.path):
                upper = Node(child.path[:shared])
                child.path = child.path[shared:]
                upper.children.put(child.path[0], child)
                node.children.put(rest[0], upper)
                child = upper
            node, rest = child, rest[len(child.path) :]
        node.rows.append(row)
    return root


def path_digests(key: bytes) -> list[bytes]:
    """A digest for each whole number of turns that ``key`` starts with, none included."""
    so_far, digests = hashlib.md5(), []
    for end in range(0, len(key) + 1, TURN_BYTES):
        so_far.update(key[max(0, end - TURN_BYTES) : end])
        digests.append(so_far.digest())
    return digests


def turns_of_tree(keys: list[bytes], chars: list[list[int]], ids: list[int], first_edge: int) -> list[dict]:
    """A row for every turn of the tree over sorted ``keys``.

    Turns on the two edges of the tree have an ``edge`` and only count what lies
    wholly inside; a turn on both edges has a second row that counts nothing.
    """
    last, rows = len(keys) - 1, []
    edges = path_digests(keys[0]), path_digests(keys[last])
    order, todo = [], [(radix_tree(keys), 0)]
    while todo:
        node, end = todo.pop()
        order.append((node, end))
        todo += [(child, end + len(child.path)) for child in node.children]
    for node, end in reversed(order):
        below, own = list(node.children), [ids[row] for row in node.rows]
        node.low = min([*node.rows[:1], *(n.low for n in below)])
        node.high = max([*node.rows[-1:], *(n.high for n in below)])
        node.least = min([*own[:1], *(n.least for n in below)])
        node.tops = [top for n in below for top in n.tops]
        node.leaves, node.saved = sum(n.leaves for n in below), sum(n.saved for n in below)
        above = end - len(node.path) if end else -1
        for depth in range(end // TURN_BYTES, above // TURN_BYTES, -1):
            size = chars[node.low][depth - 1] if depth else 0
            text = ",".join(map(str, own))
            row = {"conv_id": node.least, "depth": depth, "n_convs": node.high - node.low + 1, "n_children": len(node.tops)}
            on_edges = [side for side, at in enumerate((node.low == 0, node.high == last)) if at]
            if on_edges:
                digests = edges[on_edges[0]]
                for top in node.tops:
                    rows[top]["parent"] = digests[depth]
                row |= {"node": digests[depth], "parent": digests[depth - 1] if depth else None, "chars": size, "edge": first_edge + on_edges[0]}
                if on_edges[1:]:
                    rows.append(row | {"n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "edge": first_edge + 1})
                row |= {"n_leaves": node.leaves, "saved_tokens": node.saved, "ends": text or None, "first_end": own[0] if own else None}
                node.tops, node.leaves, node.saved = [], 0, 0
            else:
                for top in node.tops:
                    rows[top]["parent_conv_id"] = node.least
                node.leaves = node.leaves if node.tops else 1
                node.saved += (row["n_convs"] - 1) * size
                row |= {"n_leaves": node.leaves, "saved_tokens": node.saved, "ends_sha256": hashlib.sha256(text.encode()).hexdigest()}
                node.tops = [len(rows)]
            rows.append(row)
            own = []
    return rows


def _hashed_ends(edge_turns: DataFrame) -> DataFrame:
    """SHA-256 of the ids of conversations that end at a turn, from sorted pieces: node and ends_sha256."""

    def hashed(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if key != node:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = key, hashlib.sha256(text.encode())
                else:
                    digest.update(f",{text}".encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    pieces = edge_turns.where("ends is not null").select("node", "first_end", "ends")
    return pieces.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends").mapInArrow(hashed, "node binary, ends_sha256 string")


def _merged_edges(edge_turns: DataFrame) -> DataFrame:
    """One row for each turn on the edges of trees, with what all trees know of it.

    Each turn is counted on the first edge that holds it.  What an edge counts from
    a turn downwards, summed over the edges through that turn, is its whole subtree.
    """
    nodes = edge_turns.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("chars").alias("chars"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inside"), F.min("edge").alias("counted_on"),
    )
    on_edges = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("on_edges"))
    nodes = nodes.join(on_edges, "node", "left").withColumn("n_children", F.col("inside") + F.coalesce("on_edges", F.lit(0))).drop("inside", "on_edges")
    own = F.col("edge") == F.col("counted_on")
    counts = edge_turns.select("node", "edge", "n_leaves", "saved_tokens").join(nodes, "node").select(
        "node", "edge", "depth",
        (F.col("n_leaves") + F.when(own & (F.col("n_children") == 0), 1).otherwise(0)).alias("n_leaves"),
        (F.col("saved_tokens") + F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)).alias("saved_tokens"),
    )
    down = Window.partitionBy("edge").orderBy(F.desc("depth"))
    below = counts.select("node", *[F.sum(c).over(down).alias(c) for c in ("n_leaves", "saved_tokens")])
    totals = below.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return nodes.join(totals, "node").join(_hashed_ends(edge_turns), "node", "left").fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct start of a conversation, from rows of conv_id and turns (an array of role and text).

    A node stands for the conversations whose first ``depth`` turns are equal in role
    and text: conv_id (the smallest of them), depth, parent_conv_id (null for the
    root, at depth 0), n_convs, n_children, n_leaves (nodes below it, itself included,
    that have no children), saved_tokens (characters saved below it, itself included,
    if each node's last text were kept once) and ends_sha256 (digest of the sorted,
    comma-joined ids of conversations without further turns).

    Null roles and texts count as empty, null turns as no turns.  Conversation ids are
    numbers; rows that repeat one count as further conversations, rows without one are
    left out.  No conversations give no nodes.
    """
    session.checkpoint_dir(conversations.sparkSession)
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    turn_id = lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))
    keyed = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"),
        F.transform(turns, lambda t: F.length(text(t))).alias("chars"),
    )
    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, TREE_ROWS.split(", "))])

    def trees(batches):
        edge = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(b for b in batches if len(b)):
            rows = turns_of_tree(*(batch[c].to_pylist() for c in ("key", "chars", "conv_id")), edge + 2 * number)
            yield pa.RecordBatch.from_pylist(rows, schema)

    found = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(trees, TREE_ROWS).checkpoint()
    edges = _merged_edges(found.where("edge is not null"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = found.where("edge is null").select(*columns, "parent").unionByName(edges.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent"))
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    return lookup_join(nodes, parents, ["parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(columns)
