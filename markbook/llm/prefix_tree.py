"""The tree of turns that conversations begin with in common, and what training could save by reading each of them once.

Conversations are sorted into shards by the sequence of their turns, so only the nodes on the first and the last path of a
shard can also lie in another one. Each shard builds its own tree; these border nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.sources.store import stage

#: Turns, and conversations, that one shard holds on average. A conversation is never split.
SHARD_TURNS = 200_000

_ROOT = b""


@dataclass(frozen=True)
class PrefixTree:
    """``nodes`` has one row for each node, ``ends`` one for each conversation with the node (``node``) that it ends at."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all sequences of first turns in ``turns`` (``conv_id, turn, role, text``).

    Two turns are the same if role and text are; null counts as empty. ``conversations`` (``conv_id``) adds conversations that may have
    no turns. Rows of a conversation are in the order of ``turn``, null first; rows with the same turn are in an order
    that depends on their content alone, and repeated rows are repeated turns. Rows without ``conv_id`` are one conversation, which
    counts but is not named. Other columns are not read.

    Columns of ``nodes``: ``node`` (a digest of its turns), ``conv_id`` (the smallest of its members, the conversations that begin
    so), ``depth`` (turns; the root has none and always exists unless there are no conversations), ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included) and ``saved`` (bytes of the last text of each node in
    its subtree for every member but one).

    Texts are hashed where they lie. Shards and shuffles hold 20 bytes for each turn, and the turns of one
    conversation are one row. The border nodes pass through one task in a stream: at most two paths for each shard.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    coded = turns.select("conv_id", F.struct("turn", content.alias("content"), F.octet_length(text).alias("size")).alias("own"))
    paths = coded.groupBy("conv_id").agg(F.array_sort(F.collect_list("own")).alias("own")).select("conv_id", "own.content", "own.size")
    if conversations is not None:
        names = conversations.select("conv_id").where("conv_id is not null").distinct()
        none = (F.coalesce(name, F.expr(f"cast(array() as {kind})")).alias(name) for name, kind in paths.dtypes[1:])
        paths = names.join(paths, "conv_id", "full").select("conv_id", *none)
    paths = stage(paths, "turn-paths")
    turns_in_all = paths.agg(F.sum(F.size("content") + 1)).first()[0] or 0
    # Copies of one conversation are told apart by their ids, so that they can fill several shards.
    shards = paths.repartitionByRange(1 + turns_in_all // SHARD_TURNS, "content", "conv_id")
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = (
        f"node binary, parent binary, depth long, border boolean, below_border boolean, conv_id {kind}, parent_conv_id {kind}, "
        f"n_convs long, size long, n_children long, n_leaves long, saved long, ends array<{kind}>"
    )
    found = stage(shards.mapInArrow(_shard_nodes, schema), "shard-nodes")

    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    border = _merged(found.where("border"), kind)
    parents = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = found.where("not border")
    nodes = whole.where("not below_border").select(*columns)
    for part in (whole.where("below_border"), border):
        nodes = nodes.unionByName(part.drop("parent_conv_id").join(parents, "parent", "left").select(*columns))
    return PrefixTree(nodes, found.select("node", F.explode("ends").alias("conv_id")))


class _TernaryTree:
    """A search tree over sequences of numbers: each node has the lower, the higher and the next numbers below it.

    Nodes are numbered in the order they are made, so a sequence's earlier parts come first. Node 0 is the empty sequence.
    """

    def __init__(self) -> None:
        self.number, self.lower, self.higher, self.next, self.parent, self.size = ([0] for _ in range(6))

    def insert(self, numbers: tuple[int, ...], sizes: list[int]) -> int:
        """The node of a sequence, made if need be."""
        node = 0
        for number, size in zip(numbers, sizes, strict=True):
            links, above, at = self.next, node, self.next[node]
            while at and self.number[at] != number:
                links = self.lower if number < self.number[at] else self.higher
                above, at = at, links[at]
            if not at:
                at = links[above] = len(self.number)
                for column, value in ((self.number, number), (self.lower, 0), (self.higher, 0), (self.next, 0), (self.parent, node), (self.size, size)):
                    column.append(value)
            node = at
        return node


def _medians(count: int) -> Iterator[int]:
    """``0 .. count - 1``, the middle one first, then the middle of each half and so on."""
    ranges = [(0, count)]
    while ranges:
        begin, end = ranges.pop()
        if begin < end:
            middle = (begin + end) // 2
            yield middle
            ranges += [(begin, middle), (middle + 1, end)]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard. Those on its border have numbers that leave out what other border nodes add."""
    members: dict[tuple[bytes, ...], tuple[list[int], list]] = {}
    kind = None
    for batch in batches:
        kind = batch.column("conv_id").type
        for conversation, content, size in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "content", "size")), strict=True):
            members.setdefault(tuple(content), (size, []))[1].append(conversation)
    if kind is None:
        return
    codes = {content: code for code, content in enumerate(sorted({content for path in members for content in path}))}
    contents = list(codes)
    paths = sorted(members)  # in the order of the shards
    tree, ends = _TernaryTree(), {}
    for at in _medians(len(paths)):
        size, conversations = members[paths[at]]
        ends[tree.insert(tuple(map(codes.__getitem__, paths[at])), size)] = conversations

    count = len(tree.number)
    border = {0}
    for path in (paths[0], paths[-1]):
        node = tree.insert(tuple(map(codes.__getitem__, path)), members[path][0])
        while node not in border:
            border.add(node)
            node = tree.parent[node]
    n_convs, children, leaves, saved = ([0] * count for _ in range(4))
    least: list = [None] * count
    for node in range(count - 1, -1, -1):
        own = ends.get(node, [])
        n_convs[node] += len(own)
        named = [name for name in (least[node], *own) if name is not None]
        least[node] = min(named, default=None)
        above = tree.parent[node]
        if node:
            n_convs[above] += n_convs[node]
            least[above] = min((name for name in (least[above], least[node]) if name is not None), default=None)
        if node not in border:
            leaves[node] = leaves[node] or 1
            saved[node] += (n_convs[node] - 1) * tree.size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    names, depth = [_ROOT] * count, [0] * count
    rows = []
    for node in range(count):
        above = tree.parent[node]
        if node:
            names[node] = hashlib.md5(names[above] + contents[tree.number[node]], usedforsecurity=False).digest()
            depth[node] = depth[above] + 1
        own = sorted(name for name in ends.get(node, ()) if name is not None)
        numbers = (n_convs[node], tree.size[node], children[node], leaves[node], saved[node])
        parent = names[above] if node else None
        rows.append((names[node], parent, depth[node], node in border, above in border, least[node], least[above], *numbers, own))
        if len(rows) == 10_000 or node == count - 1:
            yield _batch(rows, kind)
            rows = []


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    number, name = pa.int64(), pa.binary()
    kinds = {
        "node": name, "parent": name, "depth": number, "border": pa.bool_(), "below_border": pa.bool_(), "conv_id": kind, "parent_conv_id": kind,
        "n_convs": number, "size": number, "n_children": number, "n_leaves": number, "saved": number, "ends": pa.list_(kind),
    }
    return pa.RecordBatch.from_arrays([pa.array(column, own) for column, own in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))


def _merged(border: DataFrame, kind: str) -> DataFrame:
    """The border nodes of all shards, each once, with what lies below them on the border added from the deepest up."""
    sums = (F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved"))
    firsts = (F.first(name).alias(name) for name in ("parent", "depth", "size"))
    once = border.groupBy("node").agg(*firsts, F.min("conv_id").alias("conv_id"), *sums)
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "size", "n_children", "n_leaves", "saved"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below: dict[bytes, list[int]] = {}  # children, leaves and savings that wait for their parent
        for batch in batches:
            made = []
            names = ("node", "parent", "n_convs", "size", "n_children", "n_leaves", "saved")
            for node, parent, n_convs, size, *own in zip(*(batch.column(name).to_pylist() for name in names), strict=True):
                children, leaves, saved = (a + b for a, b in zip(own, below.pop(node, (0, 0, 0)), strict=True))
                leaves, saved = leaves or 1, saved + (n_convs - 1) * size
                made.append((children, leaves, saved))
                if parent is not None:
                    waiting = below.setdefault(parent, [0, 0, 0])
                    for at, more in enumerate((1, leaves, saved)):
                        waiting[at] += more
            new = [pa.array(column, pa.int64()) for column in zip(*made, strict=True)] if made else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in columns[:6]), *new], names=columns)

    ordered = once.select(*columns).repartition(1).sortWithinPartitions(F.desc("depth"))
    schema = f"node binary, parent binary, depth long, conv_id {kind}, n_convs long, size long, n_children long, n_leaves long, saved long"
    return stage(ordered.mapInArrow(add_up, schema), "border-nodes")


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, of the ids of the conversations that end there, ascending, with commas between them.

    The ids of a node pass through one task in a stream, as the digest depends on their order; they are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for node, conversation in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if node != last:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = node, hashlib.sha256(str(conversation).encode())
                else:
                    state.update(f",{conversation}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)], names=["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


def describe_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of :func:`prefix_tree`, named by its smallest member and depth, with the digest of the conversations that end there."""
    tree = prefix_tree(turns, conversations)
    return tree.nodes.join(ends_digests(tree.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
