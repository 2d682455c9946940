"""Prefix trees against every prefix of every conversation. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from markbook.llm import prefix_tree as operator
from markbook.llm.prefix_tree import _medians, describe_prefixes, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, n_convs string, node string"


def _described(conversations):
    """What the tree says, from plain sets of prefixes."""
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    rows = []
    for path, own in members.items():
        below = [other for other in members if other[: len(path)] == path]
        children = [other for other in below if len(other) == len(path) + 1]
        leaves = [other for other in below if not any(len(more) == len(other) + 1 and more[: len(other)] == other for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = sorted(name for name in own if len(conversations[name]) == len(path))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(own), len(path), parent, len(own), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [7, 60, 200_000])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(operator, "SHARD_TURNS", shard_turns)
    draw = random.Random(shard_turns)
    said = [("user", "é"), ("assistant", "é"), ("user", ""), ("", "user"), ("user", "a longer text")]
    conversations = {name * 3: [draw.choice(said[: 2 + name % 4]) for _ in range(draw.randint(0, 6))] for name in range(120)}
    conversations |= {1000 + name: said[:4] for name in range(50)}  # copies that fill several shards
    conversations[2000] = said * 30
    rows = [(name, turn, role or None, text or None, None, "x") for name, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    names = spark.createDataFrame([(name,) for name in conversations], "conv_id long")
    found = describe_prefixes(spark.createDataFrame(rows, TURNS).repartition(5), names).collect()
    assert sorted(map(tuple, found), key=str) == _described(conversations)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, 1, "user", "a"), (4, None, "user", "a"), (4, 1, "user", "b"), (4, 1, "user", "b")]
    tree = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    nodes = {row.depth: row for row in tree.nodes.collect()}
    assert [(nodes[depth].conv_id, nodes[depth].n_convs) for depth in range(4)] == [(4, 2), (4, 2), (4, 1), (4, 1)]
    assert [row.conv_id for row in tree.ends.collect()] == [4]
    nothing = spark.createDataFrame([], TURNS)
    assert describe_prefixes(nothing).count() == describe_prefixes(nothing, nothing).count() == 0


def test_medians_come_first():
    assert list(_medians(7))[0] == 3
    assert sorted(_medians(100)) == list(range(100))
