"""The tree of conversations against one built from dictionaries, on conversations that the test makes up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eduweave.llm import prefix_trie


def brute_force(conversations):
    """Rows for {conv_id: [(role, text), ...]}."""
    nodes = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = []
    for node, members in nodes.items():
        own = list(below(node))
        ends = sorted(i for i in members if len(conversations[i]) == len(node))
        rows.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children[node]),
                     sum(not children[x] for x in own),
                     sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in own if x),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shards", [1, 2, 9, 40])
def test_tree_equals_brute_force(spark, shards, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 7)
    rng = random.Random(shards)
    conversations = {}
    for i in range(0, 400, 2):
        # Many conversations are equal, or go on from where another one ends.
        old = list(rng.choice(list(conversations.values()))) if conversations and rng.random() < 0.8 else []
        old = old[:rng.randrange(len(old) + 1)] if rng.random() < 0.4 else old
        conversations[i] = old + [(rng.choice("ua"), rng.choice(["é", "b", "c"]) * 3) for _ in range(rng.randrange(3))]
    conversations[1000] = [("u", "deep")] * 300
    rows = [(i, at, *turn) for i, turns in conversations.items() for at, turn in enumerate(turns)]
    rng.shuffle(rows)
    paths = prefix_trie.turn_paths(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    empty = [(i, []) for i, turns in conversations.items() if not turns]
    paths = paths.unionByName(spark.createDataFrame(empty, paths.schema))
    found = [tuple(row) for row in prefix_trie.prefix_nodes(spark, paths, shards).collect()]
    assert sorted(found, key=str) == brute_force(conversations)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "x"), (1, 0, "u", "x"), (2, 5, "", ""), (None, 0, "u", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("node", F.lit("old"))
    found = [tuple(row) for row in prefix_trie.conversation_tree(spark, table).collect()]
    assert sorted(found, key=str) == brute_force({1: [("", ""), ("u", "x"), ("u", "x")], 2: [("", "")]})
    assert prefix_trie.conversation_tree(spark, table.limit(0)).count() == 0


def test_closing_parentheses():
    rng = np.random.default_rng(5)
    opens, depth = [], 0
    for _ in range(3000):
        up = depth == 0 or rng.random() < 0.5
        opens.append(bool(up))
        depth += 1 if up else -1
    opens += [False] * depth
    stack, wanted = [], {}
    for at, is_open in enumerate(opens):
        if is_open:
            stack.append(at)
        else:
            wanted[stack.pop()] = at
    places = np.array(sorted(wanted))
    assert prefix_trie.Parentheses(np.array(opens)).find_close(places).tolist() == [wanted[at] for at in places.tolist()]
