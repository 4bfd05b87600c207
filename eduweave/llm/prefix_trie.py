"""The tree of beginnings that conversations share, and what sharing them saves.

Conversations that begin with the same turns pass through the same nodes of a
tree. Sorted by their turns, those under one node stand side by side. The
sorted conversations are cut into shards, and each shard encodes its part of
the tree as balanced parentheses: a node opens before its descendants and
closes after them. Everything about a subtree is then a difference between two
places: the close that belongs to an open is found by way of the least excess
in blocks of parentheses, leaves are pairs "()", and running sums give
members and savings.

Nodes on the edge of a shard, its spines, may continue in the next one. A
shard counts there only what the shards before it haven't, so that adding up
the parts of a spine node makes it whole.

Turns travel as digests of 16 bytes. Texts are read once, where they lie in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eduweave.session import stored

DIGEST = 16
#: Parentheses whose least excess is kept together.
BLOCK = 64
#: Ids of conversations that are joined to one piece of text before they are hashed.
ID_BLOCK = 10_000
NODES = ("node string, parent string, depth int, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, spine boolean")


class Parentheses:
    """Balanced parentheses with the least excess of their blocks, and of blocks of those."""

    def __init__(self, opens: np.ndarray) -> None:
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.levels = [self.excess]
        width = BLOCK
        while len(self.levels[-1]) > 1:
            last = self.levels[-1]
            self.levels.append(np.minimum.reduceat(last, np.arange(0, len(last), width)))
            width = 2

    def find_close(self, places: np.ndarray) -> np.ndarray:
        """For each open parenthesis, the place of the one that closes it."""
        wanted = self.excess[places] - 1
        at, level = places + 1, np.zeros(len(places), np.int64)
        found = np.zeros(len(places), bool)
        widths = [1, BLOCK] + [2] * len(self.levels)
        while not found.all():
            for i in range(len(self.levels)):
                here = np.flatnonzero(~found & (level == i))
                if not len(here):
                    continue
                low = self.levels[i][at[here]] <= wanted[here]
                # Down into a block that gets low enough, else on to the next one, or up where a larger one begins.
                down, on = here[low], here[~low]
                if i == 0:
                    found[down] = True
                else:
                    at[down] *= widths[i]
                    level[down] -= 1
                at[on] += 1
                up = on[(at[on] % widths[i + 1] == 0) & (i + 1 < len(self.levels))]
                at[up] //= widths[i + 1]
                level[up] += 1
        return at


def turn_paths(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text") -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as ``struct<digest: string, size: long>``.

    Null turn numbers come first, and equal ones are ordered by role and text. A null role or text is empty.
    Repeated rows are turns of their own, and rows with a null key are left out. ``size`` is the text's UTF-8 bytes.
    """
    rows = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to) for name, to in ((role, "role"), (text, "text"))))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    size = F.octet_length("text").cast("long")
    digest = F.md5(F.concat_ws(":", F.octet_length("role").cast("string"), "role", "text").cast("binary"))
    rows = rows.select("conv_id", F.struct(place.alias("place"), digest.alias("digest"), size.alias("size")).alias("turn"))
    turns = F.transform(F.sort_array(F.collect_list("turn")), lambda x: F.struct(x["digest"], x["size"]))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def prefix_nodes(spark: SparkSession, paths: DataFrame, shards: int | None = None) -> DataFrame:
    """The nodes of the tree of ``paths``, which are those of :func:`turn_paths`, or others like them.

    A node stands for the conversations that begin with the same ``depth`` turns;
    the root, at depth 0, for all. ``conv_id`` is their smallest, ``n_convs``
    their number, and ``parent_conv_id`` is the parent's ``conv_id``.
    ``n_children`` and ``n_leaves`` count the nodes below it, and the childless ones in its
    subtree, itself included. ``saved_tokens`` is what its subtree saves if each turn is
    kept once: bytes of the turn for every conversation but one. ``ends_sha256`` is
    the hash of the ids of the conversations that end there, in ascending order
    with commas between them. ``shards`` is the number of parts to build the tree in.
    No conversations make no node.
    """
    end = F.aggregate("turns.digest", F.lit(""), lambda node, turn: F.md5(F.concat(node, turn).cast("binary")))
    flat = paths.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), "turns.size", end.alias("end"))
    flat = stored(spark, flat, "paths")
    # Equal conversations are one path, however many there are.
    path = flat.groupBy("path").agg(F.first("size").alias("size"), F.count("*").alias("n"), F.min("conv_id").alias("least"))
    path = path.repartitionByRange(*[shards] * bool(shards), "path").withColumn("shard", F.spark_partition_id())
    path = stored(spark, path, "distinct-paths")
    nodes = path.join(_edges(path), "shard").repartition(*[shards] * bool(shards), "shard").sortWithinPartitions(
        "shard", "path").mapInPandas(_shard_nodes, NODES)
    nodes = stored(spark, nodes, "nodes")
    spine = nodes.where("spine").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in (
            "n_convs", "n_children", "n_leaves", "saved_tokens")))
    nodes = nodes.where("NOT spine").drop("spine").unionByName(spine)

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, "parent", "left").join(_ends(flat), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def _ends(flat: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the nodes at which conversations end."""
    # The ids of many equal conversations are joined in parts; only the hash takes the parts one after the other.
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    parts = flat.groupBy("end", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            found = []
            for end, ids in zip(batch["end"], batch["ids"], strict=True):
                if end == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    found.append((last, state.hexdigest()))
                last, state = end, hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=["node", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["node", "ends_sha256"])

    return parts.repartition("end").sortWithinPartitions("end", "block").select("end", "ids").mapInPandas(
        hashed, "node string, ends_sha256 string")


def _edges(path: DataFrame) -> DataFrame:
    """(shard, before, after): turns that a shard's first path shares with the path before it, and its last with the next.

    Without such a path, -1: not even the root is shared.
    """
    ends = path.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")  # a row for each shard

    def shared(a: str, b: str) -> F.Column:
        turns = (F.least(F.octet_length(a), F.octet_length(b)) / DIGEST).cast("int")
        other = F.filter(F.sequence(F.lit(1), turns), lambda i: F.substring(
            F.col(a), (i - 1) * DIGEST + 1, F.lit(DIGEST)) != F.substring(F.col(b), (i - 1) * DIGEST + 1, F.lit(DIGEST)))
        found = F.when(turns == 0, 0).otherwise(F.coalesce(F.get(other, F.lit(0)) - 1, turns))
        return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).otherwise(found)

    ends = ends.withColumns({"previous": F.lag("last").over(order), "next": F.lead("first").over(order)})
    return ends.select("shard", shared("previous", "first").alias("before"), shared("last", "next").alias("after"))


def _shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of each shard; what other shards count too is marked ``spine``."""
    rows = None
    for batch in batches:
        rows = batch if rows is None else pd.concat([rows, batch], ignore_index=True)
        cut = int((rows["shard"].to_numpy() != rows["shard"].iloc[-1]).sum()) if len(rows) else 0
        for _, shard in rows.iloc[:cut].groupby("shard"):
            yield _tree(shard)
        rows = rows.iloc[cut:]
    if rows is not None and len(rows):
        yield _tree(rows)


def _tree(shard: pd.DataFrame) -> pd.DataFrame:
    """One shard's part of the tree. Its rows are different paths in order."""
    paths = shard["path"].tolist()
    before, after = int(shard["before"].iloc[0]), int(shard["after"].iloc[0])
    depth = np.array([len(path) // DIGEST for path in paths])
    shared = np.array([-1, *map(shared_turns, paths, paths[1:])])
    # From one path to the next, the nodes that they don't share close and open. The root is at depth 0.
    n_open, n_close = depth - shared, np.append(depth[:-1] - shared[1:], depth[-1] + 1)
    tree = Parentheses(np.repeat(np.tile([True, False], len(paths)), np.ravel([n_open, n_close], order="F")))
    opens = np.flatnonzero(tree.opens)
    closes = tree.find_close(opens)

    owner = np.repeat(np.arange(len(paths)), n_open)
    level = np.arange(len(opens)) - np.repeat(np.cumsum(n_open) - n_open, n_open) + shared[owner] + 1
    # The paths under a node are neighbours: from the one that opened it to the last before its close.
    ranks = np.cumsum(tree.opens)
    past_node = ranks[closes]
    past_path = owner[past_node - 1] + 1
    members = np.append(0, np.cumsum(shard["n"].to_numpy()))
    n_convs = members[past_path] - members[owner]

    sizes = [np.append(0, size) for size in shard["size"]]
    size = np.concatenate([own[lost + 1:] for own, lost in zip(sizes, shared, strict=True)]).astype(np.int64)
    # Nodes that an earlier shard has counted open with the first path.
    new = (owner > 0) | (level > before)
    saved = np.append(0, np.cumsum(size * (n_convs - new)))
    pairs = np.append(0, np.cumsum(tree.opens[:-1] & ~tree.opens[1:]))
    n_leaves = pairs[closes] - pairs[opens]
    # The last path is no leaf if the next shard goes on from its end.
    n_leaves = n_leaves - ((after == depth[-1]) & (past_path == len(paths)))

    # A node's name is the hash of its parent's name and its own turn.
    names, parent, chain = [], [], []
    for at, path in zip(level.tolist(), (paths[i] for i in owner), strict=True):
        above = names[chain[at - 1]] if at else ""
        parent.append(chain[at - 1] if at else -1)
        chain[at:] = [len(names)]
        names.append(hashlib.md5((above + path[DIGEST * (at - 1):DIGEST * at].hex()).encode()).hexdigest() if at else "")
    parent = np.array(parent)
    n_children = np.bincount(parent[new & (parent >= 0)], minlength=len(opens))
    spine = (level <= before) & (owner == 0) | (level <= after) & (past_path == len(paths))
    return pd.DataFrame({
        "node": names, "parent": [names[i] if i >= 0 else None for i in parent], "depth": level,
        "conv_id": least_between(shard["least"].to_numpy(), owner, past_path), "n_convs": n_convs,
        "n_children": n_children, "n_leaves": n_leaves,
        "saved_tokens": saved[past_node] - saved[np.arange(len(opens))], "spine": spine})


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two different paths have in common at their beginning."""
    size = min(len(a), len(b)) // DIGEST
    x, y = (np.frombuffer(path, "V16", size) for path in (a, b))
    other = np.flatnonzero(x != y)
    return int(other[0]) if len(other) else size


def least_between(values: np.ndarray, first: np.ndarray, past: np.ndarray) -> np.ndarray:
    """The least value of each stretch from ``first`` to before ``past``, from those of runs of 1, 2, 4, ... values."""
    found, width = np.empty(len(first), values.dtype), 1
    while True:
        here = (past - first >= width) & (past - first < 2 * width)
        found[here] = np.minimum(values[first[here]], values[past[here] - width])
        if len(values) <= width:
            return found
        values, width = np.minimum(values[:-width], values[width:]), 2 * width


def conversation_tree(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The nodes of the tree of ``conversations`` (conv_id, turn, role, text); see :func:`prefix_nodes`."""
    return prefix_nodes(spark, turn_paths(conversations))
