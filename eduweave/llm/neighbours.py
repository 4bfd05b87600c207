"""Approximate nearest neighbours by NN-descent and greedy graph search.

NN-descent starts from rough neighbours, found among groups of vectors on the
same sides of some planes, and improves them by joins: neighbours of one node
are likely neighbours of each other, so each node compares all its neighbours
and tells them of closer ones, until the lists settle. Queries then walk the graph greedily: from the best nodes seen so far to
their neighbours, until nothing closer turns up.

Equal vectors are one node, so that many copies of a vector can't fill each
other's neighbour lists. They return as separate results in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eduweave.session import stored

NEIGHBOURS = 32
GROUP_NODES = 4096
GROUPINGS = 4
PLANES = 32
SETTLED = 0.001
BLOCK = 512
BEAM = 128
ENTRIES = 512


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector as doubles) without null, zero and non-finite vectors."""
    df = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(fine & F.exists("vector", lambda x: x != 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and of ``b``, fast and nearly exact."""
    squares = np.einsum("...ij,...ij->...i", a, a)[..., :, None] + np.einsum("...ij,...ij->...i", b, b)[..., None, :]
    return np.sqrt(np.maximum(squares - 2 * a @ np.swapaxes(b, -1, -2), 0))


def _nearest(links: DataFrame, count: int, by: str = "a") -> DataFrame:
    """The ``count`` nearest links of each node; Spark cuts the lists before it shuffles them."""
    order = Window.partitionBy(by).orderBy("distance", "b")
    return links.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank")


def neighbour_graph(spark: SparkSession, nodes: DataFrame, neighbours: int = NEIGHBOURS, settled: float = SETTLED,
                    group_nodes: int = GROUP_NODES) -> DataFrame:
    """Links (a, b, distance) from each node (id, vector) to about its nearest others.

    The first links come from groups of about ``group_nodes`` nodes, however the rows are
    partitioned. Joins go on until one changes no more than the share ``settled`` of the links.
    """
    count = nodes.count()
    if not count:
        return spark.createDataFrame([], "a long, b long, distance double")
    ends = nodes.orderBy(F.xxhash64(F.lit(1), "id"), "id").limit(16 * PLANES).toPandas()
    places, parts = _places(_matrix(ends["vector"])), -(-count // group_nodes)
    columns = [f"place{i}" for i in range(GROUPINGS)]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(places(batch), columns=columns)

    found = nodes.mapInPandas(placed, ", ".join(f"{name} double" for name in columns))
    edges = found.approxQuantile(columns, [i / parts for i in range(1, parts)], 0.05 / parts) if parts > 1 else None

    def grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, place in enumerate(places(batch).T):
                yield batch.assign(grouping=i, part=np.searchsorted(edges[i], place) if edges else 0)

    groups = nodes.mapInPandas(grouped, "id long, vector array<double>, grouping int, part int")
    links = groups.groupBy("grouping", "part").applyInPandas(_within(neighbours), "a long, b long, distance double")
    links = links.groupBy("a", "b").agg(F.min("distance").alias("distance"))
    links = stored(spark, _nearest(links, neighbours), "graph")
    met = links.select("a", "b", F.lit(False).alias("now")).limit(0)
    changed = total = 1
    while changed > settled * total:
        # Each node's own neighbours and the nearest of those that chose it. Only pairs with
        # one that wasn't there in the last round are still to be compared.
        back = _nearest(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"), neighbours)
        around = links.select("a", "b").unionByName(back.select("a", "b")).withColumn("now", F.lit(True))
        around = around.unionByName(met).groupBy("a", "b").agg(F.max("now").alias("now"), F.min("now").alias("fresh"))
        around = stored(spark, around.where("now").drop("now"), "around")
        met = around.select("a", "b", F.lit(False).alias("now"))
        around = around.withColumn("any", F.max("fresh").over(Window.partitionBy("a"))).where("any").drop("any")
        # With their vectors, the neighbours that they have, and the last of these, which a new one has to beat.
        lists = links.groupBy("a").agg(F.max(F.struct("distance", "b")).alias("last"), F.collect_list("b").alias("known"))
        full = F.size("known") >= neighbours
        lists = lists.select(F.col("a").alias("id"), "known", F.when(full, F.col("last.distance")).alias("worst"),
                             F.when(full, F.col("last.b")).alias("edge"))
        told = nodes.join(lists, "id", "left").withColumnRenamed("id", "b").withColumns({
            "known": F.coalesce("known", F.array().cast("array<long>")), "worst": F.coalesce("worst", F.lit(float("inf"))),
            "edge": F.coalesce("edge", F.lit(-1))})
        around = around.join(told, "b").repartition("a").sortWithinPartitions("a")
        found = around.mapInPandas(_introduced(neighbours), "a long, b long, distance double")
        links = links.withColumn("new", F.lit(False)).unionByName(found.withColumn("new", F.lit(True)))
        links = links.groupBy("a", "b").agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
        links = stored(spark, _nearest(links, neighbours), "graph")
        changed, total = links.agg(F.count_if("new"), F.count("*")).first()
        links = links.drop("new")
    return links


def _places(ends: np.ndarray) -> Callable[[pd.DataFrame], np.ndarray]:
    """Places nodes on a line for each grouping, so that near ones are often near there.

    The whole part of a place tells on which sides of some planes a node lies, each midway between
    two of ``ends``. The fraction spreads nodes that lie on the same sides.
    """
    one, other = ends[np.random.default_rng(0).integers(0, len(ends), (2, GROUPINGS * PLANES))]
    normals = one - other
    offsets = (normals * (one + other) / 2).sum(1)

    def places(nodes: pd.DataFrame) -> np.ndarray:
        if not len(nodes):
            return np.zeros((0, GROUPINGS))
        sides = (_matrix(nodes["vector"]) @ normals.T > offsets).reshape(len(nodes), GROUPINGS, PLANES)
        spread = nodes["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
        return sides @ (1 << np.arange(PLANES)[::-1]) + spread[:, None] / (1 << 20)

    return places


def _within(neighbours: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The nearest others of each node of a group."""
    def within(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, vectors = group["id"].to_numpy(), _matrix(group["vector"])
        count, found = min(neighbours, len(ids) - 1), [pd.DataFrame({"a": ids[:0], "b": ids[:0], "distance": 0.0})]
        for at in range(0, len(ids) if count > 0 else 0, BLOCK):
            near = _distances(vectors[at:at + BLOCK], vectors)
            near[np.arange(len(near)), at + np.arange(len(near))] = np.inf
            edge = np.partition(near, count - 1, axis=1)[:, count - 1:count]
            below, tied = near < edge, near == edge
            x, y = np.nonzero(below | tied & (tied.cumsum(1) <= count - below.sum(1, keepdims=True)))
            found.append(pd.DataFrame({"a": ids[at + x], "b": ids[y], "distance": near[x, y]}))
        return pd.concat(found)

    return within


def _introduced(neighbours: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Tells the neighbours of each node of each other, where that improves their lists."""
    def introduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            cut = int((batch["a"].to_numpy() != batch["a"].iloc[-1]).sum())
            rest = batch.iloc[cut:]
            if cut:
                yield compared(batch.iloc[:cut])
        if rest is not None:
            yield compared(rest)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors, known = rows["b"].to_numpy(), _matrix(rows["vector"]), rows["known"].to_numpy()
        fresh, worst, edge = (rows[name].to_numpy()[:, None] for name in ("fresh", "worst", "edge"))
        starts = np.flatnonzero(np.concatenate([[True], np.diff(rows["a"].to_numpy()) != 0]))
        found = []
        for i, j in zip(starts, [*starts[1:], len(ids)], strict=True):
            near = _distances(vectors[i:j], vectors[i:j])
            np.fill_diagonal(near, np.inf)
            better = (near < worst[i:j]) | (near == worst[i:j]) & (ids[i:j] < edge[i:j])
            x, y = np.nonzero(better & (fresh[i:j] | fresh[i:j].T) & ~_listed(ids[i:j], known[i:j]))
            found.append((ids[i + x], ids[i + y], near[x, y]))
        a, b, distance = (np.concatenate(column) for column in zip(*found, strict=True))
        new = pd.DataFrame({"a": a, "b": b, "distance": distance}).drop_duplicates(["a", "b"])
        return new.sort_values(["distance", "b"]).groupby("a").head(neighbours)

    return introduced


def _listed(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """For each of some nodes, which of them its list of neighbours already holds."""
    order = np.argsort(ids)
    held, owner = np.concatenate(known), np.repeat(np.arange(len(ids)), [len(own) for own in known])
    place = order[np.minimum(np.searchsorted(ids, held, sorter=order), len(ids) - 1)]
    same = ids[place] == held
    found = np.zeros((len(ids), len(ids)), bool)
    found[owner[same], place[same]] = True
    return found


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact distances between the two vectors of each row."""
    for batch in batches:
        a, b = _matrix(batch["target"]), _matrix(batch["vector"])
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "distance": np.sqrt(((a - b) ** 2).sum(1))})


def graph_search(spark: SparkSession, queries: DataFrame, nodes: DataFrame, graph: DataFrame,
                 beam: int = BEAM, entries: int = ENTRIES) -> DataFrame:
    """(a, b, distance): the ``beam`` nearest nodes b found for each query (a, target).

    The queries are nodes of the graph. Each starts at its own node, which lies among
    its neighbours however many clusters there are, and at the nearest few of
    ``entries`` nodes, chosen by hash. It follows links both ways.
    """
    start = nodes.orderBy(F.xxhash64("id"), "id").limit(entries).toPandas()
    ids, vectors = start["id"].to_numpy(), _matrix(start["vector"])

    def entered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            targets = _matrix(batch["target"])
            near = _distances(targets, vectors)
            count = min(8, len(ids))
            best = np.argpartition(near, count - 1, axis=1)[:, :count]
            exact = np.sqrt(((np.repeat(targets, count, axis=0) - vectors[best.ravel()]) ** 2).sum(1))
            yield pd.DataFrame({"a": np.repeat(batch["a"].to_numpy(), count), "b": ids[best].ravel(), "distance": exact})

    back = _nearest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"), NEIGHBOURS)
    both = graph.select("a", "b").unionByName(back.select("a", "b")).distinct()
    lists = both.groupBy("a").agg(F.collect_list("b").alias("next")).withColumnRenamed("a", "b")
    lists = stored(spark, nodes.withColumnRenamed("id", "b").join(lists, "b", "left"), "adjacency")
    if not len(ids):
        return lists.select(F.col("b").alias("a"), "b", F.lit(0.0).alias("distance")).limit(0)
    seen = queries.mapInPandas(entered, "a long, b long, distance double")
    seen = seen.unionByName(queries.select("a", F.col("a").alias("b"), F.lit(0.0).alias("distance")))
    seen = seen.groupBy("a", "b").agg(F.min("distance").alias("distance")).withColumn("open", F.lit(True))
    seen = stored(spark, seen, "beam")
    while not seen.where("open").isEmpty():
        new = seen.where("open").select("a", "b").join(lists.select("b", "next"), "b")
        new = new.select("a", F.explode("next").alias("b")).distinct().join(seen, ["a", "b"], "left_anti")
        new = new.join(lists.select("b", "vector"), "b").join(queries, "a")
        new = new.mapInPandas(_measured, "a long, b long, distance double").withColumn("open", F.lit(True))
        seen = seen.withColumn("open", F.lit(False)).unionByName(new)
        seen = stored(spark, _nearest(seen, beam), "beam")
    return seen.drop("open")


def nearest(spark: SparkSession, rows: DataFrame, chosen: str, count: int = 10, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """For each row that the condition ``chosen`` names, its ``count`` nearest other rows.

    Returns ``query_id``, ``rank`` from 1, the other row's key and ``score``,
    the Euclidean distance in double precision; ties go to the smaller key.
    Vectors that are null, zero or hold a null or non-finite component, and rows
    with a null key, take no part. Rows that repeat key and vector count once.
    """
    points = usable(rows.where(F.col(key).isNotNull()), key, vector).distinct()
    # + 0.0 makes negative zeros equal to others.
    points = points.withColumn("hash", F.xxhash64(F.transform("vector", lambda x: x + F.lit(0.0))))
    points = stored(spark, points, "points")
    # Nodes are numbered by their smallest keys, so that ties go to those wherever a list is cut.
    nodes = points.groupBy("hash").agg(F.min("id").alias("least"), F.first("vector").alias("vector"))
    nodes = nodes.orderBy("least", "hash").select(F.monotonically_increasing_id().alias("id"), "hash", "vector")
    nodes = stored(spark, nodes, "nodes")
    points = stored(spark, points.join(nodes.select("hash", F.col("id").alias("node")), "hash").drop("hash"), "points")
    nodes = nodes.drop("hash")
    graph = neighbour_graph(spark, nodes)
    queries = points.where(F.expr(chosen.replace(key, "id")))
    targets = queries.groupBy(F.col("node").alias("a")).agg(F.first("vector").alias("target"))
    found = graph_search(spark, stored(spark, targets, "targets"), nodes, graph)

    # Of equal vectors, no more can be among the results than the smallest keys.
    first = Window.partitionBy("node").orderBy("id")
    members = points.select("id", "node").withColumn("n", F.row_number().over(first)).where(F.col("n") <= count + 1)
    members = members.select(F.col("node").alias("b"), F.col("id").alias(key))
    found = _nearest(found, count + 1).join(members, "b").select("a", F.col(key).alias("b"), "distance")
    found = _nearest(found, count + 1).withColumnRenamed("a", "node")
    found = queries.select(F.col("id").alias("query_id"), "node").join(found, "node").where("query_id != b")
    order = Window.partitionBy("query_id").orderBy("distance", "b")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return found.select("query_id", "rank", F.col("b").alias(key), F.col("distance").alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return nearest(spark, spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 100 = 0")
