"""Nearest neighbours on tables with more vectors than one group compares."""

from __future__ import annotations

import numpy as np

from eduweave.llm import neighbours


def table(spark, vectors):
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, "id long, vector array<double>")


def test_joins_go_on_until_the_lists_settle(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 6))
    graph = neighbours.neighbour_graph(spark, table(spark, vectors), neighbours=10, group_nodes=20)
    near = ((vectors[:, None] - vectors) ** 2).sum(2)
    np.fill_diagonal(near, np.inf)
    true = {(i, int(j)) for i, row in enumerate(np.argpartition(near, 9, axis=1)[:, :10]) for j in row}
    found = {(row["a"], row["b"]) for row in graph.collect()}
    assert len(found & true) / len(true) > 0.95


def test_starting_groups_are_as_large_with_any_partitioning(spark, monkeypatch):
    # A third of all vectors lie on the same sides of nearly all planes.
    vectors = np.random.default_rng(4).normal(size=(1200, 6))
    vectors[:400] = vectors[0] + vectors[:400] / 1e6
    sizes = spark.sparkContext.accumulator(0)
    within = neighbours._within

    def counted(count):
        def found(group):
            assert 150 < len(group) < 250
            sizes.add(len(group))
            return within(count)(group)
        return found

    monkeypatch.setattr(neighbours, "_within", counted)
    neighbours.neighbour_graph(spark, table(spark, vectors).repartition(40), neighbours=5, settled=1, group_nodes=200)
    assert sizes.value == neighbours.GROUPINGS * 1200


def test_search_reaches_clusters_without_an_entry(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(0, 100, (12, 5)), 40, axis=0) + rng.normal(size=(480, 5))
    nodes = table(spark, vectors)
    graph = neighbours.neighbour_graph(spark, nodes, neighbours=8)
    queries = nodes.where("id % 40 = 0").selectExpr("id as a", "vector as target")
    found = {(row["a"], row["b"]) for row in neighbours.graph_search(spark, queries, nodes, graph, 20, 2).collect()}
    for query in range(0, 480, 40):
        near = np.argsort(((vectors - vectors[query]) ** 2).sum(1))[:10]
        assert {(query, int(i)) for i in near} <= found


def test_scores_are_exact_far_from_the_origin(spark):
    vectors = np.random.default_rng(3).normal(10_000, 1, (200, 4))
    rows = neighbours.nearest(spark, table(spark, vectors), "id % 50 = 0", key="id", vector="vector").collect()
    assert len(rows) == 40
    for row in rows:
        assert abs(row["score"] - np.sqrt(((vectors[row["query_id"]] - vectors[row["id"]]) ** 2).sum())) < 1e-12


def test_ties_go_to_the_smaller_key(spark):
    # All vectors lie equally far from each other, and there are more than a search keeps.
    rows = neighbours.nearest(spark, table(spark, np.eye(200)), "id % 50 = 0", key="id", vector="vector").collect()
    for query in range(0, 200, 50):
        found = [row["id"] for row in sorted(rows, key=lambda r: r["rank"]) if row["query_id"] == query]
        assert found == [i for i in range(11) if i != query][:10]
