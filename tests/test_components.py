"""Component and reachability jobs against union-find, on shapes that are hard for iterative joins."""

import random

from lakegraph.operators import components
from lakegraph.operators.components import connected_components, reachable


def _expected(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _run(spark, nodes, edges):
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len(set(nodes))
    return dict(map(tuple, got))


def test_long_chain_hub_and_random_graph_match_union_find_and_leave_nothing_cached(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(200)]
    hub = [(1000, 1001 + i) for i in range(400)]
    loose = [(2000 + rng.randrange(300), 2000 + rng.randrange(300)) for _ in range(180)]
    nodes = [*range(0, 203), *range(1000, 1402), *range(2000, 2300)]
    edges = chain + hub + loose + [(5, 5), (7, 6)]
    cached = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    assert _run(spark, nodes, edges) == _expected(nodes, edges)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == cached


def test_hubs_and_other_nodes_together_match_union_find(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB", 20)
    edges = [(100 * i, 100 * i + j) for i in range(1, 5) for j in range(1, 60, i)] + [(150, 201), (330, 460), (7, 8), (8, 9)]
    nodes = sorted({n for e in edges for n in e})
    assert _run(spark, nodes, edges) == _expected(nodes, edges)


def test_no_edges_leave_every_node_alone(spark):
    assert _run(spark, [3, 4, 4], []) == {3: 3, 4: 4}


def test_reachability_follows_chains_longer_than_fifty_steps(spark):
    got = reachable(spark.createDataFrame([(0,)], "origin long"),
                    spark.createDataFrame([(i, i + 1) for i in range(52)], "src long, dst long"))
    assert sorted(r.node for r in got.collect()) == list(range(1, 53))
