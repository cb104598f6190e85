"""Connected components and reachability over edge tables, as iterative Spark joins.

Components alternate two star operations until the edges form one star per component, each
around the component's smallest node. The number of rounds grows with the logarithm of the
graph's size, so long chains need few. Every round is written to the session's shared
checkpoint folder: nothing stays cached and a lost executor recomputes one step at most. The few
hubs travel to their neighbours instead of gathering them, as in the end one node may have them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.operators.integrity import in_even_parts
from lakegraph.sources.store import materialize

HUB = 100_000  # neighbours from which a node is a hub; a graph has at most one for every 50,000 edges


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star operation over edges (v, p) with p < v.

    Large: every node passes its smallest neighbour to its larger neighbours. Small: every
    node links itself and its smaller neighbours to the smallest of them.
    """
    if large:
        near = edges.select(F.col("v").alias("u"), F.col("p").alias("w")).unionByName(
            edges.select(F.col("p").alias("u"), F.col("v").alias("w")))
    else:
        near = edges.select(F.col("v").alias("u"), F.col("p").alias("w"))
    least = materialize(near.groupBy("u").agg(F.min("w").alias("m"), (F.count("*") >= HUB).alias("hub"))
                        .select("u", F.least("u", "m").alias("m"), "hub"), "component-minima")
    hubs, others = least.where("hub").drop("hub"), least.where("NOT hub").drop("hub")
    beside_others = near.join(F.broadcast(hubs), "u", "left_anti")
    moved = near.join(F.broadcast(hubs), "u").unionByName(beside_others.join(others, "u"))
    if large:
        out = moved.where("w > u").select(F.col("w").alias("v"), F.col("m").alias("p"))
    else:
        out = moved.select(F.col("w").alias("v"), F.col("m").alias("p")).unionByName(
            least.select(F.col("u").alias("v"), F.col("m").alias("p")))
    return materialize(in_even_parts(out.where("p < v"), "v", "p").distinct(), "component-edges")


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of an edge table."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("v", "p").cast("decimal(38,0)"))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node that is not the smallest of its component.

    edges: ``src``, ``dst`` of one orderable type; direction, repeats and loops don't matter.
    """
    e = materialize(edges.where("src <> dst").select(F.greatest("src", "dst").alias("v"),
                                                     F.least("src", "dst").alias("p")).distinct(), "component-edges")
    state = _state(e)
    while state[0]:
        e = _star(_star(e, large=True), large=False)
        before, state = state, _state(e)
        if state == before:
            break
    return e.select(F.col("v").alias("node"), F.col("p").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components.

    nodes: column ``node``; edges: ``src``, ``dst`` (direction ignored). Returns ``node``,
    ``component`` (the smallest node id in its component), one row per distinct node.
    """
    return (nodes.select("node").distinct().join(component_stars(edges), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def reachable(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes reachable from each source along directed edges, at any depth (semi-naive expansion).

    sources: ``origin``; edges: ``src``, ``dst``. Returns distinct (origin, node), the origin
    itself excluded unless a cycle returns to it. Each round joins only the newly reached
    pairs to the edges and removes pairs already seen; it ends when no new pair appears.
    """
    e = materialize(edges.select("src", "dst").distinct(), "reach-edges")
    frontier = sources.select("origin", F.col("origin").alias("node")).distinct()
    seen, depth = None, 0
    while True:
        step = frontier.join(e, frontier.node == e.src).select("origin", F.col("dst").alias("node")).distinct()
        frontier = materialize(step if seen is None else step.join(seen, ["origin", "node"], "left_anti"), "reach-step")
        if frontier.isEmpty():
            return frontier if seen is None else seen
        seen = frontier if seen is None else seen.unionByName(frontier)
        depth += 1
        if depth % 8 == 0:  # one table again instead of a union of many
            seen = materialize(seen, "reach-seen")
