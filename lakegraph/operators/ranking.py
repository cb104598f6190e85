"""Scores of agents in the network of calls handed from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegraph.functions import norm_code
from lakegraph.model import IVR_AGENT_SK
from lakegraph.sources.store import materialize

ITERATIONS = 4
PART_ROWS = 250_000


def handoffs(events: DataFrame) -> DataFrame:
    """(``src``, ``dst``, ``n``): calls that one agent's leg passed directly to another's.

    After-call work and the virtual agent are no legs. A repeated event counts once, by its first start.
    """
    after_call = F.coalesce(norm_code("event_type_cd") == "AFTER_CALL_WORK", F.lit(False))
    legs = events.where("agent_event_sk IS NOT NULL AND route_call_sk IS NOT NULL AND agent_sk IS NOT NULL").where(
        (F.col("agent_sk") != IVR_AGENT_SK) & ~after_call)
    first = legs.groupBy("agent_event_sk").agg(F.min(F.struct("event_start_dtm", "agent_sk", "route_call_sk")).alias("leg"))
    order = Window.partitionBy("route_call_sk").orderBy("event_start_dtm", "agent_event_sk")
    steps = first.select("agent_event_sk", "leg.*").select(F.col("agent_sk").alias("src"), F.lead("agent_sk").over(order).alias("dst"))
    return steps.where("src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n"))


def walk_shares(steps: DataFrame, follow: float = 0.85, precision: float = 1e-9) -> DataFrame:
    """(``node``, ``given``, ``received``, ``score``): long-run shares of a random walk over weighted steps.

    With probability ``follow`` the walker takes one of the node's steps, by weight, else it jumps to
    any node; from a node without steps it always jumps. All jumps add the same to each node, so the
    shares are those of y = 1 + follow * inflow(y), brought to a sum of one. Several iterations make
    one job with a stored result, until they move the shares by less than ``precision`` altogether.
    """
    spark = steps.sparkSession
    steps = materialize(steps, "walk-steps")
    # All iterations of a job run in one go, a shuffle each, instead of being planned one by one.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # The network of agents is far smaller than the events behind it: parts by its size, not by theirs.
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + steps.count() // PART_ROWS)
    session.conf.set("spark.sql.shuffle.partitions", parts)
    ends = steps.select(F.col("src").alias("node"), F.col("n").alias("given"), F.lit(0).alias("received")).unionByName(
        steps.select(F.col("dst").alias("node"), F.lit(0).alias("given"), F.col("n").alias("received")))
    nodes = materialize(ends.groupBy("node").agg(F.sum("given").alias("given"), F.sum("received").alias("received")), "walk-nodes")
    shares = materialize(steps.join(nodes, F.col("src") == F.col("node")).select(
        "src", "dst", (F.col("n") * follow / F.col("given")).alias("share")), "walk-shares", session)
    base, moved = materialize(nodes.select("node", F.lit(1.0).alias("y")), "walk-scores", session), 1.0
    scores = base
    while moved > precision:
        new = scores
        for _ in range(ITERATIONS):
            inflow = shares.join(new, F.col("src") == F.col("node")).select(F.col("dst").alias("node"), (F.col("share") * F.col("y")).alias("y"))
            new = inflow.unionByName(base).groupBy("node").agg(F.sum("y").alias("y"))
        new = materialize(new, "walk-scores", session)
        moves = new.join(scores.withColumnRenamed("y", "before"), "node").agg(F.sum("y"), F.sum(F.abs(F.col("y") - F.col("before")))).first()
        scores, total, moved = new, moves[0], (moves[1] or 0.0) / (moves[0] or 1.0)
    return nodes.join(materialize(scores, "walk-scores", spark), "node").select(
        "node", "given", "received", (F.col("y") / F.lit(total)).alias("score"))
