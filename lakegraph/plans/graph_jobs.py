"""Integrity and graph jobs over a directory of source extracts.

Each job takes ``(spark, source_dir)``, reads the insurer's extracts lazily and returns
a DataFrame; nothing is collected. The relationship rules, labels and keys come from
``lakegraph.model.INSURANCE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.model import INSURANCE, Model
from lakegraph.operators import graph as G
from lakegraph.operators import integrity as I
from lakegraph.sources.tables import read_source, read_sources


def _tables(spark: SparkSession, source_dir: str, model: Model = INSURANCE) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, model=model)


def relationship_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule: invalid, unmatched, childless and repeated-reference counts, edges, and the cardinality verdict."""
    return I.relationship_profile(_tables(spark, source_dir), INSURANCE)


def orphan_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule, keyed child rows whose foreign key matches no parent key."""
    return I.orphan_children(_tables(spark, source_dir), INSURANCE)


def childless_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule, distinct parent keys that no keyed child row refers to."""
    return I.childless_parents(_tables(spark, source_dir), INSURANCE)


def duplicate_termination_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls referenced by more than one termination row (the one-to-one rule's repeated references)."""
    return I.duplicate_parent_refs(read_source(spark, source_dir, "terminate_calls"), "route_call_sk", "termination_call_sk")


def termination_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-to-one call termination gate: its four counts and whether it passes."""
    rule = next(r for r in INSURANCE.relationships if r.cardinality == "1:1")
    return I.relationship_profile(_tables(spark, source_dir), INSURANCE, [rule]).select(
        "rel_type", "invalid_keys", "unmatched_children", "missing_children", "duplicate_parent_refs", "passed")


def fk_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """All relationship edges derived from foreign keys (no gate applied)."""
    return G.fk_edges(_tables(spark, source_dir), INSURANCE)


def route_call_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed calls projected as RouteCallDetail node rows with normalised properties."""
    spec = INSURANCE.table("route_call_details")
    return G.project_nodes(read_source(spark, source_dir, spec.name), spec.label, spec.key)


def nodes_union_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every node identity with the number of source rows and distinct row versions behind it."""
    return G.nodes_union_view(_tables(spark, source_dir), INSURANCE)


def node_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node ids held by more than one row within their label."""
    return G.node_id_violations(_tables(spark, source_dir), INSURANCE)


def node_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nodes per label after loading the sources into an empty graph, every label listed."""
    return G.distinct_key_counts(_tables(spark, source_dir), INSURANCE)


def normalize_policy_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies with graph-ready values: ISO date and time text, decimals as doubles."""
    return G.normalize_values(read_source(spark, source_dir, "policies"))


def property_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Property names derived from every source column name by the fixed clean-up rule."""
    rows = []
    for t in INSURANCE.tables:
        cols = read_source(spark, source_dir, t.name).columns
        for pos, (c, p) in enumerate(zip(cols, G.property_names(cols, t.name)), start=1):
            rows.append((t.name, c, p, pos))
    return spark.createDataFrame(rows, "table_name string, column_name string, property_name string, position int")


def resolve_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate foreign-key edges kept only when both endpoint nodes exist."""
    tables = _tables(spark, source_dir)
    return G.resolve_endpoints(G.candidate_edges(tables, INSURANCE), G.node_ids(tables, INSURANCE))


def graph_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows submitted and skipped per label, edge pairs submitted and child rows skipped per rule."""
    tables = _tables(spark, source_dir)
    nodes = I.union_all([
        tables[t.name].agg(
            F.count_if(F.col(t.key).isNotNull()).cast("bigint").alias("submitted"),
            F.count_if(F.col(t.key).isNull()).cast("bigint").alias("skipped"),
        ).select(F.lit("node").alias("kind"), F.lit(t.label).alias("name"), "submitted", "skipped")
        for t in INSURANCE.tables
    ])
    edges = I.relationship_profile(tables, INSURANCE).select(
        F.lit("edge").alias("kind"), F.col("rel_type").alias("name"),
        F.col("edges").alias("submitted"), F.col("skipped"))
    return nodes.unionByName(edges)


# Claims and service requests point to the party they name.
PARTY_LOOKUPS = [
    G.LookupEdge("FOR_PARTY", "fact_claim", "claim_sk", "FactClaim", "party_sk", "party", "party_sk", "Party"),
    G.LookupEdge("FOR_PARTY", "service_request", "service_request_sk", "ServiceRequest", "party_sk",
                 "party", "party_sk", "Party"),
]


def party_lookup_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """FOR_PARTY edges from claims and service requests to their party, not deduplicated."""
    return G.lookup_edges(read_sources(spark, source_dir, ["party", "fact_claim", "service_request"]), PARTY_LOOKUPS)


def node_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first hundred nodes in label, then id order."""
    return G.node_sample(G.node_ids(_tables(spark, source_dir), INSURANCE), 100)


def one_hop_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first hundred one-hop paths in type, source id, target id order."""
    return G.one_hop_paths(G.fk_edges(_tables(spark, source_dir), INSURANCE), 100)


def agent_event_pattern(spark: SparkSession, source_dir: str, limit: int = 50) -> DataFrame:
    """(Agent)-[PERFORMS]->(AgentEventDetail), first ``limit`` matches by source then target id."""
    tables = read_sources(spark, source_dir, ["agents", "agent_event_details"])
    return match_pattern(tables, "agents", "PERFORMS", "agent_event_details", limit,
                         src_props=["agent_name"], dst_props=["event_type_cd"])


def match_pattern(tables: dict[str, DataFrame], source: str, rel_type: str, target: str, limit: int,
                  src_props: list[str], dst_props: list[str], model: Model = INSURANCE) -> DataFrame:
    """One-hop pattern by source table, edge type and target table, first ``limit`` by ids.

    The edge order is taken first (top-k), so the property lookups join only ``limit``
    rows; the bounded top-k side is what gets broadcast. A target key with several rows
    reports the smallest value of each property.
    """
    rule = next(r for r in model.relationships if r.rel_type == rel_type and r.parent == source and r.child == target)
    top = (G.rule_pairs(tables, model, rule)
           .select(F.col("fk").cast("string").alias("src_id"), F.col("pk").cast("string").alias("dst_id"))
           .orderBy("src_id", "dst_id").limit(limit))
    src_spec, dst_spec = model.table(source), model.table(target)
    src = (tables[source].select(F.col(src_spec.key).cast("string").alias("src_id"), *src_props)
           .join(F.broadcast(top.select("src_id").distinct()), "src_id", "left_semi")
           .groupBy("src_id").agg(*[F.min(p).alias(p) for p in src_props]))
    dst = (tables[target].select(F.col(dst_spec.key).cast("string").alias("dst_id"), *dst_props)
           .join(F.broadcast(top.select("dst_id")), "dst_id", "left_semi")
           .groupBy("dst_id").agg(*[F.min(p).alias(p) for p in dst_props]))
    return top.join(src, "src_id", "left").join(dst, "dst_id", "left").select(
        "src_id", *src_props, "dst_id", *dst_props)


def party_claim_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-hop paths party → owned policy → claim, over edges whose parents exist."""
    tables = read_sources(spark, source_dir, ["party", "policies", "fact_claim"])
    rules = {r.rel_type: r for r in INSURANCE.relationships}
    owns = G.rule_pairs(tables, INSURANCE, rules["OWNS"]).select(F.col("fk").alias("party"), F.col("pk").alias("policy"))
    claims = G.rule_pairs(tables, INSURANCE, rules["GENERATES_CLAIM"]).select(
        F.col("fk").alias("policy"), F.col("pk").alias("claim"))
    return owns.join(claims, "policy").select(
        F.col("party").cast("string").alias("party_id"), F.col("policy").cast("string").alias("policy_id"),
        F.col("claim").cast("string").alias("claim_id")).distinct()


def _node_key(label, id_col) -> "F.Column":
    return F.concat(label, F.lit(":"), id_col)


def graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weakly connected components of the whole projected graph; component id is its smallest 'label:id'."""
    from lakegraph.operators.components import connected_components

    tables = _tables(spark, source_dir)
    nodes = G.node_ids(tables, INSURANCE).select("label", "id", _node_key(F.col("label"), F.col("id")).alias("node"))
    edges = G.fk_edges(tables, INSURANCE).select(
        _node_key(F.col("src_label"), F.col("src_id")).alias("src"), _node_key(F.col("dst_label"), F.col("dst_id")).alias("dst"))
    comp = connected_components(nodes.select("node"), edges)
    return nodes.join(comp, "node").select("label", "id", F.col("component").alias("component_id"))


def party_reachable_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per party and label, the nodes reachable along directed edges at any depth."""
    from lakegraph.operators.components import reachable

    tables = _tables(spark, source_dir)
    edges = G.fk_edges(tables, INSURANCE).select(
        _node_key(F.col("src_label"), F.col("src_id")).alias("src"), _node_key(F.col("dst_label"), F.col("dst_id")).alias("dst"))
    parties = G.node_ids(tables, INSURANCE).where(F.col("label") == "Party").select(
        _node_key(F.col("label"), F.col("id")).alias("origin"))
    r = reachable(parties, edges).where(F.col("node") != F.col("origin"))
    return (r.select(F.substring_index("origin", ":", -1).alias("party_id"),
                     F.substring_index("node", ":", 1).alias("label"), "node")
            .groupBy("party_id", "label").agg(F.count(F.lit(1)).cast("bigint").alias("reachable")))


# The earlier call-centre graph: agents handle calls (through their events on the call),
# calls and recoveries carry a call type. Lookup edges, parent to child or child to parent.
LEGACY_LABELS = {"agents": "Agent", "terminate_calls": "Call", "route_call_details": "Recovery",
                 "call_types": "CallType", "agent_event_details": "AgentEvent"}


def legacy_call_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earlier call-centre graph as one table of nodes and edges.

    Nodes: Agent, Call (terminations), Recovery (routed calls), CallType, AgentEvent.
    Edges: Agent -HANDLED-> Call where one of the agent's events is on the call (parent to
    child), Call -HAS_CALL_TYPE-> CallType through the call's routing record and
    Recovery -HAS_CALL_TYPE-> CallType (child to parent), AgentEvent -PART_OF-> Recovery.
    Output: kind ('node' or 'edge'), rel_type, src_label, src_id, dst_label, dst_id; a node
    row names itself in src_label/src_id.
    """
    t = read_sources(spark, source_dir, list(LEGACY_LABELS))
    keys = {n: INSURANCE.table(n).key for n in LEGACY_LABELS}
    nodes = I.union_all([
        I.parent_keys(t[n], keys[n]).select(
            F.lit("node").alias("kind"), F.lit(None).cast("string").alias("rel_type"), F.lit(lb).alias("src_label"),
            F.col("k").cast("string").alias("src_id"), F.lit(None).cast("string").alias("dst_label"),
            F.lit(None).cast("string").alias("dst_id"))
        for n, lb in LEGACY_LABELS.items()])
    agent_calls = (t["agent_event_details"].select("agent_sk", "route_call_sk")
                   .where(F.col("agent_sk").isNotNull() & F.col("route_call_sk").isNotNull()).distinct()
                   .join(I.parent_keys(t["agents"], "agent_sk"), F.col("agent_sk") == F.col("k"), "left_semi"))
    calls = t["terminate_calls"].select("termination_call_sk", "route_call_sk").where(
        F.col("termination_call_sk").isNotNull() & F.col("route_call_sk").isNotNull()).distinct()
    handled = agent_calls.join(calls, "route_call_sk").select(
        F.lit("HANDLED").alias("rel_type"), F.lit("Agent").alias("src_label"), F.col("agent_sk").cast("string").alias("src_id"),
        F.lit("Call").alias("dst_label"), F.col("termination_call_sk").cast("string").alias("dst_id"))
    recovery_type = (t["route_call_details"].select("route_call_sk", "call_type_sk")
                     .where(F.col("route_call_sk").isNotNull() & F.col("call_type_sk").isNotNull()).distinct()
                     .join(I.parent_keys(t["call_types"], "call_type_sk"), F.col("call_type_sk") == F.col("k"), "left_semi"))
    rec_edges = recovery_type.select(
        F.lit("HAS_CALL_TYPE").alias("rel_type"), F.lit("Recovery").alias("src_label"),
        F.col("route_call_sk").cast("string").alias("src_id"), F.lit("CallType").alias("dst_label"),
        F.col("call_type_sk").cast("string").alias("dst_id"))
    call_edges = calls.join(recovery_type, "route_call_sk").select(
        F.lit("HAS_CALL_TYPE").alias("rel_type"), F.lit("Call").alias("src_label"),
        F.col("termination_call_sk").cast("string").alias("src_id"), F.lit("CallType").alias("dst_label"),
        F.col("call_type_sk").cast("string").alias("dst_id"))
    part_of = (t["agent_event_details"].select("agent_event_sk", "route_call_sk")
               .where(F.col("agent_event_sk").isNotNull() & F.col("route_call_sk").isNotNull()).distinct()
               .join(I.parent_keys(t["route_call_details"], "route_call_sk"), F.col("route_call_sk") == F.col("k"), "left_semi")
               .select(F.lit("PART_OF").alias("rel_type"), F.lit("AgentEvent").alias("src_label"),
                       F.col("agent_event_sk").cast("string").alias("src_id"), F.lit("Recovery").alias("dst_label"),
                       F.col("route_call_sk").cast("string").alias("dst_id")))
    edges = I.in_even_parts(I.union_all([handled, call_edges, rec_edges, part_of]), "src_id", "dst_id").distinct().withColumn("kind", F.lit("edge"))
    return nodes.unionByName(edges)
