"""Physical plans: no Python UDFs, no cartesian products, only needed columns read."""

import os

import pytest

from lakegraph.plans import analytics_jobs as A
from lakegraph.plans import graph_jobs as G
from lakegraph.plans import history_jobs as H
from lakegraph.plans import quality_jobs as Q

PLANNED = {
    "relationship_profile": G.relationship_profile, "orphan_children": G.orphan_children,
    "childless_parents": G.childless_parents, "fk_edges": G.fk_edges, "resolve_endpoints": G.resolve_endpoints,
    "nodes_union_view": G.nodes_union_view, "node_sample": G.node_sample, "typed_raw_scan": Q.typed_claim_scan,
    "datatype_check": Q.datatype_check, "key_integrity": Q.key_integrity, "table_profile": Q.table_profile,
    "foreign_key_check": Q.foreign_key_check, "party_360": A.party_360, "repeat_callers": A.repeat_callers,
    "agent_handle_time": A.agent_handle_time, "near_duplicate_parties": A.near_duplicate_parties,
    "agent_overlapping_events": A.agent_overlapping_events, "claim_payment_balance": A.claim_payment_balance,
    "scd_current_version": H.scd_current_version,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = plan_text(PLANNED[name](spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_edges_read_only_key_columns(spark, data_dir):
    plan = plan_text(G.fk_edges(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        schema = line.split("ReadSchema:")[1]
        assert schema.count(":") <= 3, schema


def test_all_rules_share_a_few_shuffles(spark, data_dir):
    plan = plan_text(G.relationship_profile(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange") <= 8


@pytest.mark.parametrize("job", [G.fk_edges, G.orphan_children, G.resolve_endpoints])
def test_child_rows_never_meet_on_the_bare_foreign_key(spark, data_dir, job):
    """Without broadcasts, joins of whole rows use a salt beside the key; only distinct key values meet without one."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("_salt" in line or "LeftAnti" in line for line in joins)
    assert sum("_salt" in line for line in joins) * 2 == len(joins)


@pytest.mark.parametrize("job", [G.relationship_profile, G.legacy_call_graph])
def test_keys_are_dealt_out_evenly_and_not_packed_by_compressed_size(spark, data_dir, job):
    assert "REPARTITION_BY_NUM" in plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
