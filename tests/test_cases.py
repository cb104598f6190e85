"""Small hand-made cases for edge behaviour of the operators."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import types as T

from lakegraph.model import INSURANCE
from lakegraph.operators import access, analytics
from lakegraph.operators import graph as G
from lakegraph.operators import quality as Q
from lakegraph.functions import property_name
from lakegraph.sources.store import TableStore
from lakegraph.sources.tables import read_csv, read_source
from lakegraph.streaming import jobs as stream_jobs


def test_property_names():
    cols = [" Party Name ", "Amt ($)", "CallTypeID", "a__b", "a - b"]
    assert G.property_names(cols) == ["party_name", "amt", "calltypeid", "a__b", "a_b"]
    with pytest.raises(ValueError):
        G.property_names(["%%"])
    with pytest.raises(ValueError):
        G.property_names(["A b", "a_B"])
    assert property_name("__x__") == "x"


def test_node_values_and_null_keys(spark):
    rows = [(1, dt.datetime(2024, 1, 2, 3, 4, 5, 120000), dt.date(2024, 2, 29), decimal.Decimal("12.50"), [1.5, None]),
            (2, dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None),
            (None, dt.datetime(2024, 1, 1), None, None, [])]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, d date, amt decimal(18,2), arr array<double>")
    out = sorted(G.project_nodes(df, "Thing", "k").collect(), key=lambda r: r.id)
    assert [r.id for r in out] == ["1", "2"]
    assert out[0].ts == "2024-01-02T03:04:05.120000" and out[1].ts == "2024-01-02T03:04:05"
    assert out[0].d == "2024-02-29" and out[0].amt == 12.5 and out[0].arr == [1.5, None]
    assert out[1].d is None and out[1].amt is None
    with pytest.raises(ValueError):
        G.project_nodes(df, "Thing", "missing")


def test_lookup_edges_keep_labels_apart(spark):
    nation = spark.createDataFrame([(1,), (2,)], "n bigint")
    customer = spark.createDataFrame([(1, 1), (2, 1), (2, 1)], "c bigint, n bigint")
    supplier = spark.createDataFrame([(1, 2), (3, 9)], "s bigint, n bigint")
    specs = [G.LookupEdge("IN", "customer", "c", "Customer", "n", "nation", "n", "Nation"),
             G.LookupEdge("IN", "supplier", "s", "Supplier", "n", "nation", "n", "Nation")]
    out = sorted(tuple(r) for r in G.lookup_edges({"nation": nation, "customer": customer, "supplier": supplier}, specs).collect())
    assert out == [("IN", "Customer", "1", "Nation", "1"), ("IN", "Customer", "2", "Nation", "1"),
                   ("IN", "Customer", "2", "Nation", "1"), ("IN", "Supplier", "1", "Nation", "2")]


def test_resolve_merge_and_unique_ids(spark):
    nodes = spark.createDataFrame([("A", "1"), ("B", "1"), ("B", "2")], "label string, id string")
    edges = spark.createDataFrame([("R", "A", "1", "B", "1"), ("R", "A", "1", "B", "3"), ("R", "A", "9", "B", "2")],
                                  ", ".join(f"{c} string" for c in G.EDGE_COLUMNS))
    assert [tuple(r) for r in G.resolve_endpoints(edges, nodes).collect()] == [("R", "A", "1", "B", "1")]
    prev = spark.createDataFrame([("R", "p1", "c1")], "rel_type string, src_id string, dst_id string")
    batch = spark.createDataFrame([("R", "p2", "c1"), ("R", "p1", "c1")], "rel_type string, src_id string, dst_id string")
    merged = sorted(tuple(r) for r in G.merge_edges(prev, batch, ["rel_type", "src_id", "dst_id"]).collect())
    assert merged == [("R", "p1", "c1", "both"), ("R", "p2", "c1", "added")]


def test_schema_drift_only_approved_additions_pass():
    reg = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()), T.StructField("c", T.DateType())])
    act = T.StructType([T.StructField("b", T.StringType()), T.StructField("a", T.LongType()),
                        T.StructField("x", T.StringType()), T.StructField("y", T.IntegerType())])
    rows = {(r[1], r[2]): r[5] for r in Q.schema_drift(act, reg, "t", approved={"x"})}
    assert rows == {("b", "moved"): False, ("a", "moved"): False, ("x", "added"): True, ("y", "added"): False,
                    ("c", "missing"): False}
    with pytest.raises(Q.SchemaDriftError):
        Q.enforce_drift(Q.schema_drift(act, reg, "t", approved={"x"}))
    Q.enforce_drift(Q.schema_drift(T.StructType(reg.fields + [T.StructField("x", T.StringType())]), reg, "t", {"x"}))


def test_access_review(spark):
    grants = spark.createDataFrame([("u1", "SELECT", "t1"), ("u2", "select", "t1"), ("u2", "SELECT", "t2"),
                                    ("u3", "SELECT", "t1"), ("u3", "SELECT", "t1")],
                                   "principal string, action string, table_name string")
    assert [tuple(r) for r in access.select_principals(grants, "t1").orderBy("position").collect()] == [("u1", 1), ("u3", 2)]
    req = spark.createDataFrame([("u2", "t1"), ("u2", "t2")], "principal string, table_name string")
    assert sorted(tuple(r) for r in access.missing_grants(grants, req).collect()) == [("u2", "t1", False), ("u2", "t2", True)]


def test_csv_scan_quotes_newlines_and_reordered_headers(spark, scratch):
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    with open(os.path.join(good, "a.csv"), "w") as f:
        f.write('call_type_sk,call_type_cd,call_type_name,call_category_cd,active_ind\n'
                '1,"A ""quoted"" code","two\nlines",3,1\n0012,B,plain,x,1\n')
    spec = INSURANCE.table("call_types")
    rows = read_csv(spark, good, spec, multiline=True).orderBy("call_type_sk").collect()
    assert rows[0].call_type_cd == 'A "quoted" code' and rows[0].call_type_name == "two\nlines"
    assert rows[1].call_type_sk == 12 and rows[1].call_category_cd is None
    bad = os.path.join(scratch, "reordered")
    os.makedirs(bad)
    with open(os.path.join(bad, "b.csv"), "w") as f:
        f.write("call_type_cd,call_type_sk,call_type_name,call_category_cd,active_ind\nA,1,n,1,1\n")
    with pytest.raises(Exception):
        read_csv(spark, bad, spec).collect()


def test_a_claim_on_two_policies_counts_for_the_smallest(spark):
    """The rows are made up for the test."""
    policies = spark.createDataFrame([(1, 10, 100, "Y"), (2, 20, 100, "Y")], "policy_sk long, product_sk long, annual_premium_amt long, current_ind string")
    product = spark.createDataFrame([(10, "AUTO"), (20, "HOME")], "product_sk long, lob_cd string")
    claims = spark.createDataFrame([(5, 2, "30"), (5, 1, "40.5"), (6, 2, None)], "claim_sk long, policy_sk long, settlement_amt string")
    got = {r.lob_cd: (r.claims, r.settled) for r in analytics.product_loss_ratio(policies, product, claims).collect()}
    assert got == {"AUTO": (1, 40.5), "HOME": (1, 0.0)}


def test_a_folder_name_with_spaces_streams_into_bronze(spark, data_dir, scratch):
    folder = f"{scratch}/two words 100%"
    read_source(spark, os.path.join(data_dir, "sf0.001"), "agent_event_details").limit(20).write.parquet(f"{folder}/part")
    store = TableStore(spark, f"{scratch}/store")
    stream_jobs.ingest_to_bronze(spark, f"{folder}/part", store, f"{scratch}/checkpoint")
    assert store.read("bronze", "agent_event_details").count() == 20
