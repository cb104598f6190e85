"""Derived fixtures with known counts: relationship profiles, rule routing and node upserts."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.model import Column, Model, Relationship, TableSpec
from lakegraph.operators import graph as G
from lakegraph.operators import integrity as I
from lakegraph.operators import quality as Q

L = T.LongType()


def spec(name, *cols):
    return TableSpec(name, name.capitalize(), tuple(Column(c, L) for c in cols))


def profile(parent_df, parent_key, child_df, child_key, fk, cardinality="1:M"):
    model = Model((spec("parent", parent_key), spec("child", child_key, fk)),
                  (Relationship("REL", "parent", "child", fk, cardinality),))
    row = I.relationship_profile({"parent": parent_df, "child": child_df}, model).first()
    return (row.child_rows, row.invalid_keys, row.unmatched_children, row.missing_children,
            row.duplicate_parent_refs, row.edges, row.passed)


def test_hand_fixture(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "pk bigint")
    children = spark.createDataFrame(
        [(10, 1), (11, 1), (11, 1), (12, 2), (13, 9), (14, 9), (15, None), (None, 3)], "ck bigint, fk bigint")
    assert profile(parents, "pk", children, "ck", "fk")[:6] == (8, 2, 2, 1, 2, 3)


def _tables(spark, data_dir, sf):
    d = os.path.join(data_dir, sf)
    return {t: spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in ("customer", "orders", "documents", "labels")}


@pytest.mark.parametrize("sf,expected", [("sf0.001", (1500, 0, 0, 0, 150, 1500)), ("sf0.01", (15000, 0, 0, 0, 1498, 15000))])
def test_clean_fixture(spark, data_dir, sf, expected):
    t = _tables(spark, data_dir, sf)
    assert profile(t["customer"], "c_custkey", t["orders"], "o_orderkey", "o_custkey")[:6] == expected


@pytest.mark.parametrize("sf,expected", [("sf0.001", (1482, 17, 18, 3, 146, 1433)),
                                         ("sf0.01", (14782, 154, 293, 36, 1461, 14194))])
def test_dirty_fixture(spark, data_dir, sf, expected):
    t = _tables(spark, data_dir, sf)
    customers = t["customer"].where(F.col("c_custkey") % 50 != 0)
    orders = t["orders"].where(F.col("o_custkey") % 41 != 0).withColumn(
        "o_custkey", F.when(F.col("o_orderkey") % 97 == 0, F.lit(None)).otherwise(F.col("o_custkey")))
    orders = orders.unionByName(orders.where(F.col("o_orderkey") % 101 == 0))
    assert profile(customers, "c_custkey", orders, "o_orderkey", "o_custkey")[:6] == expected


@pytest.mark.parametrize("sf,expected", [("sf0.001", (87, 0, 0, 113, 0, 87)), ("sf0.01", (399, 0, 0, 601, 0, 399))])
def test_one_to_one_gate_fails_with_unlabelled_documents(spark, data_dir, sf, expected):
    t = _tables(spark, data_dir, sf)
    got = profile(t["documents"], "doc_id", t["labels"].withColumn("label_id", F.col("doc_id")), "label_id", "doc_id", "1:1")
    assert got[:6] == expected and got[6] is False


@pytest.mark.parametrize("sf,n", [("sf0.001", 87), ("sf0.01", 399)])
def test_one_to_one_gate_passes_on_labelled_documents(spark, data_dir, sf, n):
    t = _tables(spark, data_dir, sf)
    docs = t["documents"].join(t["labels"].select("doc_id"), "doc_id", "left_semi")
    got = profile(docs, "doc_id", t["labels"].withColumn("label_id", F.col("doc_id")), "label_id", "doc_id", "1:1")
    assert got == (n, 0, 0, 0, 0, n, True)


RAW_ORDERS = TableSpec("raw_orders", "Order", (
    Column("o_orderkey", L), Column("o_custkey", L), Column("o_totalprice", T.DecimalType(18, 2)),
    Column("o_orderdate", T.DateType())))


@pytest.mark.parametrize("sf,expected", [("sf0.001", (1515, 17, 34, 14, 1450)), ("sf0.01", (15149, 157, 346, 145, 14501))])
def test_raw_orders_routing(spark, data_dir, scratch, sf, expected):
    o = spark.read.parquet(os.path.join(data_dir, sf, "orders.parquet"))
    k = F.col("o_orderkey")
    raw = o.select(
        "o_orderkey",
        F.when(k % 97 == 0, F.lit(None)).otherwise(F.col("o_custkey").cast("string")).alias("o_custkey"),
        F.when(k % 89 == 0, F.lit("n/a")).otherwise(F.col("o_totalprice").cast("decimal(18,2)").cast("string")).alias("o_totalprice"),
        F.when(k % 83 == 0, F.lit("2024-02-30")).otherwise(F.date_format("o_orderdate", "yyyy-MM-dd")).alias("o_orderdate"))
    raw = raw.unionByName(raw.where(k % 101 == 0))
    path = os.path.join(scratch, "raw_orders")
    raw.write.parquet(path)
    marked = Q.mark_rows(Q.with_row_id(spark.read.parquet(path)), Q.RuleSet(table=RAW_ORDERS, mandatory=("o_custkey",)))
    counts = {(r.rule_id, r.disposition): r["count"] for r in marked.groupBy("rule_id", "disposition").count().collect()}
    read = sum(counts.values())
    assert (read, counts.get(("ENG_DQ_R01", "rejected"), 0), counts.get(("ENG_DQ_R02", "quarantined"), 0),
            counts.get(("ENG_DQ_R05", "rejected"), 0), counts.get((None, "accepted"), 0)) == expected


@pytest.mark.parametrize("sf,expected", [("sf0.001", (25, 50, 50, 125)), ("sf0.01", (250, 500, 500, 1250))])
def test_node_upsert_fixture(spark, data_dir, sf, expected):
    c = spark.read.parquet(os.path.join(data_dir, sf, "customer.parquet"))
    nodes = c.select(F.col("c_custkey").cast("string").alias("id"), "c_name", "c_mktsegment")
    previous = nodes.where(F.col("id").cast("bigint") % 3 != 0)
    batch = nodes.where(F.col("id").cast("bigint") % 2 == 0).withColumn("c_mktsegment", F.lit("CHANGED"))
    out = G.upsert_nodes(previous, batch, "id")
    counts = {r.outcome: r["count"] for r in out.groupBy("outcome").count().collect()}
    assert (counts["inserted"], counts["replaced"], counts["kept"], out.count()) == expected
    replaced = out.where(F.col("outcome") == "replaced")
    assert replaced.where(F.col("c_mktsegment") != "CHANGED").count() == 0
    again = G.upsert_nodes(out.drop("outcome"), batch, "id").drop("outcome")
    assert sorted(again.collect()) == sorted(out.drop("outcome").collect())
