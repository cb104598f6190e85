"""All-or-nothing writes, failing sources, gates and restarts of the layered flow."""

import os
import shutil
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakegraph.model import INSURANCE
from lakegraph.operators.integrity import GateError
from lakegraph.plans import layers as L
from lakegraph.plans import pipeline as P
from lakegraph.sources.store import RELEASE, TableStore, materialize, run_concurrently


@pytest.fixture()
def small_sources(data_dir, scratch):
    """A private copy of the small odd tables, so a test can remove or break one of them."""
    d = os.path.join(scratch, "src")
    shutil.copytree(os.path.join(data_dir, "odd"), d)
    return d


def test_stored_results_leave_no_exchanged_files(spark):
    folders = Path(spark.sparkContext._temp_dir).parent.parent
    exchanged = lambda: {*folders.glob("blockmgr-*/*/shuffle_*.data")}
    before, rows = exchanged(), spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = run_concurrently(lambda job: materialize(rows, job), ["first", "second", "third"])
    left = exchanged() - before
    deadline = time.time() + 10  # files go shortly after the write
    while left and time.time() < deadline:
        time.sleep(0.2)
        left = left & exchanged()
    assert not left and spark.conf.get(RELEASE, None) != "true"
    assert [r.count() for r in stored] == [7, 7, 7]


def test_failed_write_leaves_previous_version(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.write("silver", "t", spark.range(3))
    bad = spark.range(5).select(F.assert_true(F.col("id") < 2).alias("x"))
    with pytest.raises(Exception):
        store.write("silver", "t", bad)
    assert store.read("silver", "t").count() == 3
    store.append("ops", "log", spark.range(2))
    store.append("ops", "log", spark.range(1))
    assert store.read("ops", "log").count() == 3
    store.drop("silver", "t")
    assert not store.exists("silver", "t")
    reopened = TableStore(spark, os.path.join(scratch, "store"))
    assert reopened.read("ops", "log").count() == 3 and not reopened.exists("silver", "t")


def test_fail_fast_leaves_later_tables_untouched(spark, scratch, small_sources):
    store = TableStore(spark, os.path.join(scratch, "store"))
    sources = [L.Source("party", os.path.join(small_sources, "party.parquet")),
               L.Source("product", os.path.join(small_sources, "nowhere.parquet")),
               L.Source("agents", os.path.join(small_sources, "agents.parquet"))]
    with pytest.raises(L.LoadError):
        L.load_bronze(spark, store, sources, fail_fast=True)
    assert store.exists("bronze", "party") and not store.exists("bronze", "agents")


def test_failed_gate_writes_no_graph(spark, scratch, small_sources):
    store = TableStore(spark, os.path.join(scratch, "store"))
    tables = {t: spark.read.parquet(os.path.join(small_sources, f"{t}.parquet")) for t in INSURANCE.table_names}
    with pytest.raises(GateError) as e:
        P.build_graph(spark, store, tables)
    assert "HAS_TERMINATION" in str(e.value)
    assert store.exists("ops", "rule_report")
    assert not [k for k in store.tables() if k[0] in ("node", "edge")]


def test_restart_after_a_stop_reaches_the_uninterrupted_state(spark, scratch, small_sources):
    rules = INSURANCE.one_to_many()
    good = L.default_sources(small_sources)
    clean = TableStore(spark, os.path.join(scratch, "clean"))
    P.run_medallion(spark, clean, good, INSURANCE, rules, "run")
    names = [s.table for s in good]
    expected = sorted(tuple(r) for r in P.stored_table_rows(clean, names, INSURANCE, rules).collect())

    # Stop the run in the middle of the bronze stage: a source becomes unreadable.
    broken = [s if s.table != "claim_payment" else L.Source(s.table, s.location + ".missing") for s in good]
    root = os.path.join(scratch, "restarted")
    with pytest.raises(P.PipelineError):
        P.run_medallion(spark, TableStore(spark, root), broken, INSURANCE, rules, "run", resume=True)
    first = TableStore(spark, root)
    assert first.exists("bronze", "party") and not first.exists("silver", "party")
    for _ in range(2):
        P.run_medallion(spark, TableStore(spark, root), good, INSURANCE, rules, "run", resume=True)
    final = TableStore(spark, root)
    got = sorted(tuple(r) for r in P.stored_table_rows(final, names, INSURANCE, rules).collect())
    assert got == expected
    writes = [c for c in final.commits() if c.op == "replace" and c.layer == "bronze" and c.name == "party"]
    assert len(writes) == 1


def test_graph_upsert_rerun_changes_nothing(spark, scratch, small_sources):
    store = TableStore(spark, os.path.join(scratch, "graph"))
    tables = {t: spark.read.parquet(os.path.join(small_sources, f"{t}.parquet")) for t in INSURANCE.table_names}
    rules = INSURANCE.one_to_many()
    first = sorted(tuple(r) for r in P.upsert_graph(spark, store, tables, INSURANCE, rules).collect())
    nodes_before = store.read("node", "Party").collect()
    second = sorted(tuple(r) for r in P.upsert_graph(spark, store, tables, INSURANCE, rules).collect())
    assert first == second
    assert sorted(store.read("node", "Party").collect()) == sorted(nodes_before)
    edges = store.read("edge", P.EDGES)
    assert edges.count() == edges.distinct().count()
    assert sorted(r.rel_type for r in edges.select("rel_type").distinct().collect()) == sorted(r.rel_type for r in rules)
