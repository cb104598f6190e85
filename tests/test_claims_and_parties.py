"""Laws of the jobs that change stored tables, and the handoff scores against a dense solution."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakegraph.operators import ranking
from lakegraph.plans import claim_runs, delivery_jobs, erasure
from lakegraph.operators import deliveries
from lakegraph.model import INSURANCE_WITH_EVENTS
from lakegraph.operators import graph
from lakegraph.sources.store import TableStore, shared_root
from lakegraph.sources.tables import read_source, read_sources


def _rows(df):
    return sorted(map(str, df.collect()))


def test_erased_parties_are_in_no_file(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    party = read_source(spark, source, "party")
    asked = party.where("party_sk % 50 = 0").select("party_bk").distinct()
    keys = {r.party_sk for r in party.join(asked, "party_bk").collect()}
    names = {r.party_bk for r in asked.collect()}
    assert keys and names
    store = TableStore(spark, f"{scratch}/s")
    report = erasure.party_erasure(spark, source, asked, store)
    assert all(r.remaining == 0 for r in report.collect())
    folders = {os.path.dirname(os.path.join(d, f)) for d, _, files in os.walk(scratch) for f in files if f.endswith(".parquet")}
    for folder in folders:  # every file on disk, current or not
        df = spark.read.parquet(folder)
        for c in set(df.columns) & {"party_sk", "customer_sk", "party_bk"}:
            assert not ({r[0] for r in df.select(c).distinct().collect()} & (keys | names)), (folder, c)
        for end in ("src", "dst"):
            if f"{end}_id" in df.columns:
                ids = {r[0] for r in df.where(F.col(f"{end}_label") == "Party").select(f"{end}_id").distinct().collect()}
                assert not ids & set(map(str, keys))
    tables = {t: _rows(store.read(*t)) for t in store.tables()}
    again = erasure.erase_parties(store, asked, TableStore(spark, f"{scratch}/l"))
    assert again.agg(F.sum("rows_deleted") + F.sum("keys_cleared")).first()[0] == 0
    assert {t: _rows(store.read(*t)) for t in store.tables()} == tables


def test_older_versions_of_other_runs_are_reported(spark, scratch):
    first = TableStore(spark, f"{scratch}/s")
    row = "party_bk string, party_sk long"
    first.write("bronze", "party", spark.createDataFrame([("a", 1)], row))
    first.write("bronze", "party", spark.createDataFrame([("a", 1), ("b", 2)], row))
    with pytest.raises(erasure.ErasureError, match="older versions"):
        erasure.erase_parties(TableStore(spark, f"{scratch}/s"), spark.createDataFrame([("a",)], "party_bk string"), TableStore(spark, f"{scratch}/l"))


def test_repeating_a_replay_changes_nothing(spark, data_dir, scratch):
    source, store = os.path.join(data_dir, "odd"), TableStore(spark, f"{scratch}/s")
    report = claim_runs.quarantine_replay(spark, source, store).collect()
    assert all(r.balanced for r in report)
    state = lambda: [_rows(store.read("silver", "fact_claim")), _rows(store.read("ops", "fact_claim_quarantine"))]
    before = state()
    claim_runs.replay_quarantine(store, read_source(spark, source, "claim_correction"), read_source(spark, source, "policies"))
    assert state() == before


def test_an_interrupted_replay_is_completed(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    whole, broken = TableStore(spark, f"{scratch}/w"), TableStore(spark, f"{scratch}/b")
    claim_runs.quarantine_replay(spark, source, whole)
    write = broken.write

    def stop_before_the_quarantine(layer, name, df, *rest):
        if name == claim_runs.QUARANTINE and broken.exists("ops", "claim_replay"):
            raise OSError("stopped")
        return write(layer, name, df, *rest)

    broken.write = stop_before_the_quarantine
    with pytest.raises(OSError):
        claim_runs.quarantine_replay(spark, source, broken)
    broken.write = write
    claim_runs.replay_quarantine(broken, read_source(spark, source, "claim_correction"), read_source(spark, source, "policies"))
    for table in (("silver", "fact_claim"), ("ops", claim_runs.QUARANTINE)):
        assert _rows(broken.read(*table)) == _rows(whole.read(*table))


def test_cleaned_graph_equals_one_built_from_the_latest_delivery(spark, data_dir, scratch):
    source, model = os.path.join(data_dir, "odd"), INSURANCE_WITH_EVENTS
    store = TableStore(spark, f"{scratch}/s")
    delivery_jobs.graph_stale_cleanup(spark, source, store=store)
    tables, changes = read_sources(spark, source, model=model), read_source(spark, source, "source_change")
    latest = deliveries.delivery(tables, changes, model, 4)
    fresh = TableStore(spark, f"{scratch}/f")
    delivery_jobs.upsert_delivery(fresh, latest, latest, model, model.one_to_many(), 4)
    assert _rows(store.read("edge", "edges").select(*graph.EDGE_COLUMNS)) == _rows(fresh.read("edge", "edges").select(*graph.EDGE_COLUMNS))
    for t in model.tables:
        expected = fresh.read("node", t.label).drop("delivery_no")
        assert _rows(store.read("node", t.label).select(*expected.columns)) == _rows(expected), t.label


def _numbered(spark, model, rows=20):
    """Tables made up for the test, with the row's number in every key column."""
    schemas = {t.name: spark.createDataFrame([], t.schema).schema for t in model.tables}
    value = lambda f: F.col("id") if f.name.endswith("_sk") else F.lit(None)
    return {n: spark.range(rows).select(*[value(f).cast(f.dataType).alias(f.name) for f in s]) for n, s in schemas.items()}


def test_edges_of_a_delivery_read_each_side_a_few_times(spark):
    model = INSURANCE_WITH_EVENTS
    tables, rules = _numbered(spark, model), model.one_to_many()
    pairs = delivery_jobs.stored_pairs(tables, tables, model, rules)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("FileScan parquet") <= 4 and "Range" not in plan
    assert pairs.count() == 20 * len(rules)


def test_relationship_counts_are_dealt_out_over_all_partitions(spark):
    model = INSURANCE_WITH_EVENTS
    counts = deliveries.rule_counts(_numbered(spark, model), model, model.relationships)
    asked = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert counts.rdd.getNumPartitions() == asked
    assert deliveries.summed_counts([counts, counts]).rdd.getNumPartitions() == asked


def test_a_small_network_is_walked_in_one_part(spark):
    """The steps are made up for the test."""
    folders = Path(shared_root(spark, "lakegraph").removeprefix("file:"))
    before = {*folders.glob("walk-scores-*")}
    ranking.walk_shares(spark.createDataFrame([(i, (i + 1) % 50, 1) for i in range(50)], "src long, dst long, n long"))
    written = {*folders.glob("walk-scores-*")} - before
    assert written and all(len([*f.glob("*.parquet")]) == 1 for f in written)


def test_handoff_scores_match_a_dense_solution(spark):
    """The steps are made up for the test; agent 5 gives none away."""
    steps = [(1, 2, 3), (2, 1, 1), (2, 3, 4), (3, 5, 2), (4, 5, 1), (1, 5, 1)]
    got = {r.node: r for r in ranking.walk_shares(spark.createDataFrame(steps, "src long, dst long, n long")).collect()}
    nodes = sorted({x for s in steps for x in s[:2]})
    walk = np.full((5, 5), 1 / 5)
    for i, a in enumerate(nodes):
        total = sum(n for s, _, n in steps if s == a)
        if total:
            walk[i] = 0.15 / 5
            for s, d, n in steps:
                if s == a:
                    walk[i, nodes.index(d)] += 0.85 * n / total
    shares = np.full(5, 1 / 5)
    for _ in range(500):
        shares = shares @ walk
    assert [got[a].score for a in nodes] == pytest.approx(shares.tolist(), abs=1e-9)
    assert (got[1].given, got[1].received, got[5].given, got[5].received) == (4, 1, 0, 4)
    assert ranking.walk_shares(spark.createDataFrame([], "src long, dst long, n long")).collect() == []
