"""Estimates within their stated error, iterative graph jobs against brute force, model quality."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from lakegraph.operators import analytics as A
from lakegraph.operators.components import connected_components
from lakegraph.plans import analytics_jobs as AJ
from lakegraph.plans import graph_jobs as G
from lakegraph.plans import quality_jobs as Q
from lakegraph.streaming.jobs import sessionize


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_profile_within_five_percent(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    exact = {(r.table_name, r.column_name): r.distinct_values for r in Q.table_profile(spark, src).collect()}
    for r in Q.approx_layer_profile(spark, src).collect():
        e = exact[(r.table_name, r.column_name)]
        assert abs(r.approx_distinct - e) <= 0.05 * e, (r, e)


def test_duration_quantiles_rank_error(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    calls = spark.read.parquet(os.path.join(src, "route_call_details.parquet"))
    per = (calls.where("route_call_sk IS NOT NULL AND total_duration_sec IS NOT NULL").groupBy("route_call_sk")
           .agg(F.max("total_duration_sec").alias("d"), F.min("routing_queue_cd").alias("q")).collect())
    by_q = {}
    for r in per:
        by_q.setdefault(r.q, []).append(r.d)
    for r in AJ.approx_duration_quantiles(spark, src).collect():
        values = sorted(by_q[r.routing_queue_cd])
        n = len(values)
        assert r.calls == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.routing_queue_cd, q, got)


def test_household_components_match_union_find(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    party = spark.read.parquet(os.path.join(src, "party.parquet"))
    links = A.contact_links(party).collect()
    bks = [r.party_bk for r in party.select("party_bk").where("party_bk IS NOT NULL").distinct().collect()]
    by_contact = {}
    for r in links:
        by_contact.setdefault(r.contact, []).append(r.party_bk)
    edges = [(g[0], x) for g in by_contact.values() for x in g[1:]]
    want = _union_find(bks, edges)
    got = {r.party_bk: (r.component_id, r.component_size) for r in AJ.shared_contact_components(spark, src).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert all(got[k][1] == sizes[want[k]] for k in got)


def test_graph_components_match_union_find(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    got = {(r.label, r.id): r.component_id for r in G.graph_components(spark, src).collect()}
    nodes = [f"{lb}:{i}" for lb, i in got]
    edges = [(f"{r.src_label}:{r.src_id}", f"{r.dst_label}:{r.dst_id}") for r in G.fk_edges(spark, src).collect()]
    want = _union_find(nodes, edges)
    assert {f"{lb}:{i}": c for (lb, i), c in got.items()} == want


def test_components_on_a_long_chain(spark):
    n = 40
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame([(f"n{i + 1:03d}", f"n{i:03d}") for i in range(n - 1)], "src string, dst string")
    out = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert set(out.values()) == {"n000"} and len(out) == n


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2024, 3, 1, 8, 0)
    starts = [0, 10, 39.99, 70, 100, 130, 2000, 2000, 2029]  # minutes; gaps of exactly 30 split
    rows = [(7000001, base + dt.timedelta(minutes=m), i) for i, m in enumerate(starts)]
    rows += [(7000001, base + dt.timedelta(minutes=10), 1)]  # an exact repeat counts once
    rows += [(5, base + dt.timedelta(days=2, minutes=m), 100 + i) for i, m in enumerate([0, 29, 59, 120])]
    df = spark.createDataFrame(rows, "agent_sk bigint, event_start_dtm timestamp_ntz, agent_event_sk bigint")
    got = sorted((r.agent_sk, r.session_start, r.session_end, r.events)
                 for r in sessionize(df, "agent_sk", "event_start_dtm", 1800, ["agent_event_sk"]).collect())
    want = []
    for agent in sorted({r[0] for r in rows}):
        evs = sorted({(r[1], r[2]) for r in rows if r[0] == agent})
        cur = [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() >= 1800:
                want.append((agent, cur[0][0], cur[-1][0] + dt.timedelta(minutes=30), len(cur)))
                cur = [e]
            else:
                cur.append(e)
        want.append((agent, cur[0][0], cur[-1][0] + dt.timedelta(minutes=30), len(cur)))
    assert got == sorted(want)


def test_overlaps_of_long_events_across_buckets(spark):
    t = dt.datetime(2024, 5, 1, 8, 0)
    rows = [(1, 9, "HANDLE", t, t + dt.timedelta(hours=5)), (2, 9, "handle ", t + dt.timedelta(hours=4), t + dt.timedelta(hours=6)),
            (3, 9, "HANDLE", t + dt.timedelta(hours=6), t + dt.timedelta(hours=7)), (4, 9, "HOLD", t, t + dt.timedelta(hours=9)),
            (5, 7000001, "HANDLE", t, t + dt.timedelta(hours=9)), (6, 7000001, "HANDLE", t, t + dt.timedelta(hours=9))]
    df = spark.createDataFrame(rows, "agent_event_sk bigint, agent_sk bigint, event_type_cd string, "
                                     "event_start_dtm timestamp_ntz, event_end_dtm timestamp_ntz")
    got = [tuple(r) for r in A.overlapping_events(df, 7000001).collect()]
    assert got == [(9, 1, 2, 3600)]


def test_fraud_model_holdout_auc_and_repeatability(spark, data_dir):
    from lakegraph.operators import fraud
    src = os.path.join(data_dir, "sf0.1")
    t = {n: spark.read.parquet(os.path.join(src, f"{n}.parquet")) for n in ("fact_claim", "policies", "claim_payment")}
    r1 = fraud.train_and_score(t["fact_claim"], t["policies"], t["claim_payment"])
    assert r1.holdout_auc >= 0.72
    scores = r1.scores
    assert scores.count() == t["fact_claim"].select("claim_sk").where("claim_sk IS NOT NULL").distinct().count()
    assert scores.where("fraud_score < 0 OR fraud_score > 1 OR fraud_score IS NULL").count() == 0
    r2 = fraud.train_and_score(t["fact_claim"], t["policies"], t["claim_payment"])
    a = {r.claim_sk: r.fraud_score for r in r1.scores.collect()}
    b = {r.claim_sk: r.fraud_score for r in r2.scores.collect()}
    assert a == b


def test_forecast_covers_every_queue_and_hour(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    out = AJ.call_volume_forecast(spark, src)
    calls = spark.read.parquet(os.path.join(src, "route_call_details.parquet"))
    queues = calls.select(F.upper(F.trim("routing_queue_cd"))).distinct().count()
    assert out.count() == queues * 336
    last = calls.agg(F.max(F.date_trunc("hour", "call_start_dtm"))).first()[0]
    assert out.agg(F.min("hour_start")).first()[0] == last + dt.timedelta(hours=1)
    assert out.where("forecast_calls < 0").count() == 0
    assert out.agg(F.sum("forecast_calls")).first()[0] > 0


def test_legacy_graph_edges_name_existing_nodes(spark, data_dir):
    g = G.legacy_call_graph(spark, os.path.join(data_dir, "odd"))
    nodes = g.where("kind = 'node'").select(F.col("src_label").alias("l"), F.col("src_id").alias("i"))
    edges = g.where("kind = 'edge'")
    for side in ("src", "dst"):
        dangling = edges.join(nodes, (F.col(f"{side}_label") == F.col("l")) & (F.col(f"{side}_id") == F.col("i")), "left_anti")
        assert dangling.count() == 0
    kinds = {(r.rel_type, r.src_label, r.dst_label) for r in edges.select("rel_type", "src_label", "dst_label").distinct().collect()}
    assert ("HANDLED", "Agent", "Call") in kinds and ("HAS_CALL_TYPE", "Call", "CallType") in kinds
    assert ("HAS_CALL_TYPE", "Recovery", "CallType") in kinds


def test_forecast_accuracy_uses_only_earlier_calls_and_beats_the_naive_one(spark, data_dir):
    from lakegraph.operators import forecast
    calls = spark.read.parquet(os.path.join(data_dir, "sf0.1", "route_call_details.parquet"))
    rows = forecast.forecast_accuracy(calls).collect()
    assert {r.routing_queue_cd for r in rows} == {r[0] for r in calls.select("routing_queue_cd").distinct().collect()}
    assert all(len(r.hourly_forecast) == 336 and min(r.hourly_forecast) >= 0 for r in rows)
    assert all(r.rmse <= 0.85 * r.naive_rmse for r in rows)


def test_forecast_accuracy_by_hand(spark):
    """Two calls every hour for six weeks, then none but the last: made up so that every error is known."""
    from lakegraph.operators import forecast
    t = dt.datetime(2024, 1, 1)
    calls = [(i, t + dt.timedelta(hours=i // 2), "A") for i in range(2 * 1008)]
    end = t + dt.timedelta(hours=1008 + 335)
    calls += [(9000, end, "B"), (9000, end, "C"), (9001, None, "D"), (None, end, "E")]
    df = spark.createDataFrame(calls, "route_call_sk bigint, call_start_dtm timestamp_ntz, routing_queue_cd string")
    got = {r.routing_queue_cd: r for r in forecast.forecast_accuracy(df).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].calls == 0 and got["A"].hourly_forecast == pytest.approx([2.0] * 336)
    assert got["A"].rmse == pytest.approx(2.0) and got["A"].naive_rmse == pytest.approx(2.0)
    assert got["B"].calls == 1 and got["B"].hourly_forecast == [0.0] * 336
    assert got["B"].rmse == pytest.approx((1 / 336) ** 0.5)
    assert forecast.forecast_accuracy(df.limit(0)).count() == 0
