"""Streaming jobs over files that arrive over time, with restarts from the checkpoint."""

import os

from pyspark.sql import functions as F

from lakegraph.sources.store import TableStore
from lakegraph.streaming import jobs as S

COLS = ["agent_event_sk", "contact_id", "agent_sk", "route_call_sk", "event_type_cd", "event_start_dtm",
        "event_end_dtm", "event_duration_sec"]


def _land(spark, rows, folder, name):
    schema = S.INSURANCE.table("agent_event_details").schema
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _events(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "agent_event_details.parquet"))


def test_dedupe_keeps_first_arrival_across_restarts(spark, data_dir, scratch):
    import datetime as dt
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    t0 = dt.datetime(2024, 1, 1, 9, 0)
    first = [(1, "c1", 7000002, 10, "HANDLE", t0, None, 5), (2, "c2", 7000002, 10, "HOLD", t0, None, 1),
             (1, "c1-dup-in-file", 7000002, 10, "HANDLE", t0, None, 5)]
    _land(spark, first, land, "f1")
    store = TableStore(spark, os.path.join(scratch, "store"))
    cp = os.path.join(scratch, "cp")
    S.dedupe_events(spark, os.path.join(land, "*"), store, cp)
    # A late repeat of key 1 and a new key arrive after a restart.
    _land(spark, [(1, "late", 7000003, 11, "HANDLE", t0, None, 9), (3, "c3", 7000002, 12, "IVR", t0, None, 2)], land, "f2")
    S.dedupe_events(spark, os.path.join(land, "*"), TableStore(spark, os.path.join(scratch, "store")), cp)
    S.dedupe_events(spark, os.path.join(land, "*"), TableStore(spark, os.path.join(scratch, "store")), cp)
    out = {r.agent_event_sk: r.contact_id for r in TableStore(spark, os.path.join(scratch, "store")).read(
        "stream", "first_events").collect()}
    assert out == {1: "c1", 2: "c2", 3: "c3"}


def test_bronze_ingest_equals_source_whatever_the_batches(spark, data_dir, scratch):
    events = _events(spark, data_dir)
    land = os.path.join(scratch, "landing")
    parts = events.randomSplit([0.3, 0.3, 0.4], seed=7)
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(os.path.join(land, f"part{i}"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    S.ingest_to_bronze(spark, os.path.join(land, "*"), store, os.path.join(scratch, "cp"))
    S.ingest_to_bronze(spark, os.path.join(land, "*"), TableStore(spark, os.path.join(scratch, "store")),
                       os.path.join(scratch, "cp"))
    bronze = TableStore(spark, os.path.join(scratch, "store")).read("bronze", "agent_event_details")
    assert bronze.select(*COLS).exceptAll(events).count() == 0 and events.exceptAll(bronze.select(*COLS)).count() == 0


def test_quarantine_accounts_for_every_row(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    store = TableStore(spark, os.path.join(scratch, "store"))
    accepted = S.quarantine_events(spark, S.table_glob(src, "agent_event_details"),
                                   spark.read.parquet(os.path.join(src, "agents.parquet")), store, os.path.join(scratch, "cp"))
    quarantined = store.read("ops", "event_quarantine")
    total = _events(spark, data_dir).count()
    assert accepted.count() + quarantined.count() == total
    assert quarantined.where(F.size("failed_rules") == 0).count() == 0
    batches = store.read("ops", "event_quality_batches").agg(F.sum("read")).first()[0]
    assert batches == total


def test_graph_stream_equals_whole_table_edges(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    events = _events(spark, data_dir)
    land = os.path.join(scratch, "landing")
    for i, p in enumerate(events.randomSplit([0.5, 0.5], seed=3)):
        p.coalesce(1).write.parquet(os.path.join(land, f"part{i}"))
    out = S.graph_upsert_stream(spark, os.path.join(land, "*"), spark.read.parquet(os.path.join(src, "route_call_details.parquet")),
                                spark.read.parquet(os.path.join(src, "agents.parquet")),
                                TableStore(spark, os.path.join(scratch, "store")), os.path.join(scratch, "cp"))
    whole = S.stream_graph_upsert(spark, src)
    assert out.exceptAll(whole).count() == 0 and whole.exceptAll(out).count() == 0
    assert out.count() == out.distinct().count()


def test_many_files_take_few_batches_and_batch_sizes_change_nothing(spark, data_dir, scratch, monkeypatch):
    src, land = os.path.join(data_dir, "odd"), os.path.join(scratch, "landing")
    for table in ("agent_event_details", "route_call_details", "terminate_calls"):
        rows = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
        # Repeated rows in another file must not count again.
        rows.unionByName(rows.limit(20)).repartition(4).write.parquet(os.path.join(land, f"{table}.parquet"))
        folder = os.path.join(land, f"{table}.parquet")
        for i, name in enumerate(sorted(os.listdir(folder), reverse=True)):  # files of one moment have no order of arrival
            os.utime(os.path.join(folder, name), (1_700_000_000 + i,) * 2)
    events, calls, terms = (S.table_glob(land, t) for t in ("agent_event_details", "route_call_details", "terminate_calls"))
    agents, known = (spark.read.parquet(os.path.join(src, f"{t}.parquet")) for t in ("agents", "route_call_details"))
    jobs = {"agent_sessions": lambda *to: S.agent_sessions(spark, events, *to),
            "call_termination_join": lambda *to: S.call_termination_join(spark, calls, terms, *to),
            "call_volume_windows": lambda *to: S.call_volume_windows(spark, calls, *to),
            "graph_stream": lambda *to: S.graph_upsert_stream(spark, events, known, agents, *to),
            "event_quality": lambda *to: S.quarantine_events(spark, events, agents, *to),
            "event_dedupe": lambda *to: S.dedupe_events(spark, events, *to)}
    for name, job in jobs.items():
        results, stores = [], []
        for size in (1, 1 << 30):
            monkeypatch.setattr(S, "BATCH_BYTES", size)
            root = os.path.join(scratch, f"{name}-{size}")
            stores.append(TableStore(spark, root))
            results.append(job(stores[-1], os.path.join(root, "cp")))
        few, many = results[1], results[0]
        assert few.count() and few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty(), name
        batches = [len({c.stage for c in s.commits() if c.layer == "_stages"}) for s in stores]
        assert batches[0] >= 4 and batches[1] == 1, (name, batches)
    nodes = [TableStore(spark, os.path.join(scratch, f"graph_stream-{size}")).read("node", "AgentEventDetail") for size in (1, 1 << 30)]
    assert nodes[0].exceptAll(nodes[1]).isEmpty() and nodes[0].count() == nodes[1].select("id").distinct().count()
