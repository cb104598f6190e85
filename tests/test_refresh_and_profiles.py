"""Stored parts that no change touches stay as they are, and kept profiles merge without their rows."""

import os

from pyspark.sql import functions as F

from lakegraph.model import INSURANCE_WITH_EVENTS
from lakegraph.operators import deliveries
from lakegraph.plans import delivery_jobs, profiles
from lakegraph.sources.store import TableStore
from lakegraph.sources.tables import read_source, read_sources


def _rows(df):
    return sorted(map(str, df.collect()))


def test_refreshed_tables_equal_a_full_load(spark, data_dir, scratch):
    source, model = os.path.join(data_dir, "odd"), INSURANCE_WITH_EVENTS
    store = TableStore(spark, f"{scratch}/s")
    delivery_jobs.incremental_refresh(spark, source, store=store)
    tables, changes = read_sources(spark, source, model=model), read_source(spark, source, "source_change")
    for t in model.tables:
        expected = deliveries.delivered(tables[t.name], changes, t, 4)
        assert _rows(store.read("silver", t.name).select(*expected.columns)) == _rows(expected), t.name
    again = TableStore(spark, f"{scratch}/s")  # as another session would open it
    policies = model.table("policies")
    assert delivery_jobs.refresh_table(again, policies, changes, 4, 16) == (0, 0)
    assert _rows(again.read("silver", "policies")) == _rows(store.read("silver", "policies"))


def test_only_parts_with_changed_keys_are_rewritten(spark, scratch):
    spec = INSURANCE_WITH_EVENTS.table("claim_payment")
    store = TableStore(spark, f"{scratch}/s")
    rows = spark.createDataFrame([(i, i % 7) for i in [*range(40), 3]], "payment_sk long, claim_sk long").withColumn("_part", delivery_jobs.key_part("payment_sk", 8))
    store.write_parts("silver", "claim_payment", rows)
    before = set(store.read("silver", "claim_payment").inputFiles())
    change = "delivery_no int, change_sk long, table_name string, change_cd string, column_name string, payment_sk long, claim_sk long"
    changes = spark.createDataFrame([(2, 1, "claim_payment", "WITHDRAW", None, 3, None), (2, 2, "claim_payment", "RELINK", "claim_sk", 3, 5),
                                     (2, 3, "claim_payment", "RELINK", None, 9, 5)], change)
    assert delivery_jobs.refresh_table(store, spec, changes, 2, 8) == (2, 0)
    parts = {r[0] for r in rows.where("payment_sk IN (3, 9)").select("_part").distinct().collect()}
    kept = before & set(store.read("silver", "claim_payment").inputFiles())
    assert kept == {f for f in before if not any(f"_part={p}/" in f for p in parts)} and kept
    everything = changes.limit(1).withColumn("payment_sk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(39).cast("long"))))
    delivery_jobs.refresh_table(store, spec, everything.withColumn("change_cd", F.lit("WITHDRAW")), 2, 8)
    left = store.read("silver", "claim_payment")
    assert left.count() == 0 and left.columns == ["payment_sk", "claim_sk"]
    assert not store.remove_old_versions("silver") and not any(os.path.exists(f.removeprefix("file:").replace("///", "/")) for f in before)


def test_profiles_merge_within_their_error(spark, data_dir, scratch):
    source, store = os.path.join(data_dir, "sf0.01"), TableStore(spark, f"{scratch}/s")
    got = {(r.table_name, r.column_name, r.load): r for r in profiles.load_profile_merge(spark, source, store).collect()}
    calls = read_source(spark, source, "route_call_details").withColumn("load", F.date_format("call_start_dtm", "yyyy-MM"))
    for load, rows in [("all", calls), ("2024-05", calls.where("load = '2024-05'"))]:
        exact = rows.agg(F.count("*"), *[F.count_distinct(c) for c in calls.columns[:-1]], *[F.count_if(F.col(c).isNull()) for c in calls.columns[:-1]]).first()
        width = len(calls.columns) - 1
        for i, c in enumerate(calls.columns[:-1]):
            r = got["route_call_details", c, load]
            assert r.row_count == exact[0] and r.null_count == exact[1 + width + i]
            assert abs(r.approx_distinct - exact[1 + i]) <= 0.05 * exact[1 + i]
    again = calls.where("load = '2024-05'").limit(10)
    profiles.keep_profiles(store, profiles.column_profiles(again, "route_call_details", "load"), ["route_call_details.2024-05"])
    new = {(r.table_name, r.column_name, r.load): r for r in profiles.merged_profiles(store).collect()}
    key = ("route_call_details", "channel_cd")
    assert new[*key, "2024-05"].row_count == 10 and new[*key, "2024-06"] == got[*key, "2024-06"]
    assert new[*key, "all"].row_count == got[*key, "all"].row_count - got[*key, "2024-05"].row_count + 10
