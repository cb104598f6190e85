"""Stops inside a stream batch, odd files, raw text and exact boundaries."""

import datetime as dt
import os

import pytest

from lakegraph.functions.columns import amount_text_ok
from lakegraph.model import INSURANCE
from lakegraph.operators import analytics
from lakegraph.plans import layers
from lakegraph.sources.store import TableStore
from lakegraph.streaming import jobs as S

T0 = dt.datetime(2024, 1, 1, 9, 0)
EVENTS = [(1, "c1", 7000002, 10, "HANDLE", T0, None, 5), (None, "c2", 7000002, 10, "HOLD", T0, None, 1),
          (3, "c3", None, 11, "HOLD", T0, None, 1)]


class StoppedStore(TableStore):
    """A store whose process ends right after a given number of commits."""

    left = 0

    def _commit(self, *args):
        super()._commit(*args)
        self.left -= 1
        if self.left == 0:
            raise InterruptedError("stopped for the test")


@pytest.mark.parametrize("after", [1, 2, 3])
def test_quarantine_stream_stopped_after_any_write_ends_as_if_uninterrupted(spark, scratch, after):
    land, root, cp = (os.path.join(scratch, n) for n in ("landing", "store", "cp"))
    spark.createDataFrame(EVENTS, INSURANCE.table("agent_event_details").schema).coalesce(1).write.parquet(land)
    agents = spark.createDataFrame([(7000002,)], "agent_sk long")
    store = StoppedStore(spark, root)
    store.left = after
    with pytest.raises(Exception):
        S.quarantine_events(spark, land, agents, store, cp)
    S.quarantine_events(spark, land, agents, TableStore(spark, root), cp)
    end = TableStore(spark, root)
    counts = [end.read(*t).count() for t in (("stream", "accepted_events"), ("ops", "event_quarantine"), ("ops", "event_quality_batches"))]
    assert counts == [1, 2, 1]


def test_retyped_stream_file_is_rejected_and_later_files_load(spark, scratch):
    schema = INSURANCE.table("agent_event_details").schema
    land = os.path.join(scratch, "landing")
    rows = spark.createDataFrame(EVENTS, schema).coalesce(1)
    rows.withColumn("event_duration_sec", rows.event_duration_sec.cast("string")).write.parquet(os.path.join(land, "a"))
    rows.write.parquet(os.path.join(land, "b"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    S.ingest_to_bronze(spark, os.path.join(land, "*"), store, os.path.join(scratch, "cp"))
    assert store.read("bronze", "agent_event_details").count() == 3
    assert store.read("ops", "agent_event_details_rejected_files").count() == 1


def test_csv_text_reaches_bronze_unchanged(spark, scratch):
    spec = INSURANCE.table("fact_claim")
    values = {"claim_sk": "7", "claimed_amt": "n/a", "loss_dt": "31/12/2023"}
    with open(os.path.join(scratch, "claims.csv"), "w") as f:
        f.write(",".join(spec.column_names) + "\n" + ",".join(values.get(c, "") for c in spec.column_names) + "\n")
    row = layers.read_raw(spark, layers.Source("fact_claim", os.path.join(scratch, "claims.csv"), "csv")).first()
    assert {c: row[c] for c in values} == values


def test_amounts_calls_requests_and_payments_at_their_boundaries(spark):
    amounts = spark.createDataFrame([("12.50",), ("12.50\n",)], "a string")
    assert [r[0] for r in amounts.select(amount_text_ok("a")).collect()] == [True, False]
    week = dt.timedelta(days=7)
    calls = spark.createDataFrame([(1, 5, T0), (2, 5, T0 + week), (3, 6, T0), (4, 6, T0 + week + dt.timedelta(microseconds=400_000))],
                                  "route_call_sk long, customer_sk long, call_start_dtm timestamp_ntz")
    assert [r.route_call_sk for r in analytics.repeat_callers(calls).collect()] == [2]
    opened = spark.createDataFrame([(1, "OPEN", "CLAIM", None, None)], "service_request_sk long, request_status_cd string, "
                                   "request_type_cd string, closed_dtm timestamp_ntz, resolution_hrs int")
    assert analytics.request_resolution(opened).first().within_48h is None
