"""CSV deliveries: texts survive exactly, drifted headers keep out, and logs outlive a session."""

import os
import subprocess
import sys

import pytest

from lakegraph.model import INSURANCE
from lakegraph.plans import csv_loads, layers
from lakegraph.sources.store import TableStore
from lakegraph.sources.tables import EXACT_CSV_WRITE

CLAIM = {c: None for c in INSURANCE.table("fact_claim").column_names}


def _deliver(spark, folder, name, rows, drop=(), **more):
    """A CSV folder of made-up rows."""
    columns = [c for c in INSURANCE.table(name).column_names if c not in drop] + list(more)
    data = [tuple((r | more).get(c) for c in columns) for r in rows]
    spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in columns)).write.options(**EXACT_CSV_WRITE).csv(folder)
    return folder


def test_texts_arrive_unchanged_and_types_are_strict(spark, scratch):
    rows = [CLAIM | {"claim_sk": "1", "claim_number": 'a "b"\r\nc,', "loss_dt": "2024-02-30", "claimed_amt": "1,234.56"},
            CLAIM | {"claim_sk": "2", "claim_number": "", "loss_dt": "2024-02-29", "claimed_amt": "-1.5"},
            CLAIM | {"claim_sk": "3", "claim_number": " pad ", "closed_dt": " 2024-01-01", "settlement_amt": "12345678901234567"}]
    store, logs = TableStore(spark, f"{scratch}/s"), TableStore(spark, f"{scratch}/l")
    folder = _deliver(spark, f"{scratch}/in", "fact_claim", rows)
    report = csv_loads.load_csv_delivery(spark, store, logs, {"fact_claim": folder}).first()
    assert tuple(report) == ("fact_claim", "loaded", [], 3, 4)
    bronze = {r.claim_sk: r for r in store.read("bronze", "fact_claim").collect()}
    assert [bronze[r["claim_sk"]].asDict() for r in rows] == rows
    silver = {r.claim_sk: r for r in store.read("silver", "fact_claim").collect()}
    assert (silver[1].loss_dt, silver[1].claimed_amt, str(silver[2].loss_dt), float(silver[2].claimed_amt)) == (None, None, "2024-02-29", -1.5)
    plain = layers.read_raw(spark, layers.Source("fact_claim", folder, "csv"))
    assert sorted(map(str, plain.collect())) == sorted(map(str, bronze.values()))


SESSION = """
import sys
from pyspark.sql import SparkSession
from lakegraph.sources.store import logged, log_store
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
logged(spark, "runs", spark.range(2), sys.argv[2])
print("ROWS", log_store(spark).read("ops", "runs").count())
"""


def test_logs_outlive_a_session(scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(csv_loads.__file__)))
    env = os.environ | {"PYTHONPATH": os.path.dirname(root)}
    counts = [subprocess.run([sys.executable, "-c", SESSION, scratch, run], env=env, capture_output=True, text=True).stdout.split()[-1]
              for run in ("first", "second")]
    assert counts == ["2", "4"]
