"""Marks of the quality rules, and that large tables don't pass through the driver for them."""

import os

from lakegraph.model import INSURANCE
from lakegraph.operators import quality as Q


def test_marks_of_repeated_and_orphan_rows_without_broadcast_of_rows_or_keys(spark, scratch):
    spec = INSURANCE.table("claim_payment")
    rows = [(1, 10), (1, 10), (2, 10), (2, 11), (3, 99), (4, None), (5, 10)]
    some = spark.createDataFrame(rows, f"{spec.key} long, claim_sk long")
    some.coalesce(1).write.parquet(os.path.join(scratch, "payments"))
    spark.range(10, 12).withColumnRenamed("id", "k").write.parquet(os.path.join(scratch, "claims"))
    rules = Q.RuleSet(spec, (spec.key,), foreign_keys=(("claim_sk", spark.read.parquet(os.path.join(scratch, "claims")), "REF"),))
    marked = Q.mark_rows(Q.with_row_id(spark.read.parquet(os.path.join(scratch, "payments"))), rules)
    found = sorted((r[spec.key], r._dup or "", r.disposition) for r in marked.collect())
    assert found == [(1, "", "accepted"), (1, "copy", "rejected"), (2, "differing", "quarantined"), (2, "differing", "quarantined"),
                     (3, "", "flagged"), (4, "", "accepted"), (5, "", "accepted")]
    # The one broadcast left is that of foreign keys without a parent.
    assert marked._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") <= 1


def test_drift_report_needs_no_python_on_executors(spark):
    rows = [("party", "nick \"name\"", "added", None, "string", False), ("party", "party_bk", "missing", "string", None, False)]
    frame = Q.drift_frame(spark, rows)
    assert [tuple(r) for r in frame.collect()] == rows and frame.columns == [
        "table_name", "column_name", "change", "registered_type", "actual_type", "allowed"]
    assert "ExistingRDD" not in frame._jdf.queryExecution().executedPlan().toString()
    assert Q.drift_frame(spark, []).isEmpty()
