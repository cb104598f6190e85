"""Loading a delivery of CSV folders behind a schema gate: raw text to bronze, declared types to silver.

Each table is judged by its header before anything is written. A table that lacks a declared column,
or has one that nobody approved, is rejected; what was stored for it before stays as it is.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.model import INSURANCE, Column, Model, TableSpec
from lakegraph.operators import quality as Q
from lakegraph.plans.layers import AUDIT_SCHEMA, write_counted
from lakegraph.sources.store import TableStore, run_concurrently
from lakegraph.sources.tables import EXACT_CSV, read_csv

DECISION_SCHEMA = "table_name string, decision string, drift array<string>, bronze_rows bigint, unparsed bigint"


def header_drift(header: list[str], spec: TableSpec, approved: set[str]) -> list[tuple]:
    """Columns missing from or added to the declared ones, as rows of a drift report; case counts, order doesn't."""
    declared = {f.name: f.dataType for f in spec.schema}
    seen = T.StructType([T.StructField(c, declared.get(c, T.StringType())) for c in header])
    return [r for r in Q.schema_drift(seen, spec.schema, spec.name, approved) if r[2] in ("added", "missing")]


def load_csv_table(spark: SparkSession, store: TableStore, folder: str, spec: TableSpec, approved: set[str],
                   run_id: str) -> tuple[tuple, list[tuple]]:
    """Load one folder if its header passes: (decision row, drift rows).

    The first file's header decides; a file whose header differs from it fails the load. Silver is
    typed from bronze as stored. ``unparsed`` counts the values that no declared type could hold.
    """
    header = spark.read.option("header", True).options(**EXACT_CSV).option("escape", '"').csv(folder).columns
    report = header_drift(header, spec, approved)
    drift = sorted(r[1] for r in report)
    if any(not allowed for *_, allowed in report):
        return (spec.name, "rejected", drift, None, None), report
    texts = TableSpec(spec.name, spec.label, tuple(Column(c, T.StringType()) for c in header))
    rows = write_counted(store, "bronze", spec.name, read_csv(spark, folder, texts, multiline=True, options=EXACT_CSV), run_id, "bronze")
    raw = store.read("bronze", spec.name)
    lost = sum((F.col(c).isNotNull() & Q.typed_value(F.col(c), spec.column(c).dtype, T.StringType()).isNull()).cast("long")
               for c in spec.column_names)
    seen = Observation(f"unparsed_{spec.name}_{uuid.uuid4().hex[:8]}")
    store.write("silver", spec.name, Q.to_declared_types(raw.observe(seen, F.coalesce(F.sum(lost), F.lit(0)).alias("n")), spec), run_id, "silver")
    return (spec.name, "loaded", drift, rows, int(seen.get["n"])), report


def load_csv_delivery(spark: SparkSession, store: TableStore, logs: TableStore, folders: dict[str, str],
                      approved: dict[str, set[str]] | None = None, model: Model = INSURANCE, run_id: str | None = None) -> DataFrame:
    """Load CSV folders by table name; one decision per table.

    ``logs`` gets the drift report and one audit record per table, also when a load fails. The first
    failure is raised after all tables have been tried.
    """
    run_id, approved = run_id or uuid.uuid4().hex, approved or {}

    def load(name: str):
        start = dt.datetime.now()
        try:
            decision, report = load_csv_table(spark, store, folders[name], model.table(name), approved.get(name, set()), run_id)
            return decision, report, (run_id, "csv_load", name, start, dt.datetime.now(), decision[1], decision[3] or 0), None
        except Exception as error:  # unreadable files or differing headers
            return None, [], (run_id, "csv_load", name, start, dt.datetime.now(), "failed", 0), error

    loads = run_concurrently(load, folders)
    drift = spark.createDataFrame([r for _, report, _, _ in loads for r in report], Q.DRIFT_SCHEMA)
    logs.append("ops", "schema_drift", drift.withColumn("run_id", F.lit(run_id)), run_id)
    logs.append("ops", "load_audit", spark.createDataFrame([a for _, _, a, _ in loads], AUDIT_SCHEMA), run_id)
    for *_, error in loads:
        if error is not None:
            raise error
    return spark.createDataFrame([d for d, *_ in loads], DECISION_SCHEMA)
