"""Erasing customers from every stored table and the graph.

Which tables are concerned follows from their columns, so layers, quarantines, node tables and edges
are treated alike: rows that carry an erased business key go, edges of an erased party's node go, and
elsewhere references to an erased party become null. Versions of tables from before the erasure are
deleted from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakegraph.model import INSURANCE, Model
from lakegraph.plans import layers as L
from lakegraph.plans import pipeline as P
from lakegraph.plans.quality_jobs import claim_rules, promote_with_rules
from lakegraph.operators.quality import with_row_id
from lakegraph.sources.store import TableStore, log_store, new_run_root, run_concurrently
from lakegraph.sources.tables import read_source, source_path

REFERENCES = ("party_sk", "customer_sk")
PARTY = "Party"
TABLES = ("party", "policies", "service_request", "fact_service_request", "fact_claim", "claim_correction",
          "route_call_details", "source_change")
REPORT = "layer string, table_name string, rows_before bigint, rows_deleted bigint, keys_cleared bigint, remaining bigint"


class ErasureError(RuntimeError):
    pass


def marked_for_erasure(rows: DataFrame, requests: DataFrame, erased: DataFrame) -> DataFrame | None:
    """rows with ``_gone`` and ``_cleared``, references to erased parties nulled; None if the table names no parties.

    ``requests`` holds distinct party_bk, ``erased`` the distinct party_sk (``k``) behind them.
    """
    names, columns = set(rows.columns), rows.columns
    no = F.lit(False)
    if "party_bk" in names:
        asked = requests.select(F.col("party_bk").alias("_bk"))
        return rows.join(asked, F.col("party_bk") == F.col("_bk"), "left").select(
            *columns, F.col("_bk").isNotNull().alias("_gone"), no.alias("_cleared"))
    if {"src_label", "dst_label"} <= names:
        gone = no
        for end in ("src", "dst"):
            key = erased.select(F.col("k").cast("string").alias(f"_{end}"))
            rows = rows.join(key, (F.col(f"{end}_label") == PARTY) & (F.col(f"{end}_id") == F.col(f"_{end}")), "left")
            gone = gone | F.col(f"_{end}").isNotNull()
        return rows.select(*columns, gone.alias("_gone"), no.alias("_cleared"))
    references = [c for c in REFERENCES if c in names]
    if not references:
        return None
    cleared = no
    for c in references:
        rows = rows.join(erased.select(F.col("k").alias(f"_{c}")), F.col(c) == F.col(f"_{c}"), "left")
        cleared = cleared | F.col(f"_{c}").isNotNull()
    kept = [F.when(F.col(f"_{c}").isNull(), F.col(c)).alias(c) if c in references else F.col(c) for c in columns]
    return rows.select(*kept, no.alias("_gone"), cleared.alias("_cleared"))


def erase_parties(store: TableStore, requests: DataFrame, logs: TableStore) -> DataFrame:
    """Erase all parties whose ``party_bk`` is requested, in every table of the store; one report row per table.

    Business keys compare exactly. ``remaining`` is counted from the tables as stored afterwards. Each
    request and its completion are logged under a random number, without any data of the party.
    Raises ``ErasureError`` if a reference is left, or if older versions written by other runs still
    hold erased rows; these have to be removed by whoever keeps the storage. Erasing again changes nothing.
    """
    spark, run_id = store.spark, uuid.uuid4().hex
    stored = store.tables()
    parties = [store.read(*t).select("party_bk", "party_sk") for t in stored if {"party_bk", "party_sk"} <= set(store.read(*t).columns)]
    store.write("erasure", "requests", requests.select("party_bk").where("party_bk IS NOT NULL").distinct(), run_id)
    asked = store.read("erasure", "requests")
    keys = L.union_all(parties).join(asked, "party_bk", "left_semi").select(F.col("party_sk").alias("k")).where("k IS NOT NULL").distinct()
    store.write("erasure", "keys", keys, run_id)
    erased = store.read("erasure", "keys")
    log = asked.select(F.lit(run_id).alias("run_id"), F.expr("uuid()").alias("request"), F.lit("requested").alias("status"), F.localtimestamp().alias("at"))
    logs.append("ops", "erasure_requests", log, run_id)

    def erase(table: tuple[str, str]) -> tuple | None:
        marked = marked_for_erasure(store.read(*table), asked, erased)
        if marked is None:
            return None
        seen = Observation(f"erased_{uuid.uuid4().hex[:8]}")
        counted = marked.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("_gone").alias("gone"), F.count_if("_cleared").alias("cleared"))
        store.write(*table, counted.where("NOT _gone").drop("_gone", "_cleared"), run_id, "erasure",
                    ["rel_type"] if table == ("edge", P.EDGES) else None)
        left = marked_for_erasure(store.read(*table), asked, erased).where("_gone OR _cleared").count()
        return (*table, seen.get["rows"], seen.get["gone"], seen.get["cleared"], left)

    rows = [r for r in run_concurrently(erase, stored) if r]
    if any(r[-1] for r in rows):
        raise ErasureError("references to erased parties are left in: " + ", ".join(f"{r[0]}.{r[1]}" for r in rows if r[-1]))
    for name in ("requests", "keys"):
        store.drop("erasure", name, run_id)
    older = store.remove_old_versions()
    if older:
        raise ErasureError("older versions written by other runs may hold erased rows: " + ", ".join(older))
    done = logs.read("ops", "erasure_requests").where(F.col("run_id") == run_id).select(
        "run_id", "request", F.lit("completed").alias("status"), F.localtimestamp().alias("at"))
    logs.append("ops", "erasure_requests", done, run_id)
    return spark.createDataFrame(rows, REPORT)


def load_parties_and_references(spark: SparkSession, source_dir: str, store: TableStore, model: Model = INSURANCE) -> None:
    """All tables that name parties, in bronze and silver, rejected claims in quarantine, and the graph of them."""
    L.load_bronze(spark, store, [L.Source(t, source_path(source_dir, t)) for t in TABLES])
    L.promote_copy(spark, store, [t for t in TABLES if t != "fact_claim"])
    promote_with_rules(store, with_row_id(store.read("bronze", "fact_claim")), claim_rules(read_source(spark, source_dir, "policies")), log=False)
    part = Model(tuple(t for t in model.tables if t.name in TABLES),
                 tuple(r for r in model.one_to_many() if r.parent in TABLES and r.child in TABLES))
    P.upsert_graph(spark, store, L.layer_tables(store, "bronze", [t.name for t in part.tables]), part)


def party_erasure(spark: SparkSession, source_dir: str, requests: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Load everything that names parties, erase the requested ones everywhere, and report on the raw tables."""
    store = store or TableStore(spark, new_run_root(spark, "party_erasure"))
    load_parties_and_references(spark, source_dir, store)
    return erase_parties(store, requests, log_store(spark)).where("layer = 'bronze'").drop("layer")
