"""Jobs that follow the sources through later deliveries: integrity trend, and the graph kept in step."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.model import INSURANCE_WITH_EVENTS, Model, TableSpec
from lakegraph.operators import deliveries as D
from lakegraph.operators import graph as G
from lakegraph.operators.integrity import split_by_parent, tagged_keyed_children, tagged_parents, union_all
from lakegraph.plans.layers import AUDIT_SCHEMA, layer_tables, row_counts
from lakegraph.plans.pipeline import EDGES, node_frame, write_edges
from lakegraph.sources.store import PART, TableStore, log_store, materialize, new_run_root, run_concurrently
from lakegraph.sources.tables import read_source, read_sources


def rule_report_trend(spark: SparkSession, source_dir: str, model: Model = INSURANCE_WITH_EVENTS) -> DataFrame:
    """The relationship profile of every delivery, with the change in unmatched children since the one before.

    The first delivery is counted in full. Counts per rule and key stay in storage, and each later
    delivery adjusts them by the rows that its changes name; no other row is read again. Each profile
    is appended to the kept report table.
    """
    tables, changes = read_sources(spark, source_dir, model=model), read_source(spark, source_dir, "source_change")
    store, logs, run_id, rules = TableStore(spark, new_run_root(spark, "rule_trend")), log_store(spark), uuid.uuid4().hex, model.relationships
    touched = D.touched_rows(tables, changes, model)
    counts, before = D.rule_counts(tables, model, rules), D.rule_counts(touched, model, rules)
    for number in [1, *D.delivery_numbers(changes)]:
        if number > 1:
            after = D.rule_counts(D.delivery(touched, changes, model, number), model, rules)
            counts, before = D.summed_counts([store.read("ops", "rule_counts"), D.counts_change(before, after)]), after
        store.write("ops", "rule_counts", counts, run_id)
        report = D.profile_of_counts(store.read("ops", "rule_counts"), rules)
        logs.append("ops", "rule_trend", report.select(F.lit(run_id).alias("run_id"), F.lit(number).alias("delivery_no"), "*"), run_id)
    kept = logs.read("ops", "rule_trend").where(F.col("run_id") == run_id).drop("run_id")
    earlier = F.lag("unmatched_children").over(Window.partitionBy("rel_type").orderBy("delivery_no"))
    return kept.withColumn("unmatched_change", F.col("unmatched_children") - earlier)


# ---------------------------------------------------------------- stored tables


def key_part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(parts)).cast("string")


def refresh_table(store: TableStore, spec: TableSpec, changes: DataFrame, number: int, parts: int, run_id: str = "") -> tuple[int, int]:
    """Apply one delivery's changes to a stored silver table: (rows withdrawn, rows relinked).

    Only parts that hold a changed key are read and written. Applying a delivery again changes nothing.
    """
    own = D.changed_keys(changes.where(F.col("delivery_no") == number), spec)
    touched = [r[0] for r in own.select(key_part("_key", parts)).distinct().collect()]
    if not touched:
        return 0, 0
    seen = Observation(f"refresh_{spec.name}_{uuid.uuid4().hex[:8]}")
    rows = D.with_changes(store.read_parts("silver", spec.name, touched), own, spec, number).observe(
        seen, F.count_if("_gone").alias("gone"), F.count_if(F.col("_relinked") & ~F.col("_gone")).alias("relinked"))
    kept = rows.where("NOT _gone").drop("_gone", "_relinked").withColumn(PART, key_part(spec.key, parts))
    store.write_parts("silver", spec.name, kept, touched, run_id, "silver")
    return seen.get["gone"], seen.get["relinked"]


def incremental_refresh(spark: SparkSession, source_dir: str, model: Model = INSURANCE_WITH_EVENTS, parts: int = 16,
                        store: TableStore | None = None) -> DataFrame:
    """Store the first delivery by key hash, then bring it up to date from each later delivery's changes alone.

    ``parts`` should grow with the tables, so that a part stays a few hundred megabytes.
    """
    tables, changes = read_sources(spark, source_dir, model=model), read_source(spark, source_dir, "source_change")
    store, logs, run_id = store or TableStore(spark, new_run_root(spark, "refresh")), log_store(spark), uuid.uuid4().hex
    run_concurrently(lambda t: store.write_parts("silver", t.name, tables[t.name].repartition(key_part(t.key, parts)).withColumn(
        PART, key_part(t.key, parts)), run_id=run_id), model.tables)
    names = [t.name for t in model.tables]
    count = lambda: {r.table_name: r.row_count for r in row_counts(layer_tables(store, "silver", names)).collect()}
    before, report = count(), []
    for number in D.delivery_numbers(changes):
        start = dt.datetime.now()
        moved = dict(zip(names, run_concurrently(lambda t: refresh_table(store, t, changes, number, parts, run_id), model.tables)))
        after = count()
        report += [(number, n, before[n], *moved[n], after[n]) for n in names]
        audit = [(run_id, f"refresh_{number}", n, start, dt.datetime.now(), "success", after[n]) for n in names]
        logs.append("ops", "load_audit", spark.createDataFrame(audit, AUDIT_SCHEMA), run_id)
        before = after
    return spark.createDataFrame(report, REFRESH_SCHEMA)


REFRESH_SCHEMA = "delivery_no int, table_name string, rows_before bigint, withdrawn bigint, relinked bigint, rows_after bigint"


# ---------------------------------------------------------------- the stored graph


def stored_pairs(rows: dict[str, DataFrame], parents: dict[str, DataFrame], model: Model, rules) -> DataFrame:
    """Distinct (rel, fk, pk) pairs of child rows whose parent exists.

    Both sides are stored first: a delivery is a union over all tables, each joined with its changes, and
    a plan that repeats one union for every branch of the other grows to thousands of scans.
    """
    sides = [(tagged_keyed_children(rows, model, rules).distinct(), "delivery-pairs"),
             (tagged_parents(parents, model, rules).withColumnRenamed("k", "fk"), "delivery-parents")]
    return split_by_parent(*run_concurrently(lambda side: materialize(*side), sides), ["rel", "fk"])


def upsert_delivery(store: TableStore, rows: dict[str, DataFrame], parents: dict[str, DataFrame], model: Model, rules,
                    number: int, run_id: str = "") -> None:
    """Add a delivery's nodes and edges to the stored graph, deleting nothing.

    ``rows`` need only hold what is new or changed; ``parents`` are the delivery's whole tables. Every
    delivery is appended under its number, and readers take the latest row of a node.
    """
    edges = stored_pairs(rows, parents, model, rules)
    frames = [("node", t.label, node_frame(rows[t.name], t.label, t.key).withColumn("delivery_no", F.lit(number))) for t in model.tables]
    run_concurrently(lambda w: store.append(*w, run_id, "graph"), [*frames, ("edge", EDGES, G.labelled(edges, model, rules))])


def remove_stale(store: TableStore, latest: dict[str, DataFrame], model: Model, rules, run_id: str = "") -> DataFrame:
    """Rewrite the stored graph without the nodes and edges that the latest delivery lacks, and return these.

    Works by comparing what is stored with the delivery, so it needs no record of what was deleted.
    """
    live = materialize(G.node_ids(latest, model), "live-nodes")
    current = G.labelled(stored_pairs(latest, latest, model, rules), model, rules).withColumn("live", F.lit(True))
    edges = materialize(store.read("edge", EDGES).distinct().join(current, G.EDGE_COLUMNS, "left"), "live-edges")
    names = F.create_map(*[F.lit(x) for t in model.tables for x in (t.label, t.name)])
    stored = union_all([store.read("node", t.label).select("label", "id") for t in model.tables]).distinct()
    removed = stored.join(live, ["label", "id"], "left_anti").select(
        F.lit("node").alias("kind"), names[F.col("label")].alias("name"), F.col("id").alias("source_id"), F.lit(None).cast("string").alias("target_id"))
    cut = edges.where("live IS NULL").select(
        F.lit("edge").alias("kind"), F.col("rel_type").alias("name"), F.col("src_id").alias("source_id"), F.col("dst_id").alias("target_id"))
    store.write("ops", "removed_elements", removed.unionByName(cut), run_id)

    def clean(t) -> None:
        nodes = G.pick_one_per_key(store.read("node", t.label), "id", ["delivery_no"]).drop("delivery_no")
        store.write("node", t.label, nodes.join(live.where(F.col("label") == t.label).select("id"), "id", "left_semi"), run_id, "graph")

    kept = edges.where("live").select(*G.EDGE_COLUMNS)
    run_concurrently(lambda step: step(), [lambda t=t: clean(t) for t in model.tables] + [lambda: write_edges(store, kept, run_id)])
    return store.read("ops", "removed_elements")


def graph_stale_cleanup(spark: SparkSession, source_dir: str, model: Model = INSURANCE_WITH_EVENTS,
                        store: TableStore | None = None) -> DataFrame:
    """Upsert every delivery into the graph in turn, then remove what the latest one no longer holds."""
    tables, changes = read_sources(spark, source_dir, model=model), read_source(spark, source_dir, "source_change")
    store, rules = store or TableStore(spark, new_run_root(spark, "stale_cleanup")), model.one_to_many()
    touched, latest = D.touched_rows(tables, changes, model), tables
    upsert_delivery(store, tables, tables, model, rules, 1)
    for number in D.delivery_numbers(changes):
        latest = D.delivery(tables, changes, model, number)
        upsert_delivery(store, D.delivery(touched, changes, model, number), latest, model, rules, number)
    return remove_stale(store, latest, model, rules)
