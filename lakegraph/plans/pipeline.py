"""Graph loads and the end-to-end raw → bronze → silver → graph flow.

The graph is kept as Spark tables in a ``TableStore``: layer ``node`` holds one table per
label (label, id, normalised properties), layer ``edge`` one table ``edges`` holding every
edge type, partitioned by ``rel_type`` so a read of one type prunes the others. Every
relationship rule is validated before the first graph write; a failed one-to-one gate
stores its report and writes no node or edge table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.model import INSURANCE, Model
from lakegraph.operators import graph as G
from lakegraph.operators import integrity as I
from lakegraph.plans import layers as L
from lakegraph.sources.store import TableStore, run_concurrently

REPORT_COLUMNS = ["rel_type", "cardinality", "invalid_keys", "unmatched_children", "missing_children",
                  "duplicate_parent_refs", "edges", "passed"]


def node_frame(df: DataFrame, label: str, key: str) -> DataFrame:
    """One node per distinct non-null key; a repeated id keeps its greatest row in a fixed total order."""
    nodes = G.project_nodes(df, label, key)
    props = [c for c in nodes.columns if c not in ("label", "id")]
    return G.pick_one_per_key(nodes, "id", props)


EDGES = "edges"


def edge_frame(tables: dict[str, DataFrame], model: Model, rules) -> DataFrame:
    """All edges of the given rules, from one plan shared by the rules."""
    return G.fk_edges(tables, model, rules)


def write_edges(store: TableStore, edges: DataFrame, run_id: str = "") -> None:
    store.write("edge", EDGES, edges, run_id, "graph", partition_by=["rel_type"])


def validate_rules(store: TableStore, tables: dict[str, DataFrame], model: Model, rules, run_id: str = "") -> DataFrame:
    """Profile every rule in one plan, store the report, and return it as stored."""
    report = I.relationship_profile(tables, model, rules).select(*REPORT_COLUMNS)
    store.write("ops", "rule_report", report, run_id, "graph")
    return store.read("ops", "rule_report")


def build_graph(spark: SparkSession, store: TableStore, tables: dict[str, DataFrame], model: Model = INSURANCE,
                rules=None, run_id: str = "", skip_done: bool = False) -> DataFrame:
    """Validate all rules, then write one node table per label and one edge table per type.

    Raises ``GateError`` (after storing the rule report) when any rule fails; nothing of
    the graph is written then. Returns the stored rule report.
    """
    rules = model.relationships if rules is None else rules
    report = validate_rules(store, tables, model, rules, run_id)
    I.enforce_gate(report)
    done = store.completed(run_id) if skip_done else set()
    writes = ([("node", t.label, node_frame(tables[t.name], t.label, t.key)) for t in model.tables]
              + [("edge", EDGES, edge_frame(tables, model, rules))])

    def write(w):
        if w[0] == "edge":
            write_edges(store, w[2], run_id)
        else:
            store.write(w[0], w[1], w[2], run_id, "graph")

    run_concurrently(write, [w for w in writes if (w[0], w[1]) not in done])
    return report


def upsert_graph(spark: SparkSession, store: TableStore, tables: dict[str, DataFrame], model: Model = INSURANCE,
                 rules=None, run_id: str = "") -> DataFrame:
    """Merge sources into the stored graph: upsert nodes by id, add missing edges, delete nothing.

    Every rule is checked first. Each next table is written as a new version, so the
    previous graph stays readable until it is complete. Returns, per table and per rule,
    what was submitted and what is stored afterwards. Rerunning changes nothing.
    """
    rules = model.one_to_many() if rules is None else rules
    report = I.relationship_profile(tables, model, rules)
    I.enforce_gate(report)

    def next_nodes(t):
        batch = node_frame(tables[t.name], t.label, t.key)
        if store.exists("node", t.label):
            return G.upsert_nodes(store.read("node", t.label), batch, "id").drop("outcome")
        return batch

    def next_edges():
        batch = edge_frame(tables, model, rules)
        if store.exists("edge", EDGES):
            return G.merge_edges(store.read("edge", EDGES).select(*G.EDGE_COLUMNS), batch).drop("origin")
        return batch

    writes = ([("node", t.label, next_nodes(t)) for t in model.tables] + [("edge", EDGES, next_edges())])

    def write(w):
        if w[0] == "edge":
            write_edges(store, w[2], run_id)
        else:
            store.write(w[0], w[1], w[2], run_id, "graph")

    run_concurrently(write, writes)
    sub = I.union_all(
        [tables[t.name].agg(F.count_if(F.col(t.key).isNotNull()).cast("bigint").alias("submitted"))
         .select(F.lit("node").alias("kind"), F.lit(t.name).alias("name"), "submitted") for t in model.tables]
        + [report.select(F.lit("edge").alias("kind"), F.col("rel_type").alias("name"), F.col("edges").alias("submitted"))])
    stored = I.union_all(
        [store.read("node", t.label).agg(F.count(F.lit(1)).cast("bigint").alias("stored"))
         .select(F.lit("node").alias("kind"), F.lit(t.name).alias("name"), "stored") for t in model.tables]
        + [edge_counts(store, rules).select(F.lit("edge").alias("kind"), F.col("rel_type").alias("name"),
                                            F.col("rows").alias("stored"))])
    return sub.join(stored, ["kind", "name"]).select("kind", "name", "submitted", "stored")


def edge_counts(store: TableStore, rules) -> DataFrame:
    """Stored edges per type, listing every rule's type (zero when it has none)."""
    spark = store.spark
    types = spark.createDataFrame([(r.rel_type,) for r in rules], "rel_type string")
    if not store.exists("edge", EDGES):
        return types.select("rel_type", F.lit(0).cast("bigint").alias("rows"))
    counts = store.read("edge", EDGES).groupBy("rel_type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return types.join(counts, "rel_type", "left").select("rel_type", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))


def stored_graph_tables(store: TableStore, model: Model = INSURANCE, rules=None) -> dict[str, DataFrame]:
    """Stored node tables by label and the stored edge table."""
    out = {f"node:{t.label}": store.read("node", t.label) for t in model.tables if store.exists("node", t.label)}
    if store.exists("edge", EDGES):
        out[f"edge:{EDGES}"] = store.read("edge", EDGES)
    return out


class PipelineError(RuntimeError):
    """A stage failed; ``summary`` holds every stage's outcome."""

    def __init__(self, summary: list[tuple], cause: Exception):
        self.summary = summary
        self.cause = cause
        super().__init__(f"pipeline stopped: {cause}")


STAGE_SCHEMA = "stage string, status string, tables int, rows bigint"


def run_medallion(spark: SparkSession, store: TableStore, sources: list[L.Source], model: Model = INSURANCE,
                  rules=None, run_id: str | None = None, resume: bool = False) -> list[tuple]:
    """Raw sources → bronze (replace) → silver (plain copy) → graph (gated).

    A stage runs only if the one before succeeded; completed writes are not undone. With
    ``resume``, a rerun under the same ``run_id`` skips tables and stages that run already
    committed and redoes the rest, reaching the state of one uninterrupted run. Raises
    ``PipelineError`` carrying the per-stage summary when a stage fails.
    """
    run_id = run_id or uuid.uuid4().hex
    names = [s.table for s in sources]
    summary: list[tuple] = []
    done = store.completed(run_id) if resume else set()

    def stage(name: str, fn) -> bool:
        if ("_stages", name) in done:
            summary.append((name, "success", None, None))
            return True
        try:
            tables, rows = fn()
        except Exception as e:
            summary.append((name, "failed", 0, 0))
            for later in ("bronze", "silver", "graph")[len(summary):]:
                summary.append((later, "skipped", 0, 0))
            raise PipelineError(summary, e) from e
        store.mark(name, run_id, name)
        summary.append((name, "success", tables, rows))
        return True

    def bronze():
        st = L.load_bronze(spark, store, sources, run_id, skip_done=resume, model=model)
        return len(names), sum(s["rows_written"] for s in st) if st else None

    def silver():
        L.promote_copy(spark, store, names, run_id, skip_done=resume)
        return len(names), None

    def graph():
        tables = L.layer_tables(store, "silver", names)
        build_graph(spark, store, tables, model, rules, run_id, skip_done=resume)
        return None, None

    stage("bronze", bronze)
    stage("silver", silver)
    stage("graph", graph)
    return summary


def stage_counts(store: TableStore, names: list[str], model: Model = INSURANCE, rules=None) -> DataFrame:
    """Tables and rows written per stage, counted from the stored tables."""
    rules = model.relationships if rules is None else rules
    parts = []
    for layer in ("bronze", "silver"):
        frames = {n: store.read(layer, n) for n in names if store.exists(layer, n)}
        if frames:
            parts.append(L.row_counts(frames).select(F.lit(layer).alias("stage"), "row_count"))
    graph = stored_graph_tables(store, model, rules)
    if graph:
        parts.append(L.row_counts(graph).select(F.lit("graph").alias("stage"), "row_count"))
    if not parts:
        return store.spark.createDataFrame([], "stage string, tables int, rows bigint")
    return I.union_all(parts).groupBy("stage").agg(
        F.count(F.lit(1)).cast("int").alias("tables"), F.sum("row_count").cast("bigint").alias("rows"))


def stored_table_rows(store: TableStore, names: list[str], model: Model = INSURANCE, rules=None) -> DataFrame:
    """Rows of every stored table: bronze and silver by table, nodes by label, edges by type."""
    rules = model.relationships if rules is None else rules
    parts = []
    for layer in ("bronze", "silver"):
        frames = {n: store.read(layer, n) for n in names if store.exists(layer, n)}
        if frames:
            parts.append(L.row_counts(frames).select(F.lit(layer).alias("layer"), F.col("table_name").alias("name"),
                                                     F.col("row_count").alias("rows")))
    for t in model.tables:
        if store.exists("node", t.label):
            parts.append(store.read("node", t.label).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit("node").alias("layer"), F.lit(t.label).alias("name"), "rows"))
    if store.exists("edge", EDGES):
        parts.append(edge_counts(store, rules).select(F.lit("edge").alias("layer"), F.col("rel_type").alias("name"), "rows"))
    return I.union_all(parts)
