"""Relational-to-graph projection, kept as Spark tables.

A node is (label, id) plus its row's columns as properties; an edge is
(rel_type, src_label, src_id, dst_label, dst_id). Ids are integral keys written as
decimal text, from one expression for nodes and edges alike, so an edge always names
ids that node tables use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.functions import id_text, iso_date_text, iso_timestamp_text, property_name
from lakegraph.model import Model, Relationship
from lakegraph.operators.integrity import (keyed_children, parent_keys, rule_lookup, split_by_parent,
                                          tagged_keyed_children, tagged_parents, union_all)

EDGE_COLUMNS = ["rel_type", "src_label", "src_id", "dst_label", "dst_id"]


# ---------------------------------------------------------------- property names and values


def property_names(columns: list[str], table: str = "") -> list[str]:
    """Normalised property names; raises on a name that normalises to nothing or on a collision."""
    out, seen = [], {}
    for c in columns:
        p = property_name(c)
        if not p:
            raise ValueError(f"{table}: column {c!r} normalises to an empty property name")
        if p in seen:
            raise ValueError(f"{table}: columns {seen[p]!r} and {c!r} both normalise to {p!r}")
        seen[p] = c
        out.append(p)
    return out


def normalized_value(c: Column, dtype: T.DataType) -> Column:
    """Graph-ready value: dates and timestamps as ISO text, decimals as doubles, arrays element-wise."""
    if isinstance(dtype, T.DateType):
        return iso_date_text(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_timestamp_text(c)
    if isinstance(dtype, T.DecimalType):
        return c.cast("double")
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: normalized_value(e, dtype.elementType))
    return c


def normalize_values(df: DataFrame) -> DataFrame:
    """Same columns and rows, each value converted for the graph by its Spark type."""
    return df.select([normalized_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def project_nodes(df: DataFrame, label: str, key: str) -> DataFrame:
    """Keyed rows as nodes: label, string id, then every column as a normalised property.

    Rows with a null key give no node. Repeated rows and keys are kept; choosing among
    them is the upsert's task. Fails when the key column is absent.
    """
    if key not in df.columns:
        raise ValueError(f"{label}: key column {key!r} is missing")
    names = property_names(df.columns, label)
    props = [
        normalized_value(F.col(f"`{f.name}`"), f.dataType).alias(p) for f, p in zip(df.schema.fields, names)
    ]
    if "id" in names and names[df.columns.index(key)] != "id":
        raise ValueError(f"{label}: a column normalises to 'id', which the node id would overwrite")
    if "label" in names:
        raise ValueError(f"{label}: a column normalises to 'label', which the node label would overwrite")
    return df.where(F.col(key).isNotNull()).select(
        F.lit(label).alias("label"), id_text(key).alias("id"), *props
    )


# ---------------------------------------------------------------- nodes


def node_ids(tables: dict[str, DataFrame], model: Model) -> DataFrame:
    """Distinct (label, id) over the non-null keys of every table, with one shuffle for all labels."""
    return union_all([
        tables[t.name].select(F.lit(t.label).alias("label"), F.col(t.key).cast("bigint").alias("k"))
        .where(F.col("k").isNotNull())
        for t in model.tables
    ]).distinct().select("label", F.col("k").cast("string").alias("id"))


def _row_versions(df: DataFrame, key: str) -> DataFrame:
    """Per non-null key: source_rows (repeats counted) and versions (distinct whole rows, nulls equal).

    Two-level aggregation: first by the whole row (partial aggregation folds exact repeats
    map-side), then by key; no single task sees all rows of a hot key.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col(key).alias("_k")).agg(
            F.sum("_n").cast("bigint").alias("source_rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        )
    )


def nodes_union_view(tables: dict[str, DataFrame], model: Model) -> DataFrame:
    """Every node identity across labels with its source rows and distinct row versions."""
    return union_all([
        _row_versions(tables[t.name], t.key).select(
            F.lit(t.label).alias("label"), id_text("_k").alias("id"), "source_rows", "versions")
        for t in model.tables
    ])


def node_id_violations(tables: dict[str, DataFrame], model: Model) -> DataFrame:
    """(label, id) held by more than one row: what a unique-id constraint per label rejects."""
    return nodes_union_view(tables, model).where(F.col("source_rows") > 1).select(
        "label", "id", F.col("source_rows").alias("rows"), "versions")


def node_counts(nodes: DataFrame, labels: list[str]) -> DataFrame:
    """Stored nodes per label, listing every label (zero when it has none)."""
    counts = nodes.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("node_count"))
    spark = nodes.sparkSession
    all_labels = spark.createDataFrame([(lb,) for lb in labels], "label string")
    return all_labels.join(counts, "label", "left").select(
        "label", F.coalesce("node_count", F.lit(0).cast("bigint")).alias("node_count"))


def distinct_key_counts(tables: dict[str, DataFrame], model: Model) -> DataFrame:
    """Nodes per label when the tables are loaded into an empty graph: distinct non-null keys, every label listed."""
    return node_counts(node_ids(tables, model), [t.label for t in model.tables])


# ---------------------------------------------------------------- edges


def labelled(pairs: DataFrame, model: Model, rules) -> DataFrame:
    return pairs.select(
        F.col("rel").alias("rel_type"), rule_lookup(rules, lambda r: model.label(r.parent)).alias("src_label"),
        F.col("fk").cast("string").alias("src_id"), rule_lookup(rules, lambda r: model.label(r.child)).alias("dst_label"),
        F.col("pk").cast("string").alias("dst_id"))


def tagged_pairs(tables: dict[str, DataFrame], model: Model, rules) -> DataFrame:
    """Distinct (rel, fk, pk) pairs with an existing parent, for all rules in one plan."""
    return split_by_parent(tagged_keyed_children(tables, model, rules).distinct(),
                           tagged_parents(tables, model, rules).withColumnRenamed("k", "fk"), ["rel", "fk"])


def rule_pairs(tables: dict[str, DataFrame], model: Model, rule: Relationship) -> DataFrame:
    """Distinct (fk, pk) pairs of one rule whose parent exists, as bigints."""
    return tagged_pairs(tables, model, [rule]).select("fk", "pk")


def fk_edges(tables: dict[str, DataFrame], model: Model, rules=None) -> DataFrame:
    """Every relationship edge from foreign keys: distinct (parent, child) id pairs whose parent exists."""
    rules = list(model.relationships if rules is None else rules)
    return labelled(tagged_pairs(tables, model, rules), model, rules)


def candidate_edges(tables: dict[str, DataFrame], model: Model, rules=None) -> DataFrame:
    """Distinct (fk, pk) pairs per rule with both keys present, orphans included."""
    rules = list(model.relationships if rules is None else rules)
    return labelled(tagged_keyed_children(tables, model, rules).distinct(), model, rules)


def resolve_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep an edge only when both endpoint nodes exist under the stated labels."""
    n = nodes.select("label", "id")
    src = n.select(F.col("label").alias("src_label"), F.col("id").alias("src_id"))
    dst = n.select(F.col("label").alias("dst_label"), F.col("id").alias("dst_id"))
    known = split_by_parent(edges.select(*EDGE_COLUMNS).where("src_label IS NOT NULL AND src_id IS NOT NULL"), src, ["src_label", "src_id"])
    return split_by_parent(known.where("dst_label IS NOT NULL AND dst_id IS NOT NULL"), dst, ["dst_label", "dst_id"])


@dataclass(frozen=True)
class LookupEdge:
    """An edge type projected over one label pair by a lookup column.

    ``direction='child_to_parent'`` points from the row holding the column to the row it
    names; ``'parent_to_child'`` the other way.
    """

    rel_type: str
    child: str
    child_key: str
    child_label: str
    column: str
    parent: str
    parent_key: str
    parent_label: str
    direction: str = "child_to_parent"


def lookup_edges(tables: dict[str, DataFrame], specs: list[LookupEdge]) -> DataFrame:
    """Edges by lookup; pairs are not deduplicated, so repeated rows repeat."""
    out = []
    for s in specs:
        rows = keyed_children(tables[s.child], s.column, s.child_key).join(
            parent_keys(tables[s.parent], s.parent_key), F.col("fk") == F.col("k"), "left_semi")
        child_end = (F.lit(s.child_label), F.col("pk").cast("string"))
        parent_end = (F.lit(s.parent_label), F.col("fk").cast("string"))
        src, dst = (child_end, parent_end) if s.direction == "child_to_parent" else (parent_end, child_end)
        out.append(rows.select(F.lit(s.rel_type).alias("rel_type"), src[0].alias("src_label"),
                               src[1].alias("src_id"), dst[0].alias("dst_label"), dst[1].alias("dst_id")))
    return union_all(out)


# ---------------------------------------------------------------- upserts and merges


def pick_one_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by``, remaining columns breaking ties.

    Uses ``max`` over a struct, an aggregate with map-side partial aggregation, rather
    than a window, so a key holding a third of all rows is still folded in parallel.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    ordered = order_by + rest
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(ordered)])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best._{i}").alias(c) for i, c in enumerate(ordered)]).select(*df.columns)


def upsert_nodes(previous: DataFrame, batch: DataFrame, key: str = "id", order_by: list[str] | None = None) -> DataFrame:
    """Insert new ids, replace all properties of existing ids, keep ids absent from the batch.

    Adds ``outcome``: 'inserted', 'replaced' or 'kept'. Properties are replaced wholly,
    never coalesced with old values. Re-applying the same batch changes nothing.
    """
    winners = pick_one_per_key(batch, key, order_by or [])
    prev_ids = previous.select(key).distinct().withColumn("_prev", F.lit(True))
    new = winners.join(prev_ids, key, "left").select(
        *[F.col(c) for c in batch.columns],
        F.when(F.col("_prev").isNull(), F.lit("inserted")).otherwise(F.lit("replaced")).alias("outcome"))
    kept = (previous.join(winners.select(key), key, "left_anti").select(*previous.columns)
            .withColumn("outcome", F.lit("kept")))
    order = list(batch.columns) + [c for c in previous.columns if c not in batch.columns] + ["outcome"]
    return kept.unionByName(new, allowMissingColumns=True).select(*order)


def merge_edges(previous: DataFrame, batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add edges not yet present, keep every existing edge, delete none.

    Adds ``origin``: 'previous' (only before), 'added' (only in the batch) or 'both'.
    """
    keys = keys or [c for c in EDGE_COLUMNS if c in previous.columns]
    p = previous.select(*keys).distinct().withColumn("_p", F.lit(True))
    b = batch.select(*keys).distinct().withColumn("_b", F.lit(True))
    return p.join(b, keys, "full").select(
        *keys,
        F.when(F.col("_b").isNull(), F.lit("previous"))
        .when(F.col("_p").isNull(), F.lit("added")).otherwise(F.lit("both")).alias("origin"))


# ---------------------------------------------------------------- read queries


def first_n(df: DataFrame, order: list[str], n: int, position: str = "position") -> DataFrame:
    """The first n rows in a total order, numbered 1..n (top-k per partition, then merged)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def node_sample(nodes: DataFrame, n: int = 100) -> DataFrame:
    """Up to n nodes ordered by label, then id, as binary text."""
    return first_n(nodes.select("label", "id"), ["label", "id"], n).select("label", "id", "position")


def one_hop_paths(edges: DataFrame, n: int = 100) -> DataFrame:
    """Up to n directed one-hop paths ordered by type, source id and target id."""
    return first_n(edges, ["rel_type", "src_id", "dst_id"], n).select(
        "position", "src_label", "src_id", "rel_type", "dst_label", "dst_id")
