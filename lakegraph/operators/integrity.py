"""Relationship integrity: profiles, orphans, childless parents, repeated references, gates.

All rules are evaluated in one plan. Every table is scanned once and emits one row per
rule it takes part in, tagged with the rule (``rel``); the rules then share each shuffle
instead of each rule planning its own. Child rows fold to one row per (rule, foreign key)
with map-side partial aggregation, so a foreign key carried by a third of all rows
still costs one row per map task. Keys are integral, so they are joined natively as
``bigint`` (an ``int`` parent key matches a ``bigint`` child by value) and written as
decimal text only at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegraph.model import Model, Relationship


def _long(c: str) -> Column:
    return F.col(c).cast("bigint")


def parent_keys(parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null parent keys as a single ``k`` column."""
    return parent.select(_long(key).alias("k")).where(F.col("k").isNotNull()).distinct()


def keyed_children(child: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose foreign key and own key are both present: ``fk``, ``pk``."""
    return (
        child.select(_long(fk).alias("fk"), _long(pk).alias("pk"))
        .where(F.col("fk").isNotNull() & F.col("pk").isNotNull())
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def in_even_parts(df: DataFrame, *keys: str) -> DataFrame:
    """df dealt out by key into as many partitions as the session asks for.

    Adaptive execution packs exchanged keys by their compressed size, at which numbers shrink so much
    that one task would hold tens of millions. It leaves an explicit number of partitions as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def tagged_children(tables: dict[str, DataFrame], model: Model, rules) -> DataFrame:
    """(rel, k, pk) for every child row and rule: each child table is scanned once.

    ``k`` is the foreign key as bigint, or null when either key of the row is null, so
    such rows fall into one null group per rule. A table that is the child of several
    rules emits one row per rule from the same scan.
    """
    by_child: dict[str, list[Relationship]] = {}
    for r in rules:
        by_child.setdefault(r.child, []).append(r)
    frames = []
    for child, rs in by_child.items():
        key = model.table(child).key
        items = F.array(*[F.struct(F.lit(r.rel_type).alias("rel"),
                                   F.when(F.col(key).isNotNull(), _long(r.fk)).alias("k")) for r in rs])
        frames.append(tables[child].select(_long(key).alias("pk"), F.explode(items).alias("x"))
                      .select(F.col("x.rel").alias("rel"), F.col("x.k").alias("k"), "pk"))
    return union_all(frames)


def tagged_parents(tables: dict[str, DataFrame], model: Model, rules) -> DataFrame:
    """Distinct (rel, k) parent keys for every rule: each parent table is scanned once."""
    return tagged_parents_rows(tables, model, rules).distinct()


def tagged_parents_rows(tables: dict[str, DataFrame], model: Model, rules) -> DataFrame:
    """(rel, k) for every parent row with a key and every rule."""
    by_parent: dict[str, list[str]] = {}
    for r in rules:
        by_parent.setdefault(r.parent, []).append(r.rel_type)
    frames = []
    for parent, rels in by_parent.items():
        key = model.table(parent).key
        frames.append(tables[parent].select(_long(key).alias("k")).where(F.col("k").isNotNull())
                      .select(F.explode(F.array(*[F.lit(x) for x in rels])).alias("rel"), "k"))
    return union_all(frames)


def rule_lookup(rules, attr) -> Column:
    """A literal map from rule type to one of its attributes, applied to the ``rel`` column."""
    return F.create_map(*[x for r in rules for x in (F.lit(r.rel_type), F.lit(attr(r)))])[F.col("rel")]


def relationship_profile(tables: dict[str, DataFrame], model: Model, rules=None) -> DataFrame:
    """Profile every rule in one plan: one row per rule.

    child_rows, invalid_keys (null foreign or own key), unmatched_children (foreign key
    matches no parent), missing_children (parents nobody refers to), duplicate_parent_refs
    (foreign-key values on more than one keyed row, orphans and exact repeats included),
    edges (distinct (fk, pk) pairs with a parent), skipped and passed.

    All rules share the shuffles: children are dealt out by rule and both keys, folded to one row per
    (rule, key) with partial aggregation, full-outer-joined to the parent keys on (rule, key), and
    folded again per rule. A foreign key carried by a third of all rows is one row after
    the first fold.
    """
    rules = list(model.relationships if rules is None else rules)
    groups = (in_even_parts(tagged_children(tables, model, rules), "rel", "k", "pk")
              .groupBy("rel", "k", "pk").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("rel", "k").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("pairs")))
    parents = (in_even_parts(tagged_parents_rows(tables, model, rules), "rel", "k").distinct()
               .withColumn("has_parent", F.lit(True)))
    j = groups.join(parents, on=["rel", "k"], how="full")
    is_group = F.col("rows").isNotNull()
    matched = is_group & F.col("has_parent").isNotNull()
    keyed = is_group & F.col("k").isNotNull()
    zero = F.lit(0).cast("bigint")
    per_rule = j.groupBy("rel").agg(
        F.sum("rows").alias("child_rows"),
        F.sum(F.when(is_group & F.col("k").isNull(), F.col("rows"))).alias("invalid_keys"),
        F.sum(F.when(keyed & F.col("has_parent").isNull(), F.col("rows"))).alias("unmatched_children"),
        F.count_if(~is_group).alias("missing_children"),
        F.count_if(keyed & (F.col("rows") > 1)).alias("duplicate_parent_refs"),
        F.sum(F.when(matched, F.col("pairs"))).alias("edges"),
    )
    spark = next(iter(tables.values())).sparkSession
    meta = spark.createDataFrame([(r.rel_type, r.cardinality, i) for i, r in enumerate(rules)],
                                 "rel string, cardinality string, _order int")
    counts = ["child_rows", "invalid_keys", "unmatched_children", "missing_children", "duplicate_parent_refs", "edges"]
    out = meta.join(per_rule, "rel", "left").select(
        F.col("rel").alias("rel_type"), "cardinality",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in counts])
    four_zero = ((F.col("invalid_keys") == 0) & (F.col("unmatched_children") == 0)
                 & (F.col("missing_children") == 0) & (F.col("duplicate_parent_refs") == 0))
    return out.select(
        "rel_type", "cardinality", *counts,
        (F.col("invalid_keys") + F.col("unmatched_children")).cast("bigint").alias("skipped"),
        ((F.col("cardinality") == "1:M") | four_zero).alias("passed"))


SALTS = 32


def split_by_parent(rows: DataFrame, parents: DataFrame, on: list[str], orphans: bool = False) -> DataFrame:
    """The rows whose key exists among ``parents`` (``on`` columns, distinct), or those whose key doesn't.

    Rows never meet on the bare key, which a third of them may share. The key values without a parent
    are found first, on distinct values. They are few, and are repeated for each of 32 salts, so that
    the rows are joined on key and salt. Keys must not be null.
    """
    missing = rows.select(*on).distinct().join(parents.select(*on), on, "left_anti")
    missing = missing.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return salted.join(missing, [*on, "_salt"], "left_semi" if orphans else "left_anti").select(*rows.columns)


def tagged_keyed_children(tables: dict[str, DataFrame], model: Model, rules) -> DataFrame:
    """(rel, fk, pk) for child rows whose foreign key and own key are both present."""
    return (tagged_children(tables, model, rules).where(F.col("k").isNotNull() & F.col("pk").isNotNull())
            .select("rel", F.col("k").alias("fk"), "pk"))


def orphan_children(tables: dict[str, DataFrame], model: Model, rules=None) -> DataFrame:
    """Keyed child rows whose foreign key matches no parent key, repeats kept (one plan for all rules)."""
    rules = list(model.relationships if rules is None else rules)
    orphans = split_by_parent(tagged_keyed_children(tables, model, rules),
                              tagged_parents(tables, model, rules).withColumnRenamed("k", "fk"), ["rel", "fk"], orphans=True)
    return orphans.select(F.col("rel").alias("rel_type"), F.col("pk").cast("string").alias("child_id"),
                          F.col("fk").cast("string").alias("parent_id"))


def childless_parents(tables: dict[str, DataFrame], model: Model, rules=None) -> DataFrame:
    """Distinct parent keys that no keyed child row refers to (one plan for all rules)."""
    rules = list(model.relationships if rules is None else rules)
    referenced = tagged_keyed_children(tables, model, rules).select("rel", F.col("fk").alias("k")).distinct()
    return tagged_parents(tables, model, rules).join(referenced, ["rel", "k"], "left_anti").select(
        F.col("rel").alias("rel_type"), F.col("k").cast("string").alias("parent_id"))


def duplicate_parent_refs(child: DataFrame, fk: str, child_key: str) -> DataFrame:
    """Foreign-key values carried by more than one keyed row, with row and distinct-key counts."""
    return (
        keyed_children(child, fk, child_key)
        .groupBy("fk", "pk").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("fk").agg(F.sum("n").cast("bigint").alias("child_rows"),
                           F.count(F.lit(1)).cast("bigint").alias("terminations"))
        .where(F.col("child_rows") > 1)
        .withColumnRenamed("fk", fk)
    )


class GateError(RuntimeError):
    """A one-to-one rule failed; carries the failing rows of the rule report."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        parts = [
            f"{f['rel_type']}: invalid_keys={f['invalid_keys']}, unmatched_children={f['unmatched_children']}, "
            f"missing_children={f['missing_children']}, duplicate_parent_refs={f['duplicate_parent_refs']}"
            for f in failures
        ]
        super().__init__("relationship gate failed: " + "; ".join(parts))


def gate_failures(report: DataFrame) -> list[dict]:
    """Collect only the failing rule rows (at most one per rule) of a profile report."""
    return [r.asDict() for r in report.where(~F.col("passed")).collect()]


def enforce_gate(report: DataFrame) -> None:
    failures = gate_failures(report)
    if failures:
        raise GateError(failures)
