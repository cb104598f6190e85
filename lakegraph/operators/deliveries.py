"""Later deliveries of the sources, given as changes to the first one.

A change names a delivery, a table and a key (in the column named like the table's key). WITHDRAW
removes all rows with that key; RELINK gives them a new foreign key. A row withdrawn once stays away,
and of a column's relinks the latest delivery's wins, within it the greatest change_sk. So any delivery
follows from the first one and the changes up to it in one pass, however many lie between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.model import Model, TableSpec
from lakegraph.operators.integrity import in_even_parts, tagged_children, tagged_parents_rows, union_all
from lakegraph.sources.store import materialize, run_concurrently


def delivery_numbers(changes: DataFrame) -> list[int]:
    """The numbers of the later deliveries, ascending."""
    return [r.delivery_no for r in changes.select("delivery_no").distinct().orderBy("delivery_no").collect()]


def changed_keys(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes of one table whose key is given, with the key as ``_key``; none where changes have no column for it."""
    if spec.key not in changes.columns:
        return changes.where(F.lit(False)).withColumn("_key", F.lit(None).cast("long"))
    return changes.where((F.col("table_name") == spec.name) & F.col(spec.key).isNotNull()).withColumn("_key", F.col(spec.key))


def with_changes(rows: DataFrame, changes: DataFrame, spec: TableSpec, upto: int) -> DataFrame:
    """A table's rows with the changes up to a delivery applied; ``_gone`` marks withdrawn and ``_relinked`` changed ones."""
    links = [c for c in rows.columns if c in changes.columns and c != spec.key]
    relink = lambda c: (F.col("change_cd") == "RELINK") & (F.col("column_name") == c)
    latest = changed_keys(changes, spec).where(F.col("delivery_no") <= upto).groupBy("_key").agg(
        F.bool_or(F.col("change_cd") == "WITHDRAW").alias("_gone"),
        *[F.max(F.when(relink(c), F.struct("delivery_no", "change_sk", F.col(c).alias("to")))).alias(f"_{c}") for c in links])
    new = {c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.to").cast(rows.schema[c].dataType)).otherwise(F.col(c)) for c in links}
    differs = F.lit(False)
    for c, value in new.items():
        differs = differs | ~F.col(c).eqNullSafe(value)
    return rows.join(latest, F.col(spec.key) == F.col("_key"), "left").select(
        *[new.get(c, F.col(c)).alias(c) for c in rows.columns], F.coalesce("_gone", F.lit(False)).alias("_gone"), differs.alias("_relinked"))


def delivered(rows: DataFrame, changes: DataFrame, spec: TableSpec, upto: int) -> DataFrame:
    """A table's rows as of delivery ``upto``, from its rows in the first one."""
    return with_changes(rows, changes, spec, upto).where("NOT _gone").drop("_gone", "_relinked")


def delivery(tables: dict[str, DataFrame], changes: DataFrame, model: Model, upto: int) -> dict[str, DataFrame]:
    return {t.name: delivered(tables[t.name], changes, t, upto) for t in model.tables}


def touched_rows(tables: dict[str, DataFrame], changes: DataFrame, model: Model) -> dict[str, DataFrame]:
    """Of each table the rows that some change names, stored once; all others are the same in every delivery."""
    def touched(t: TableSpec) -> tuple[str, DataFrame]:
        keys = changed_keys(changes, t).select("_key").distinct()
        return t.name, materialize(tables[t.name].join(keys, F.col(t.key) == F.col("_key"), "left_semi"), f"touched-{t.name}")

    return dict(run_concurrently(touched, model.tables))


# ---------------------------------------------------------------- relationship counts that follow deliveries


def rule_counts(tables: dict[str, DataFrame], model: Model, rules) -> DataFrame:
    """(``rel``, ``k``, ``rows``, ``pairs``, ``parents``): per rule and key, what a profile of the rules needs.

    Child rows that name the key, their distinct own keys, and parent rows that hold it; a null ``k``
    counts the child rows without both keys. Counts of tables that share no keys add up.
    """
    children = (in_even_parts(tagged_children(tables, model, rules), "rel", "k", "pk")
                .groupBy("rel", "k", "pk").agg(F.count("*").alias("n"))
                .groupBy("rel", "k").agg(F.sum("n").alias("rows"), F.count("*").alias("pairs")))
    parents = in_even_parts(tagged_parents_rows(tables, model, rules), "rel", "k").groupBy("rel", "k").agg(F.count("*").alias("parents"))
    return children.join(parents, ["rel", "k"], "full").select(
        "rel", "k", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "pairs", "parents")])


def summed_counts(counts: list[DataFrame]) -> DataFrame:
    added = in_even_parts(union_all(counts), "rel", "k").groupBy("rel", "k").agg(*[F.sum(c).alias(c) for c in ("rows", "pairs", "parents")])
    return added.where("rows <> 0 OR parents <> 0")


def counts_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to add to the counts when the rows behind ``before`` become those behind ``after``."""
    return after.unionByName(before.select("rel", "k", *[(-F.col(c)).alias(c) for c in ("rows", "pairs", "parents")]))


def profile_of_counts(counts: DataFrame, rules) -> DataFrame:
    """The relationship profile of each rule, from its counts per key."""
    keyed, known = F.col("k").isNotNull(), F.col("parents") > 0
    per_rule = counts.groupBy("rel").agg(
        F.sum("rows").alias("child_rows"), F.sum(F.when(~keyed, F.col("rows"))).alias("invalid_keys"),
        F.sum(F.when(keyed & ~known, F.col("rows"))).alias("unmatched_children"),
        F.count_if(keyed & (F.col("rows") > 1)).alias("duplicate_parent_refs"),
        F.count_if(known & (F.col("rows") == 0)).alias("missing_children"), F.sum(F.when(known, F.col("pairs"))).alias("edges"))
    names = ["child_rows", "invalid_keys", "unmatched_children", "duplicate_parent_refs", "missing_children", "edges"]
    listed = counts.sparkSession.createDataFrame([(r.rel_type, r.cardinality) for r in rules], "rel string, cardinality string")
    out = listed.join(per_rule, "rel", "left").select(
        F.col("rel").alias("rel_type"), "cardinality", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])
    sound = F.lit(True)
    for c in names[1:5]:
        sound = sound & (F.col(c) == 0)
    return out.select("rel_type", *names, ((F.col("cardinality") == "1:M") | sound).alias("passed"))
