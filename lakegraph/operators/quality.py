"""Data-quality rules as DataFrame operators.

Rules mark rows; dispositions route them. A rule set evaluates every row once into a
*marked* frame (null mandatory columns, unparseable or over-long values, duplicate
verdict, orphan foreign keys), from which dispositions, the violation log, per-rule
totals and the silver/quarantine splits are all projections.

Duplicate handling never ranks rows inside a window partitioned by key, which would put
a key holding a third of all rows into one task. Instead, each row carries a stable
identity (its file and row index), the surviving copy of a group is chosen by an
aggregate (``min`` with map-side partial aggregation), and the verdict is joined back on
that unique identity.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegraph.functions import parse_amount, parse_date
from lakegraph.model import Model, TableSpec
from lakegraph.operators.integrity import parent_keys, union_all

RID = ["_rid_file", "_rid_row"]


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a stable row identity from a file scan: (file path, row index within the file).

    Unlike ``monotonically_increasing_id`` it is the same when a lost task is recomputed.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_rid_file"),
                     F.col("_metadata.row_index").alias("_rid_row"))


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_")]


# ---------------------------------------------------------------- per-value checks


def typed_value(c: Column, declared: T.DataType, actual: T.DataType) -> Column:
    """The declared-type value of a column, parsed strictly from text when it arrives as text."""
    if isinstance(actual, T.StringType) and not isinstance(declared, T.StringType):
        if isinstance(declared, T.DateType):
            return parse_date(c)
        if isinstance(declared, T.DecimalType):
            return parse_amount(c, declared.precision, declared.scale)
        return c.try_cast(declared)
    if actual != declared:
        return c.try_cast(declared)
    return c


def value_problems(df: DataFrame, spec: TableSpec) -> list[tuple[str, Column, str]]:
    """(column, failing condition, reason) for every type and length rule of a table."""
    out = []
    actual = {f.name: f.dataType for f in df.schema.fields}
    for col in spec.columns:
        if col.name not in actual:
            continue
        c = F.col(col.name)
        if actual[col.name] != col.dtype:
            out.append((col.name, c.isNotNull() & typed_value(c, col.dtype, actual[col.name]).isNull(), "type"))
        if col.max_len is not None and isinstance(actual[col.name], T.StringType):
            out.append((col.name, F.length(c) > F.lit(col.max_len), "length"))
    return out


def to_declared_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast every declared column to its declared type, strictly parsing text."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name in actual and any(c.name == name for c in spec.columns):
            declared = spec.column(name).dtype
            cols.append(typed_value(F.col(name), declared, actual[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def null_columns(columns: list[str]) -> Column:
    """The names of the null columns among ``columns``, in order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())


# ---------------------------------------------------------------- rule set


@dataclass(frozen=True)
class RuleSet:
    """Quality rules for one table, applied in order; a row is decided by its first failure.

    mandatory: columns whose null rejects (``mandatory_rule``).
    value checks: declared type and length (``type_rule``), disposition ``type_disposition``.
    duplicates on ``key`` among rows passing both: exact copies keep one, the rest rejected;
    a key with differing rows is quarantined whole (``duplicate_rule``).
    foreign keys: (column, parent keys frame, rule id) flagged but kept.
    """

    table: TableSpec
    mandatory: tuple[str, ...]
    mandatory_rule: str = "ENG_DQ_R01"
    type_rule: str = "ENG_DQ_R02"
    type_disposition: str = "quarantined"
    type_columns: tuple[str, ...] | None = None
    duplicate_rule: str = "ENG_DQ_R05"
    foreign_keys: tuple[tuple[str, DataFrame, str], ...] = field(default_factory=tuple)
    severities: dict = field(default_factory=lambda: {
        "ENG_DQ_R01": "critical", "ENG_DQ_R02": "critical", "ENG_DQ_R05": "high"})
    flag_severity: str = "high"

    def severity(self, rule_id: str) -> str:
        return self.severities.get(rule_id, self.flag_severity)


def mark_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Evaluate every rule on every row (``df`` must carry the row identity columns).

    Adds ``_nulls`` (null mandatory columns), ``_bad`` (array of (column, value, reason)),
    ``_dup`` (null, 'copy' for an extra exact copy, 'differing'), ``_orphans`` (array of
    (column, value, rule_id)), then ``disposition`` and ``rule_id``.
    """
    spec = rules.table
    key = spec.key
    data = data_columns(df)
    problems = value_problems(df, spec)
    if rules.type_columns is not None:
        problems = [p for p in problems if p[0] in rules.type_columns]
    bad = F.filter(
        F.array(*[
            F.when(cond, F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value"),
                                  F.lit(reason).alias("reason")))
            for name, cond, reason in problems
        ]) if problems else F.array().cast("array<struct<column:string,value:string,reason:string>>"),
        lambda x: x.isNotNull(),
    )
    marked = df.select("*", null_columns(list(rules.mandatory)).alias("_nulls"), bad.alias("_bad"))
    eligible = (F.size("_nulls") == 0) & (F.size("_bad") == 0)

    # Duplicates among eligible rows: keys with several rows, their distinct whole rows and the first row.
    # Rows with file paths and all keys shrink so much in exchanges that they would pass for small enough
    # to broadcast; the hints keep them out of the driver.
    elig = marked.where(eligible)
    groups = elig.groupBy(*[F.col(f"`{c}`") for c in data]).agg(
        F.min(F.struct(*[F.col(c) for c in RID])).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    repeated = groups.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"),
                                       F.min("_first").alias("_first")).where("_rows > 1").drop("_rows")
    marked = marked.join(repeated.hint("merge"), on=key, how="left")
    dup = (F.when(~eligible | F.col(key).isNull(), F.lit(None).cast("string"))
           .when(F.col("_versions") > 1, F.lit("differing"))
           .when(F.col("_first") != F.struct(*[F.col(c) for c in RID]), F.lit("copy")))
    marked = marked.withColumn("_dup", dup)

    # Orphan foreign keys: a left join to the few values that no parent holds.
    orphan_items = []
    for i, (column, parents, rule_id) in enumerate(rules.foreign_keys):
        fk, value = f"_fk_{i}", F.col(column).cast("bigint")
        missing = df.select(value.alias(fk)).where(F.col(fk).isNotNull()).distinct().join(
            parents.hint("merge"), F.col(fk) == F.col("k"), "left_anti")
        marked = marked.join(missing, value == F.col(fk), "left")
        orphan_items.append(F.when(
            F.col(column).isNotNull() & (F.col(fk).isNotNull() | value.isNull()),
            F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"),
                     F.lit(rule_id).alias("rule_id"))))
    orphans = (F.filter(F.array(*orphan_items), lambda x: x.isNotNull()) if orphan_items
               else F.array().cast("array<struct<column:string,value:string,rule_id:string>>"))
    marked = marked.withColumn("_orphans", orphans)

    disposition = (
        F.when(F.size("_nulls") > 0, F.lit("rejected"))
        .when(F.size("_bad") > 0, F.lit(rules.type_disposition))
        .when(F.col("_dup") == "copy", F.lit("rejected"))
        .when(F.col("_dup") == "differing", F.lit("quarantined"))
        .when(F.size("_orphans") > 0, F.lit("flagged"))
        .otherwise(F.lit("accepted"))
    )
    rule_id = (
        F.when(F.size("_nulls") > 0, F.lit(rules.mandatory_rule))
        .when(F.size("_bad") > 0, F.lit(rules.type_rule))
        .when(F.col("_dup").isNotNull(), F.lit(rules.duplicate_rule))
        .when(F.size("_orphans") > 0, F.col("_orphans")[0]["rule_id"])
    )
    keep = data + RID + ["_nulls", "_bad", "_dup", "_orphans"]
    return marked.select(*keep, disposition.alias("disposition"), rule_id.alias("rule_id"))


def violation_log(marked: DataFrame, rules: RuleSet) -> DataFrame:
    """One row per violation, including those on rows an earlier rule already decided.

    Columns: the key, rule_id, severity, column_name, value (raw text; null for mandatory and duplicate rules).
    """
    key = rules.table.key
    sev = F.create_map(*[x for r, s in rules.severities.items() for x in (F.lit(r), F.lit(s))])
    nulls = marked.select(key, F.explode("_nulls").alias("column_name")).select(
        key, F.lit(rules.mandatory_rule).alias("rule_id"), "column_name", F.lit(None).cast("string").alias("value"))
    bad = marked.select(key, F.explode("_bad").alias("b")).select(
        key, F.lit(rules.type_rule).alias("rule_id"), F.col("b.column").alias("column_name"), F.col("b.value").alias("value"))
    dup = marked.where(F.col("_dup").isNotNull()).select(
        key, F.lit(rules.duplicate_rule).alias("rule_id"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("value"))
    orph = marked.select(key, F.explode("_orphans").alias("o")).select(
        key, F.col("o.rule_id").alias("rule_id"), F.col("o.column").alias("column_name"), F.col("o.value").alias("value"))
    log = union_all([nulls, bad, dup, orph])
    return log.select(key, "rule_id", F.coalesce(sev[F.col("rule_id")], F.lit(rules.flag_severity)).alias("severity"),
                      "column_name", "value")


def rule_totals(marked: DataFrame, rules: RuleSet, rule_ids: list[str]) -> DataFrame:
    """Per rule: violations and rows_decided (rows whose disposition it decided), zeros kept."""
    log = violation_log(marked, rules).groupBy("rule_id").agg(F.count(F.lit(1)).alias("violations"))
    decided = marked.where(F.col("rule_id").isNotNull()).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("rows_decided"))
    spark = marked.sparkSession
    ids = spark.createDataFrame([(r, rules.severity(r)) for r in rule_ids], "rule_id string, severity string")
    return ids.join(log, "rule_id", "left").join(decided, "rule_id", "left").select(
        "rule_id", "severity",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce("rows_decided", F.lit(0)).cast("bigint").alias("rows_decided"))


# ---------------------------------------------------------------- table-level checks


def datatype_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (row, column) value that fails its declared type or maximum length."""
    problems = value_problems(df, spec)
    if not problems:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_key string, column_name string, value string, reason string")
    items = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                              F.lit(reason).alias("reason")))
        for name, cond, reason in problems])
    return (df.select(F.col(spec.key).cast("string").alias("row_key"), F.explode(items).alias("v"))
            .where(F.col("v").isNotNull())
            .select(F.lit(spec.name).alias("table_name"), "row_key", "v.column_name", "v.value", "v.reason"))


def mandatory_violations(df: DataFrame, mandatory: list[str], keep: list[str]) -> DataFrame:
    """Rows with at least one null mandatory column, naming the null columns in order."""
    return (df.select(*keep, null_columns(mandatory).alias("null_columns"))
            .where(F.size("null_columns") > 0))


def duplicate_marks(df: DataFrame, key: str, order_by: str, show: list[str]) -> DataFrame:
    """Rows whose key repeats, with key_rows and keep (true for one greatest-``order_by`` row per key).

    ``df`` carries the row identity; the kept row is chosen by an aggregate, not a window.
    """
    stats = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("key_rows"),
        F.max(F.struct(F.col(order_by), *[F.col(c) for c in RID])).alias("_best"))
    rep = stats.where(F.col("key_rows") > 1)
    kept = rep.select(F.col("_best._rid_file").alias("_rid_file"), F.col("_best._rid_row").alias("_rid_row"),
                      F.lit(True).alias("_keep"))
    return (df.join(rep.select(key, "key_rows"), key, "inner")
            .join(kept, RID, "left")
            .select(*show, F.col("key_rows").cast("bigint").alias("key_rows"),
                    F.coalesce("_keep", F.lit(False)).alias("keep")))


def key_integrity(df: DataFrame, spec: TableSpec, rule_ids: tuple[str, ...]) -> DataFrame:
    """Key presence and uniqueness: null_keys, repeated_keys, rows_in_repeated_keys, passed."""
    per_key = df.groupBy(F.col(spec.key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint").alias("rows_in_repeated_keys"))
    return agg.select(
        F.lit(spec.name).alias("table_name"),
        F.array(*[F.lit(r) for r in sorted(rule_ids)]).alias("rule_ids"),
        "null_keys", "repeated_keys", "rows_in_repeated_keys",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed"))


def foreign_key_check(tables: dict[str, DataFrame], model: Model) -> DataFrame:
    """Per documented foreign key: non-null values checked, orphan rows and distinct orphan values.

    One plan for all keys: each child table is scanned once and emits its foreign-key
    values tagged with the key they belong to; values fold per (key, value) map-side, so
    only one row per distinct value meets the parent keys in the join. A key whose parent
    table is absent is reported as skipped.
    """
    spark = next(iter(tables.values())).sparkSession
    fks = [(f"{f.child}.{f.column}", f) for f in model.foreign_keys]
    checked = [(tag, f) for tag, f in fks if f.parent in tables]
    by_child: dict[str, list] = {}
    for tag, f in checked:
        by_child.setdefault(f.child, []).append((tag, f.column))
    values = union_all([
        tables[child].select(F.explode(F.array(*[
            F.struct(F.lit(tag).alias("fk"), F.col(col).cast("bigint").alias("v")) for tag, col in cols])).alias("x"))
        .select("x.fk", "x.v").where(F.col("v").isNotNull())
        for child, cols in by_child.items()])
    per_value = values.groupBy("fk", "v").agg(F.count(F.lit(1)).alias("n"))
    by_parent: dict[str, list[str]] = {}
    for tag, f in checked:
        by_parent.setdefault(f.parent, []).append(tag)
    parents = union_all([
        parent_keys(tables[p], model.table(p).key).select(F.explode(F.array(*[F.lit(t) for t in tags])).alias("fk"),
                                                          F.col("k").alias("v"))
        for p, tags in by_parent.items()]).withColumn("_p", F.lit(True))
    orphan = F.col("_p").isNull()
    per_fk = per_value.join(parents, ["fk", "v"], "left").groupBy("fk").agg(
        F.sum("n").alias("checked_rows"), F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"))
    meta = spark.createDataFrame([(tag, f.child, f.column, f.parent, f.parent in tables) for tag, f in fks],
                                 "fk string, child_table string, child_column string, parent_table string, present boolean")
    counts = [F.when(F.col("present"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
              for c in ("checked_rows", "orphan_rows", "orphan_values")]
    return meta.join(per_fk, "fk", "left").select(
        "child_table", "child_column", "parent_table",
        F.when(F.col("present"), F.lit("checked")).otherwise(F.lit("skipped")).alias("status"), *counts)


# ---------------------------------------------------------------- schema drift


def schema_drift(actual: T.StructType, registered: T.StructType, table: str, approved: set[str] = frozenset()) -> list[tuple]:
    """Differences between a table as read and its registered schema.

    Rows: (table_name, column_name, change, registered_type, actual_type, allowed), change in
    'added', 'missing', 'retyped' or 'moved' (same type, different position).
    """
    reg = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(registered.fields)}
    act = {f.name: (i, f.dataType.simpleString()) for i, f in enumerate(actual.fields)}
    rows = []
    for name, (i, t) in act.items():
        if name not in reg:
            rows.append((table, name, "added", None, t, name in approved))
        elif reg[name][1] != t:
            rows.append((table, name, "retyped", reg[name][1], t, False))
        elif reg[name][0] != i:
            rows.append((table, name, "moved", reg[name][1], t, False))
    for name, (i, t) in reg.items():
        if name not in act:
            rows.append((table, name, "missing", t, None, False))
    return rows


DRIFT_SCHEMA = ("table_name string, column_name string, change string, registered_type string, "
                "actual_type string, allowed boolean")


def drift_frame(spark, rows: list[tuple]) -> DataFrame:
    """The differences as a DataFrame made of literals, for which no executor has to start Python."""
    names = T.StructType.fromDDL(DRIFT_SCHEMA).names
    text = F.lit(json.dumps([dict(zip(names, r)) for r in rows]))
    return spark.range(1).select(F.inline(F.from_json(text, f"array<struct<{DRIFT_SCHEMA}>>")))


class SchemaDriftError(RuntimeError):
    pass


def enforce_drift(rows: list[tuple]) -> None:
    bad = [r for r in rows if not r[5]]
    if bad:
        raise SchemaDriftError("schema drift not approved: " + ", ".join(f"{r[0]}.{r[1]} {r[2]}" for r in bad))


# ---------------------------------------------------------------- profiles


def _values(df: DataFrame, table: str) -> DataFrame:
    """(table_name, i, v): every value of a table as text, tagged with its column position."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f"`{f.name}`").cast("string").alias("v"))
        for i, f in enumerate(df.schema.fields)]))
    return df.select(pairs.alias("p")).select(F.lit(table).alias("table_name"), "p.i", "p.v")


def _column_meta(spark, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame(
        [(t, i, f.name, f.dataType.simpleString()) for t, df in tables.items() for i, f in enumerate(df.schema.fields)],
        "table_name string, i int, column_name string, data_type string")


def tables_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact profile of every column of every table in one plan (two shuffles for all tables)."""
    spark = next(iter(tables.values())).sparkSession
    values = union_all([_values(df, t) for t, df in tables.items()])
    per_value = values.groupBy("table_name", "i", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("table_name", "i").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("v").cast("bigint").alias("distinct_values"))
    zero = F.lit(0).cast("bigint")
    return _column_meta(spark, tables).join(per_col, ["table_name", "i"], "left").select(
        "table_name", "column_name", "data_type", F.coalesce("rows", zero).alias("rows"),
        F.coalesce("nulls", zero).alias("nulls"), F.coalesce("distinct_values", zero).alias("distinct_values"))


def tables_approx_profile(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ distinct estimate per column of every table, in one pass and one shuffle."""
    spark = next(iter(tables.values())).sparkSession
    values = union_all([_values(df, t) for t, df in tables.items()])
    per_col = values.groupBy("table_name", "i").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"))
    return _column_meta(spark, tables).join(per_col, ["table_name", "i"], "left").select(
        "table_name", "column_name", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"))


def tables_key_integrity(tables: dict[str, DataFrame], model: Model) -> DataFrame:
    """Key presence and uniqueness for every table in one plan."""
    spark = next(iter(tables.values())).sparkSession
    keys = union_all([tables[t.name].select(F.lit(t.name).alias("table_name"), F.col(t.key).cast("bigint").alias("k"))
                      for t in model.tables])
    per_key = keys.groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("n"))
    rep = F.col("k").isNotNull() & (F.col("n") > 1)
    per_table = per_key.groupBy("table_name").agg(
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_keys"),
        F.count_if(rep).alias("repeated_keys"),
        F.sum(F.when(rep, F.col("n"))).alias("rows_in_repeated_keys"))
    meta = spark.createDataFrame([(t.name, sorted(model.key_rule_ids[t.name])) for t in model.tables],
                                 "table_name string, rule_ids array<string>")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("null_keys", "repeated_keys", "rows_in_repeated_keys")]
    out = meta.join(per_table, "table_name", "left").select("table_name", "rule_ids", *z)
    return out.withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))
