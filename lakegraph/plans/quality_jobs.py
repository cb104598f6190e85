"""Quality, reconciliation and profiling jobs over a directory of source extracts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.functions import norm_code
from lakegraph.model import INSURANCE, Model
from lakegraph.operators import quality as Q
from lakegraph.operators.integrity import parent_keys, union_all
from lakegraph.sources.store import TableStore, log_store, new_run_root
from lakegraph.sources.tables import read_source, read_sources

CLAIM_TEXT_COLUMNS = ("loss_dt", "reported_dt", "closed_dt", "claimed_amt", "approved_amt", "settlement_amt")
CLAIM_RULE_IDS = ["ENG_DQ_R01", "ENG_DQ_R02", "ENG_DQ_R05", "ENG_DQ_REF02"]


# ---------------------------------------------------------------- typed scans and checks


def typed_claim_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The claim extract read against its declared schema; unparseable text stays visible in bad_columns."""
    spec = INSURANCE.table("fact_claim")
    raw = read_source(spark, source_dir, spec.name)
    actual = {f.name: f.dataType for f in raw.schema.fields}
    typed = [Q.typed_value(F.col(c), spec.column(c).dtype, actual[c]).alias(c) for c in CLAIM_TEXT_COLUMNS]
    bad = F.filter(F.array(*[
        F.when(F.col(c).isNotNull() & Q.typed_value(F.col(c), spec.column(c).dtype, actual[c]).isNull(), F.lit(c))
        for c in CLAIM_TEXT_COLUMNS]), lambda x: x.isNotNull())
    return raw.select("claim_sk", *typed, bad.alias("bad_columns"))


def datatype_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value, in every source table, that fails its declared type or maximum length."""
    tables = read_sources(spark, source_dir)
    return union_all([Q.datatype_violations(tables[t.name], t) for t in INSURANCE.tables])


ROUTED_CALL_MANDATORY = ["route_call_sk", "customer_sk", "call_type_sk", "call_start_dtm"]


def mandatory_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed-call rows missing a mandatory field, naming the null fields."""
    calls = read_source(spark, source_dir, "route_call_details")
    return Q.mandatory_violations(calls, ROUTED_CALL_MANDATORY, ["route_call_sk", "contact_id"])


def party_duplicate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Party rows whose key repeats; the most recently updated row of each key is kept."""
    party = Q.with_row_id(read_source(spark, source_dir, "party"))
    return Q.duplicate_marks(party, "party_sk", "updated_dtm", ["party_sk", "updated_dtm"])


def key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key presence and uniqueness per table, with its referential rule ids."""
    return Q.tables_key_integrity(read_sources(spark, source_dir), INSURANCE)


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every documented foreign key checked against its parent's keys; absent parents are skipped."""
    return Q.foreign_key_check(read_sources(spark, source_dir), INSURANCE)


def schema_drift(spark: SparkSession, source_dir: str, approved: dict[str, set[str]] | None = None,
                 model: Model = INSURANCE) -> DataFrame:
    """Columns and types of each table as read, compared with its registered schema; the report is stored."""
    approved = approved or {}
    rows = []
    for t in model.tables:
        actual = read_source(spark, source_dir, t.name).schema
        rows += Q.schema_drift(actual, t.schema, t.name, approved.get(t.name, set()))
    logs, run_id = log_store(spark), uuid.uuid4().hex
    logs.append("ops", "schema_drift", Q.drift_frame(spark, rows).withColumn("run_id", F.lit(run_id)), run_id)
    return logs.read("ops", "schema_drift").where(F.col("run_id") == run_id).drop("run_id")


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact type, rows, nulls and distinct values of every column of every table."""
    return Q.tables_profile(read_sources(spark, source_dir))


def approx_layer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows and estimated distinct values (HyperLogLog++, 1% relative standard error) per column."""
    return Q.tables_approx_profile(read_sources(spark, source_dir))


# ---------------------------------------------------------------- canonical model


INTERACTION_CHANNELS = ["VOICE", "CHAT", "EMAIL", "CALLBACK"]


def interaction_conformance(calls: DataFrame, call_types: DataFrame) -> DataFrame:
    """Routed calls checked against the canonical Interaction model; one row per nonconforming row."""
    intents = parent_keys(call_types, "call_type_sk").withColumn("_intent", F.lit(True))
    c = calls.join(intents, F.col("call_type_sk").cast("bigint") == F.col("k"), "left")
    checks = [
        ("interaction_id", F.col("route_call_sk").isNull()),
        ("channel", ~F.coalesce(norm_code("channel_cd").isin(INTERACTION_CHANNELS), F.lit(False))),
        ("intent_id", F.col("call_type_sk").isNull() | F.col("_intent").isNull()),
        ("started_at", F.col("call_start_dtm").isNull()),
        ("ended_at", F.coalesce(F.col("call_end_dtm") < F.col("call_start_dtm"), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return c.select("route_call_sk", reasons.alias("reasons")).where(F.size("reasons") > 0)


def canonical_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nonconforming routed calls with reasons, also written to a canonical validation log."""
    tables = read_sources(spark, source_dir, ["route_call_details", "call_types"])
    bad = interaction_conformance(tables["route_call_details"], tables["call_types"])
    store = TableStore(spark, new_run_root(spark, "canonical_conform"))
    store.append("ops", "canonical_validation_log", bad.withColumn("model", F.lit("Interaction")))
    return store.read("ops", "canonical_validation_log").select("route_call_sk", "reasons")


# ---------------------------------------------------------------- claim promotion


def claim_rules(policies: DataFrame) -> Q.RuleSet:
    """The claim extract's rules: mandatory keys, strict dates and amounts, duplicates, orphan policy."""
    return Q.RuleSet(
        table=INSURANCE.table("fact_claim"),
        mandatory=("claim_sk", "policy_sk"),
        type_columns=CLAIM_TEXT_COLUMNS,
        type_disposition="quarantined",
        foreign_keys=(("policy_sk", parent_keys(policies, "policy_sk"), "ENG_DQ_REF02"),),
    )


def marked_claims(spark: SparkSession, source_dir: str) -> tuple[DataFrame, Q.RuleSet]:
    claims = Q.with_row_id(read_source(spark, source_dir, "fact_claim"))
    rules = claim_rules(read_source(spark, source_dir, "policies"))
    return Q.mark_rows(claims, rules), rules


@dataclass
class Promotion:
    """Where a rule-driven promotion stored its results."""

    store: TableStore
    table: str
    rules: Q.RuleSet

    def marked(self) -> DataFrame:
        return self.store.read("ops", f"{self.table}_marked")

    def silver(self) -> DataFrame:
        return self.store.read("silver", self.table)

    def removed(self) -> DataFrame:
        """Raw rows that left the promotion, with the deciding rule and their disposition."""
        return self.store.read("ops", f"{self.table}_quarantine")

    def rejected(self) -> DataFrame:
        return self.removed().where(F.col("disposition") == "rejected")

    def quarantine(self) -> DataFrame:
        return self.removed().where(F.col("disposition") == "quarantined")

    def violations(self) -> DataFrame:
        """The violation log of this promotion, derived from the stored marks."""
        spec = self.rules.table
        return Q.violation_log(self.marked(), self.rules).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("string").alias("row_key"), "rule_id",
            "severity", "column_name", "value")

    def dq_log(self) -> DataFrame:
        return self.store.read("ops", "dq_log")


def promote_with_rules(store: TableStore, raw: DataFrame, rules: Q.RuleSet, run_id: str = "",
                       log: bool = True) -> Promotion:
    """Mark every row once, store the marks (cutting the lineage), then split them.

    silver: accepted and flagged rows typed to the declared schema, with ``dq_flags``;
    quarantine: the raw rows that were rejected or quarantined, with the deciding rule and
    disposition; dq_log (unless ``log`` is false, for callers appending many tables' logs
    at once): one row per violation.
    """
    spec = rules.table
    name = spec.name
    store.write("ops", f"{name}_marked", Q.mark_rows(raw, rules), run_id)
    marked = store.read("ops", f"{name}_marked")
    data = Q.data_columns(raw)
    kept = marked.where(F.col("disposition").isin("accepted", "flagged"))
    silver = Q.to_declared_types(
        kept.select(*data, F.transform("_orphans", lambda o: o["rule_id"]).alias("dq_flags")), spec)
    store.write("silver", name, silver, run_id)
    removed = marked.where(F.col("disposition").isin("rejected", "quarantined")).select(*data, "rule_id", "disposition")
    store.write("ops", f"{name}_quarantine", removed, run_id)
    p = Promotion(store, name, rules)
    if log:
        store.append("ops", "dq_log", p.violations(), run_id)
    return p


def promote_claims(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> Promotion:
    store = store or TableStore(spark, new_run_root(spark, "claim_promotion"))
    claims = Q.with_row_id(read_source(spark, source_dir, "fact_claim"))
    rules = claim_rules(read_source(spark, source_dir, "policies"))
    return promote_with_rules(store, claims, rules)


def claim_dispositions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every claim row routed to accepted, flagged, rejected or quarantined by its first failing rule."""
    p = promote_claims(spark, source_dir)
    return p.marked().select("claim_sk", "disposition", "rule_id")


def claim_dq_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per quality-rule violation on the claim extract, kept in the DQ log with those of earlier runs."""
    p, run_id = promote_claims(spark, source_dir), uuid.uuid4().hex
    logs = log_store(spark)
    logs.append("ops", "dq_log", p.dq_log().withColumn("run_id", F.lit(run_id)), run_id)
    return logs.read("ops", "dq_log").where(F.col("run_id") == run_id).select(F.col("row_key").cast("bigint").alias("claim_sk"), "rule_id", "severity",
                             "column_name", "value")


def claim_rule_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations and rows decided per claim rule, all four rules listed."""
    marked, rules = marked_claims(spark, source_dir)
    return Q.rule_totals(marked, rules, CLAIM_RULE_IDS)


class ReconciliationError(RuntimeError):
    pass


def _z(c: str):
    """A count column, zero when absent."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Fold single-value (what, n) frames into one row with a column per name."""
    return union_all(parts).groupBy().pivot("what", names).agg(F.sum("n"))


def reconcile_claim_rows(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rows read = rows written + rows rejected, each side counted from what was stored."""
    p = promote_claims(spark, source_dir, store)
    read_rows = read_source(spark, source_dir, "fact_claim").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("read").alias("what"), "n")
    silver = p.silver().groupBy(F.when(F.size("dq_flags") > 0, "flagged").otherwise("accepted").alias("what")).agg(
        F.count(F.lit(1)).alias("n"))
    removed = p.removed().groupBy(F.col("disposition").alias("what")).agg(F.count(F.lit(1)).alias("n"))
    counts = _one_row([read_rows, silver, removed], ["read", "accepted", "flagged", "rejected", "quarantined"])
    z = _z
    result = counts.select(
        F.lit("fact_claim").alias("table_name"), z("read").alias("rows_read"), z("accepted").alias("accepted"),
        z("flagged").alias("flagged"), z("rejected").alias("rejected"), z("quarantined").alias("quarantined"),
        (z("accepted") + z("flagged")).alias("rows_written"), (z("rejected") + z("quarantined")).alias("rows_rejected"))
    result = result.withColumn("balanced", F.col("rows_read") == F.col("rows_written") + F.col("rows_rejected"))
    p.store.write("ops", "reconciliation", result)
    stored, run_id = p.store.read("ops", "reconciliation"), uuid.uuid4().hex
    log_store(spark).append("ops", "dq_log", stored.select(
        "table_name", F.lit(None).cast("string").alias("row_key"), F.lit("ROW_BALANCE").alias("rule_id"),
        F.when(F.col("balanced"), "info").otherwise("error").alias("severity"), F.lit(None).cast("string").alias("column_name"),
        F.to_json(F.struct("*")).alias("value"), F.lit(run_id).alias("run_id")), run_id)
    if stored.where(~F.col("balanced")).limit(1).count():
        raise ReconciliationError("fact_claim promotion does not reconcile")
    return stored


def reconcile_claim_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the duplicate rule should remove equals what it removed; silver keys are unique."""
    p = promote_claims(spark, source_dir)
    marked = p.marked()
    elig = marked.where((F.size("_nulls") == 0) & (F.size("_bad") == 0))
    data = Q.data_columns(read_source(spark, source_dir, "fact_claim"))
    per_key = (elig.groupBy(*data).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("claim_sk").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")))
    expected = per_key.agg(F.sum(
        F.when(F.col("versions") == 1, F.col("rows") - 1).otherwise(F.col("rows"))).alias("n")).select(
        F.lit("expected_removed").alias("what"), "n")
    removed = (p.removed().where(F.col("rule_id") == "ENG_DQ_R05")
               .agg(F.count(F.lit(1)).alias("n")).select(F.lit("removed").alias("what"), "n"))
    repeated = (p.silver().groupBy("claim_sk").count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("n")).select(F.lit("silver_repeated_keys").alias("what"), "n"))
    names = ["expected_removed", "removed", "silver_repeated_keys"]
    out = _one_row([expected, removed, repeated], names).select(
        F.lit("fact_claim").alias("table_name"), *[_z(c).alias(c) for c in names])
    p.store.write("ops", "duplicate_reconciliation", out.withColumn(
        "balanced", (F.col("expected_removed") == F.col("removed")) & (F.col("silver_repeated_keys") == 0)))
    stored = p.store.read("ops", "duplicate_reconciliation")
    if not stored.where(~F.col("balanced")).isEmpty():
        raise ReconciliationError("the duplicate rows removed from fact_claim do not reconcile")
    return stored


def reconcile_claim_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column: nulls read = nulls written to silver + nulls in rejected rows (raw values)."""
    p = promote_claims(spark, source_dir)
    raw = read_source(spark, source_dir, "fact_claim")
    cols = raw.columns

    def null_counts(df: DataFrame, what: str) -> DataFrame:
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().cast("int").alias("isnull")) for c in cols]))
        return df.select(stack.alias("s")).groupBy("s.column_name").agg(F.sum("s.isnull").alias(what))

    read_n = null_counts(raw, "nulls_read")
    written = null_counts(p.silver(), "nulls_written")
    rejected = null_counts(p.removed().select(*cols), "nulls_rejected")
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    z = _z
    return (names.join(read_n, "column_name", "left").join(written, "column_name", "left")
            .join(rejected, "column_name", "left")
            .select(F.lit("fact_claim").alias("table_name"), "column_name", z("nulls_read").alias("nulls_read"),
                    z("nulls_written").alias("nulls_written"), z("nulls_rejected").alias("nulls_rejected"))
            .withColumn("balanced", F.col("nulls_read") == F.col("nulls_written") + F.col("nulls_rejected")))
