"""Claims over several runs: corrections released from quarantine, and violations compared between runs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.model import INSURANCE
from lakegraph.operators import quality as Q
from lakegraph.operators.integrity import parent_keys, union_all
from lakegraph.plans.layers import AUDIT_SCHEMA
from lakegraph.plans.quality_jobs import (CLAIM_RULE_IDS, CLAIM_TEXT_COLUMNS, ReconciliationError, claim_rules,
                                          promote_with_rules)
from lakegraph.sources.store import TableStore, log_store, new_run_root
from lakegraph.sources.tables import read_source

CLAIM = INSURANCE.table("fact_claim")
QUARANTINE = f"{CLAIM.name}_quarantine"
OUTCOMES = ("accepted", "flagged", "rejected", "quarantined", "superseded")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The correction with the greatest correction_sk of each claim."""
    rest = [c for c in corrections.columns if c not in ("claim_sk", "correction_sk")]
    last = F.max(F.struct("correction_sk", *rest))
    return corrections.groupBy("claim_sk").agg(last.alias("_last")).select("claim_sk", "_last.*")


def replay_quarantine(store: TableStore, corrections: DataFrame, policies: DataFrame, run_id: str = "") -> None:
    """Judge the latest correction of each quarantined claim and let it supersede the claim's quarantined rows.

    A correction is judged by the claim rules, and rejected if silver already holds the claim. Stored
    rows keep the correction they come from, so a correction is used once: a replay after an
    interruption completes what is missing, and repeating one changes nothing.
    """
    silver, held = store.read("silver", CLAIM.name), store.read("ops", QUARANTINE)
    waiting = held.where("disposition = 'quarantined'").select("claim_sk").distinct()
    used = held.where("correction_sk IS NOT NULL").select("correction_sk")
    fresh = latest_corrections(corrections).join(waiting, "claim_sk", "left_semi").join(used, "correction_sk", "left_anti")
    rows = fresh.select(*CLAIM.column_names, "correction_sk", F.lit("").alias("_rid_file"), F.col("correction_sk").alias("_rid_row"))
    before = silver.groupBy("claim_sk").agg(F.max(F.coalesce("correction_sk", F.lit(-1))).alias("_by"))
    judged = Q.mark_rows(rows, claim_rules(policies)).join(before, "claim_sk", "left")
    good, again = F.col("disposition").isin("accepted", "flagged"), F.col("_by").isNotNull() & (F.col("_by") != F.col("correction_sk"))
    store.write("ops", "claim_replay", judged.withColumn("rule_id", F.when(good & again, "ENG_DQ_R05").otherwise(F.col("rule_id")))
                .withColumn("disposition", F.when(good & again, "rejected").otherwise(F.col("disposition"))), run_id)
    judged = store.read("ops", "claim_replay")
    released = judged.where(good & F.col("_by").isNull()).select(
        *CLAIM.column_names, "correction_sk", F.transform("_orphans", lambda o: o["rule_id"]).alias("dq_flags"))
    store.append("silver", CLAIM.name, Q.to_declared_types(released, CLAIM).select(*silver.columns), run_id)
    corrected = judged.select("claim_sk", F.lit(True).alias("_new"))
    marked = held.join(corrected, "claim_sk", "left").withColumn(
        "disposition", F.when(F.col("_new") & (F.col("disposition") == "quarantined"), "superseded").otherwise(F.col("disposition")))
    store.write("ops", QUARANTINE, marked.select(*held.columns).unionByName(judged.where(~good).select(*held.columns)), run_id)


def claim_balance(store: TableStore, source_rows: int, phase: str) -> DataFrame:
    """Stored claim rows by outcome, against the source rows and the corrections that were used."""
    kept = store.read("silver", CLAIM.name).select(F.when(F.size("dq_flags") > 0, "flagged").otherwise("accepted").alias("what"), "correction_sk")
    rows = kept.unionByName(store.read("ops", QUARANTINE).select(F.col("disposition").alias("what"), "correction_sk"))
    counts = rows.agg(*[F.count_if(F.col("what") == o).alias(o) for o in OUTCOMES], F.count("correction_sk").alias("used"))
    total = sum((F.col(o) for o in OUTCOMES), F.lit(0))
    return counts.withColumn("rows_read", F.col("used") + source_rows).select(
        F.lit(phase).alias("phase"), "rows_read", *OUTCOMES, (F.col("rows_read") == total).alias("balanced"))


def quarantine_replay(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Promote the claims, then the corrections of quarantined ones; the balance of stored rows after each phase."""
    store, run_id = store or TableStore(spark, new_run_root(spark, "quarantine_replay")), uuid.uuid4().hex
    claims, policies = read_source(spark, source_dir, CLAIM.name), read_source(spark, source_dir, "policies")
    source_rows = claims.count()
    raw = Q.with_row_id(claims).withColumn("correction_sk", F.lit(None).cast("long"))
    promote_with_rules(store, raw, claim_rules(policies), run_id)
    store.append("ops", "claim_balance", claim_balance(store, source_rows, "first"), run_id)
    replay_quarantine(store, read_source(spark, source_dir, "claim_correction"), policies, run_id)
    store.append("ops", "claim_balance", claim_balance(store, source_rows, "replay"), run_id)
    report = store.read("ops", "claim_balance")
    log_violations(log_store(spark), report.select(
        F.lit(None).cast("string").alias("row_key"), F.lit("ROW_BALANCE").alias("rule_id"), F.lit(None).cast("string").alias("column_name"),
        F.to_json(F.struct("*")).alias("value"), F.when(F.col("balanced"), "info").otherwise("error").alias("severity")), run_id)
    if not report.where("NOT balanced").isEmpty():
        raise ReconciliationError("the stored claims don't add up to the rows read")
    return report


# ---------------------------------------------------------------- runs compared


def log_violations(logs: TableStore, rows: DataFrame, run_id: str) -> None:
    """Append violations of the claim table to the kept DQ log."""
    logs.append("ops", "dq_log", rows.select(F.lit(CLAIM.name).alias("table_name"), "row_key", "rule_id", "severity", "column_name", "value",
                                             F.lit(run_id).alias("run_id")), run_id)


def claim_violations(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Distinct (``rule_id``, ``claim_sk``, ``column_name``), every rule judging every row."""
    unparsed = [F.when(F.col(c).isNotNull() & Q.typed_value(F.col(c), CLAIM.column(c).dtype, claims.schema[c].dataType).isNull(), F.lit(c))
                for c in CLAIM_TEXT_COLUMNS]
    none = F.lit(None).cast("string")
    missing = claims.where("policy_sk IS NULL").select(F.lit("ENG_DQ_R01").alias("rule_id"), "claim_sk", F.lit("policy_sk").alias("column_name"))
    bad = claims.select(F.lit("ENG_DQ_R02").alias("rule_id"), "claim_sk", F.explode(F.array_compact(F.array(*unparsed))).alias("column_name"))
    repeated = claims.groupBy("claim_sk").count().where("count > 1").select(F.lit("ENG_DQ_R05").alias("rule_id"), "claim_sk", none.alias("column_name"))
    orphans = claims.where("policy_sk IS NOT NULL").select("claim_sk", F.col("policy_sk").alias("k")).distinct().join(
        parent_keys(policies, "policy_sk"), "k", "left_anti").select(F.lit("ENG_DQ_REF02").alias("rule_id"), "claim_sk", F.lit("policy_sk").alias("column_name"))
    return union_all([missing, bad, repeated, orphans]).distinct()


def corrected_claims(claims: DataFrame, corrections: DataFrame) -> DataFrame:
    """The claims with all rows of a corrected claim replaced by its latest correction."""
    known = latest_corrections(corrections).join(claims.select("claim_sk").distinct(), "claim_sk", "left_semi")
    return claims.join(known.select("claim_sk"), "claim_sk", "left_anti").unionByName(known.select(*claims.columns))


def compare_runs(logs: TableStore, first: str, second: str, rule_ids: list[str]) -> DataFrame:
    """Per rule, how many violations each of two logged runs has, and which were resolved, persist or are new."""
    log = logs.read("ops", "dq_log").where(F.col("run_id").isin(first, second))
    each = log.groupBy("rule_id", "row_key", "column_name").agg(
        F.bool_or(F.col("run_id") == first).alias("a"), F.bool_or(F.col("run_id") == second).alias("b"))
    counts = each.groupBy("rule_id").agg(
        F.count_if("a").alias("first_run"), F.count_if("b").alias("second_run"), F.count_if(F.col("a") & ~F.col("b")).alias("resolved"),
        F.count_if(F.col("a") & F.col("b")).alias("persisting"), F.count_if(~F.col("a") & F.col("b")).alias("added"))
    rules = logs.spark.createDataFrame([(r,) for r in rule_ids], "rule_id string")
    return rules.join(counts, "rule_id", "left").fillna(0)


def dq_run_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the claims as delivered and after corrections, log both runs, and compare them as logged."""
    claims, policies = read_source(spark, source_dir, CLAIM.name), read_source(spark, source_dir, "policies")
    corrections, logs, runs = read_source(spark, source_dir, "claim_correction"), log_store(spark), []
    for rows in (claims, corrected_claims(claims, corrections)):
        run_id, start = uuid.uuid4().hex, dt.datetime.now()
        found = claim_violations(rows, policies)
        log_violations(logs, found.select(F.col("claim_sk").cast("string").alias("row_key"), "rule_id", "column_name",
                                          F.lit(None).cast("string").alias("value"), F.lit("high").alias("severity")), run_id)
        logs.append("ops", "load_audit", spark.createDataFrame(
            [(run_id, "claim_check", CLAIM.name, start, dt.datetime.now(), "success", rows.count())], AUDIT_SCHEMA), run_id)
        runs.append(run_id)
    return compare_runs(logs, *runs, CLAIM_RULE_IDS)
