"""Claim fraud scoring with Spark ML.

Label: the investigation outcome ``fraud_ind`` ('Y' positive, 'N' negative); claims whose
rows disagree, or that are not yet investigated, are unlabelled and only scored.
Holdout: labelled claims with ``claim_sk % 5 = 0`` never reach training; the model's area
under the ROC curve on them is reported and stored with the model. Features come from
the claim, its policy and its payments, never from ``fraud_ind``. Training and scoring are
distributed (gradient-boosted trees); a fixed seed makes scores repeatable.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.functions import norm_code, parse_amount, parse_date

CATEGORICAL = ["claim_type", "claim_status", "policy_type"]
NUMERIC = ["claimed", "approved", "settled", "report_lag_days", "loss_to_start_days", "loss_to_end_days",
           "outside_period", "party_differs", "bad_fields", "premium", "claimed_to_premium", "approved_ratio",
           "payments", "paid", "void_payments", "negative_payments", "rows"]
HOLDOUT_MOD = 5


def claim_features(claims: DataFrame, policies: DataFrame, payments: DataFrame) -> DataFrame:
    """One feature row per distinct claim_sk, with ``label`` (1, 0 or null)."""
    c = claims.where(F.col("claim_sk").isNotNull())
    text_cols = ["loss_dt", "reported_dt", "closed_dt", "claimed_amt", "approved_amt", "settlement_amt"]
    bad = sum(((F.col(x).isNotNull()) & (parse_date(x) if x.endswith("_dt") else parse_amount(x)).isNull()).cast("int")
              for x in text_cols)
    fraud = norm_code("fraud_ind")
    per_claim = c.groupBy("claim_sk").agg(
        F.min("policy_sk").alias("policy_sk"), F.min("party_sk").alias("party_sk"),
        F.min(norm_code("claim_type_cd")).alias("claim_type"), F.min(norm_code("claim_status_cd")).alias("claim_status"),
        F.max(parse_amount("claimed_amt")).cast("double").alias("claimed"),
        F.max(parse_amount("approved_amt")).cast("double").alias("approved"),
        F.max(parse_amount("settlement_amt")).cast("double").alias("settled"),
        F.min(parse_date("loss_dt")).alias("loss"), F.min(parse_date("reported_dt")).alias("reported"),
        F.max(bad).alias("bad_fields"), F.count(F.lit(1)).alias("rows"),
        F.count_if(fraud == "Y").alias("_y"), F.count_if(fraud == "N").alias("_n"), F.count(F.lit(1)).alias("_all"))
    label = (F.when((F.col("_y") == F.col("_all")), F.lit(1.0))
             .when((F.col("_n") == F.col("_all")), F.lit(0.0)))
    pol = policies.where(F.col("policy_sk").isNotNull()).groupBy("policy_sk").agg(
        F.max("annual_premium_amt").cast("double").alias("premium"), F.min("party_sk").alias("policy_party"),
        F.min("policy_start_dt").alias("start"), F.max("policy_end_dt").alias("end"),
        F.min(norm_code("policy_type_cd")).alias("policy_type"))
    pay = payments.where(F.col("claim_sk").isNotNull()).groupBy("claim_sk").agg(
        F.countDistinct("payment_sk").alias("payments"), F.sum("payment_amt").cast("double").alias("paid"),
        F.count_if(norm_code("payment_status_cd") == "VOID").alias("void_payments"),
        F.count_if(F.col("payment_amt") < 0).alias("negative_payments"))
    j = per_claim.join(pol, "policy_sk", "left").join(pay, "claim_sk", "left")
    return j.select(
        "claim_sk", label.alias("label"),
        *[F.coalesce(F.col(c), F.lit("NONE")).alias(c) for c in CATEGORICAL],
        "claimed", "approved", "settled",
        F.datediff("reported", "loss").cast("double").alias("report_lag_days"),
        F.datediff("loss", "start").cast("double").alias("loss_to_start_days"),
        F.datediff("end", "loss").cast("double").alias("loss_to_end_days"),
        ((F.col("loss") < F.col("start")) | (F.col("loss") > F.col("end"))).cast("double").alias("outside_period"),
        (F.col("party_sk") != F.col("policy_party")).cast("double").alias("party_differs"),
        F.col("bad_fields").cast("double").alias("bad_fields"), "premium",
        F.try_divide("claimed", "premium").alias("claimed_to_premium"),
        F.try_divide("approved", "claimed").alias("approved_ratio"),
        F.coalesce(F.col("payments").cast("double"), F.lit(0.0)).alias("payments"),
        F.coalesce("paid", F.lit(0.0)).alias("paid"),
        F.coalesce(F.col("void_payments").cast("double"), F.lit(0.0)).alias("void_payments"),
        F.coalesce(F.col("negative_payments").cast("double"), F.lit(0.0)).alias("negative_payments"),
        F.col("rows").cast("double").alias("rows"),
    ).fillna(-1.0, subset=NUMERIC)


@dataclass
class FraudResult:
    model: PipelineModel
    scores: DataFrame
    holdout_auc: float
    train_rows: int


def train_and_score(claims: DataFrame, policies: DataFrame, payments: DataFrame, seed: int = 42) -> FraudResult:
    feats = claim_features(claims, policies, payments)
    feats = feats.checkpoint(eager=True) if feats.sparkSession.sparkContext.getCheckpointDir() else feats.cache()
    labelled = feats.where(F.col("label").isNotNull())
    holdout = labelled.where(F.col("claim_sk") % HOLDOUT_MOD == 0)
    train = labelled.where(F.col("claim_sk") % HOLDOUT_MOD != 0)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
                for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, stepSize=0.1,
                        subsamplingRate=1.0, seed=seed, maxBins=64)
    model = Pipeline(stages=[*indexers, assembler, gbt]).fit(train)
    scored = model.transform(feats).select(
        "claim_sk", "label", vector_to_array("probability")[1].cast("double").alias("fraud_score"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score",
                                        metricName="areaUnderROC").evaluate(
        scored.join(holdout.select("claim_sk"), "claim_sk", "left_semi"))
    return FraudResult(model, scored.select("claim_sk", "fraud_score"), float(auc), train.count())


def store_model(store, result: FraudResult) -> str:
    """Save the fitted pipeline beside a one-row metrics table in the store."""
    path = os.path.join(store.root, "models", "claim_fraud")
    result.model.write().overwrite().save(path)
    metrics = store.spark.createDataFrame([(path, result.holdout_auc, result.train_rows)],
                                          "model_path string, holdout_auc double, train_rows bigint")
    store.append("ops", "model_metrics", metrics)
    return path
