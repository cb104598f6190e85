"""Analytical jobs over a directory of source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.model import IVR_AGENT_SK
from lakegraph.operators import analytics as A
from lakegraph.operators import components as C
from lakegraph.operators import ranking
from lakegraph.sources.tables import read_source, read_sources


def party_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer view per party business key: versions, policies, claims, requests and calls."""
    t = read_sources(spark, source_dir, ["party", "policies", "fact_claim", "service_request", "route_call_details"])
    return A.party_360(t["party"], t["policies"], t["fact_claim"], t["service_request"], t["route_call_details"])


def claim_payment_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was paid on each claim against its settlement amount."""
    return A.claim_payment_balance(read_source(spark, source_dir, "fact_claim"),
                                   read_source(spark, source_dir, "claim_payment"))


def claim_date_sanity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims whose loss falls outside their policy period or whose report precedes the loss."""
    return A.claim_date_sanity(read_source(spark, source_dir, "fact_claim"), read_source(spark, source_dir, "policies"))


def call_termination_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls whose termination records are missing, repeated, foreign or early."""
    return A.call_termination_consistency(read_source(spark, source_dir, "route_call_details"),
                                          read_source(spark, source_dir, "terminate_calls"))


def agent_handle_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each agent's events, calls and handle time, the virtual IVR agent included."""
    return A.agent_handle_time(read_source(spark, source_dir, "agents"),
                               read_source(spark, source_dir, "agent_event_details"))


def repeat_callers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls placed within seven days after the same customer's previous call."""
    return A.repeat_callers(read_source(spark, source_dir, "route_call_details"))


def product_loss_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium, settled claims and loss ratio per line of business."""
    t = read_sources(spark, source_dir, ["policies", "product", "fact_claim"])
    return A.product_loss_ratio(t["policies"], t["product"], t["fact_claim"])


def shared_contact_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email addresses shared by more than one party business key."""
    return A.shared_emails(read_source(spark, source_dir, "party"))


def shared_contact_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households: connected components of party business keys sharing an email or phone."""
    party = read_source(spark, source_dir, "party")
    links = A.contact_links(party)
    nodes = party.where(F.col("party_bk").isNotNull()).select(F.col("party_bk").alias("node")).distinct()
    # Contacts become nodes of their own (prefixed so they never equal a party key).
    edges = links.select(F.col("party_bk").alias("src"), F.concat(F.lit("contact:"), "contact").alias("dst"))
    contacts = edges.select(F.col("dst").alias("node")).distinct()
    comp = C.connected_components(nodes.unionByName(contacts), edges)
    parties = comp.join(nodes, "node")
    per = parties.groupBy("component").agg(F.min("node").alias("component_id"),
                                           F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return parties.join(per, "component").select(F.col("node").alias("party_bk"), "component_id", "component_size")


def top_callers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty customers with the most distinct calls."""
    return A.top_callers(read_source(spark, source_dir, "route_call_details"), 20)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per routing queue."""
    return A.duration_quantiles(read_source(spark, source_dir, "route_call_details"))


def near_duplicate_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Party business keys probably registered twice: same birth date, very similar names."""
    return A.near_duplicate_pairs(read_source(spark, source_dir, "party"), 0.5)


def agent_overlapping_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of a human agent's handling events that overlap in time."""
    return A.overlapping_events(read_source(spark, source_dir, "agent_event_details"), IVR_AGENT_SK)


def service_request_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service-request volume, open count, median hours and share resolved within two days, per type."""
    return A.request_resolution(read_source(spark, source_dir, "service_request"))


def claim_fraud_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud score for every claim from a model trained on investigated claims outside the holdout."""
    from lakegraph.operators import fraud
    from lakegraph.sources.store import TableStore, new_run_root

    t = read_sources(spark, source_dir, ["fact_claim", "policies", "claim_payment"])
    store = TableStore(spark, new_run_root(spark, "claim_fraud_model"))
    result = fraud.train_and_score(t["fact_claim"], t["policies"], t["claim_payment"])
    fraud.store_model(store, result)
    return result.scores


def call_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly call volume forecast per routing queue for the next two weeks."""
    from lakegraph.operators import forecast

    return forecast.hourly_forecast(read_source(spark, source_dir, "route_call_details"), horizon_hours=14 * 24)


def call_volume_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the call-volume forecast per routing queue over the last two weeks, which it has not seen."""
    from lakegraph.operators import forecast

    return forecast.forecast_accuracy(read_source(spark, source_dir, "route_call_details"), holdout_hours=14 * 24)


def claim_development_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative claim payments per accident quarter and quarters since, the basis for reserving."""
    return A.development_triangle(read_source(spark, source_dir, "fact_claim"),
                                  read_source(spark, source_dir, "claim_payment"))


def service_fact_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered service-request facts against the requests they count."""
    return A.service_fact_issues(read_source(spark, source_dir, "service_request"),
                                 read_source(spark, source_dir, "fact_service_request"))


def agent_handoff_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agents scored by where handed-over calls end up."""
    events = read_source(spark, source_dir, "agent_event_details")
    return ranking.walk_shares(ranking.handoffs(events)).withColumnRenamed("node", "agent_sk")
