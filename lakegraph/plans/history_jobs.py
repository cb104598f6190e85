"""Party validity-history jobs over a directory of source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegraph.operators import history as H
from lakegraph.sources.tables import read_source


def party_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per party_sk: its most recently updated row."""
    return H.latest_rows(read_source(spark, source_dir, "party"), "party_sk", "updated_dtm")


def scd_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every party business key, with version and current-flag counts."""
    return H.current_versions(party_versions(spark, source_dir), "party_bk", "party_sk", "effective_dtm",
                              ["party_name", "party_status_cd"]).select(
        "party_bk", "party_sk", "party_name", "party_status_cd", "effective_dtm", "versions", "flagged_current")


def scd_window_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of versions of one party whose validity windows overlap."""
    return H.window_overlaps(party_versions(spark, source_dir), "party_bk", "party_sk", "effective_dtm", "expiry_dtm")
