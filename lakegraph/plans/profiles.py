"""Column profiles kept for every load, which can be merged without the loads' rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.operators.integrity import union_all
from lakegraph.sources.store import PART, TableStore, new_run_root
from lakegraph.sources.tables import read_source

# The time that decides which monthly load a row belongs to.
LOAD_TIMES = {"route_call_details": "call_start_dtm", "terminate_calls": "termination_dtm", "agent_event_details": "event_start_dtm"}
PRECISION = 14  # two to this power registers: a standard error of 0.8%


def column_profiles(rows: DataFrame, table: str, load: str) -> DataFrame:
    """Per load and column: rows, nulls and a sketch of the distinct values, in one pass over a table with a ``load`` column."""
    columns = [c for c in rows.columns if c != load]
    counts = rows.groupBy(F.col(load).alias("load")).agg(F.count(F.lit(1)).alias("n"), *[x for i, c in enumerate(columns) for x in (
        F.count(F.col(f"`{c}`")).alias(f"v{i}"), F.hll_sketch_agg(F.col(f"`{c}`").cast("string"), PRECISION).alias(f"s{i}"))])
    items = [F.struct(F.lit(c).alias("column_name"), (F.col("n") - F.col(f"v{i}")).alias("null_count"), F.col(f"s{i}").alias("sketch"))
             for i, c in enumerate(columns)]
    return counts.select(F.lit(table).alias("table_name"), "load", F.col("n").alias("row_count"), F.inline(F.array(*items)))


def keep_profiles(store: TableStore, profiles: DataFrame, loads: list[str] | None = None, run_id: str = "") -> None:
    """Store profiles by table and load. With ``loads`` ('table.load'), these replace the kept ones and all others stay."""
    store.write_parts("ops", "column_profiles", profiles.withColumn(PART, F.concat_ws(".", "table_name", "load")), loads, run_id)


def merged_profiles(store: TableStore) -> DataFrame:
    """The kept profiles of each load, and of all loads together under 'all'; a value counts once however many loads hold it."""
    kept = store.read("ops", "column_profiles")
    whole = kept.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch"))
    rows = kept.unionByName(whole.withColumn("load", F.lit("all")))
    distinct = F.when(F.col("null_count") < F.col("row_count"), F.hll_sketch_estimate("sketch")).otherwise(0)
    return rows.select("table_name", "column_name", "load", "row_count", "null_count", distinct.cast("double").alias("approx_distinct"))


def load_profile_merge(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Profile each monthly load of the contact-centre tables, keep the profiles, and merge the kept ones."""
    store, profiles = store or TableStore(spark, new_run_root(spark, "load_profiles")), []
    for table, time in LOAD_TIMES.items():
        month = F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("undated"))
        profiles.append(column_profiles(read_source(spark, source_dir, table).withColumn("_load", month), table, "_load"))
    keep_profiles(store, union_all(profiles))
    return merged_profiles(store)
