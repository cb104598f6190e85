"""Bronze and silver layers: loading raw sources, copying, counting and reconciling.

Every table write goes through ``TableStore`` and is all-or-nothing. Row counts of a
write come from an ``Observation`` on the write itself (one pass); checks that must be
independent of the written frame re-read the stored table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakegraph.model import INSURANCE, Model
from lakegraph.operators.integrity import union_all
from lakegraph.sources.store import TableStore, run_concurrently
from lakegraph.sources.tables import EXACT_CSV, read_csv, source_path

STATUS_SCHEMA = ("table_name string, status string, rows_written bigint, error string, "
                 "start_time timestamp_ntz, end_time timestamp_ntz")
AUDIT_SCHEMA = ("run_id string, job_name string, table_name string, start_time timestamp_ntz, "
                "end_time timestamp_ntz, status string, records bigint")


@dataclass(frozen=True)
class Source:
    """A raw source: the table it feeds, its location and format ('parquet' or 'csv')."""

    table: str
    location: str
    fmt: str = "parquet"


def default_sources(source_dir: str, model: Model = INSURANCE) -> list[Source]:
    return [Source(t, source_path(source_dir, t)) for t in model.table_names]


def read_raw(spark: SparkSession, src: Source, model: Model = INSURANCE) -> DataFrame:
    """A source as delivered: CSV values stay text, so bronze keeps what no type could hold."""
    if src.fmt == "csv":
        spec = model.table(src.table) if src.table in model.table_names else None
        return read_csv(spark, src.location, spec, multiline=True, options=EXACT_CSV, as_text=True)
    return spark.read.format(src.fmt).load(src.location)


class LoadError(RuntimeError):
    """One or more sources failed to load; ``statuses`` holds every table's outcome."""

    def __init__(self, statuses: list[dict]):
        self.statuses = statuses
        failed = [s["table_name"] for s in statuses if s["status"] == "failed"]
        super().__init__(f"bronze load failed for: {', '.join(failed)}")


def _now() -> dt.datetime:
    return dt.datetime.now()


def write_counted(store: TableStore, layer: str, name: str, df: DataFrame, run_id: str = "", stage: str = "") -> int:
    """Write a table and return the number of rows written, counted during the write."""
    obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
    store.write(layer, name, df.observe(obs, F.count(F.lit(1)).alias("rows")), run_id, stage)
    return int(obs.get["rows"])


def load_bronze(spark: SparkSession, store: TableStore, sources: list[Source], run_id: str | None = None,
                job_name: str = "bronze_job", retired: tuple[str, ...] = (), fail_fast: bool = False,
                skip_done: bool = False, model: Model = INSURANCE) -> list[dict]:
    """Replace each bronze table with all rows and columns of its source.

    Continues past a failed source and raises ``LoadError`` after the last one, unless
    ``fail_fast``, which raises at the first failure leaving later tables untouched.
    One audit record per table load is appended to ``ops.load_audit``.
    """
    run_id = run_id or uuid.uuid4().hex
    for t in retired:
        store.drop("bronze", t, run_id)
    done = store.completed(run_id) if skip_done else set()
    todo = [s for s in sources if ("bronze", s.table) not in done]

    def load(src: Source) -> dict:
        start = _now()
        try:
            rows = write_counted(store, "bronze", src.table, read_raw(spark, src, model), run_id, "bronze")
            return dict(table_name=src.table, status="success", rows_written=rows, error=None,
                        start_time=start, end_time=_now())
        except Exception as e:  # a source that cannot be read or written
            return dict(table_name=src.table, status="failed", rows_written=None,
                        error=(str(e).strip().splitlines() or [type(e).__name__])[0] or type(e).__name__,
                        start_time=start, end_time=_now())

    statuses: list[dict] = []
    try:
        if fail_fast:
            for src in todo:
                statuses.append(load(src))
                if statuses[-1]["status"] == "failed":
                    raise LoadError(statuses)
        else:
            statuses = run_concurrently(load, todo)
    finally:
        if statuses:
            audit = [(run_id, job_name, s["table_name"], s["start_time"], s["end_time"], s["status"],
                      s["rows_written"] or 0) for s in statuses]
            store.append("ops", "load_audit", spark.createDataFrame(audit, AUDIT_SCHEMA), run_id)
    if any(s["status"] == "failed" for s in statuses):
        raise LoadError(statuses)
    return statuses


def statuses_frame(spark: SparkSession, statuses: list[dict]) -> DataFrame:
    rows = [(s["table_name"], s["status"], s["rows_written"], s["error"], s["start_time"], s["end_time"])
            for s in statuses]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of every table in one job and one shuffle; an empty table reports 0.

    Each scan reads no column (only row counts), partial counts fold map-side per table.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = union_all([df.select(F.lit(name).alias("table_name")) for name, df in tables.items()]).groupBy(
        "table_name").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"))


def layer_tables(store: TableStore, layer: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: store.read(layer, n) for n in names}


def promote_copy(spark: SparkSession, store: TableStore, names: list[str], run_id: str = "",
                 retired: tuple[str, ...] = (), skip_done: bool = False) -> DataFrame:
    """Copy bronze tables to silver unchanged (nulls, repeats and bad values stay).

    bronze_rows are counted before the copy, silver_rows by re-reading what was written.
    """
    for t in retired:
        store.drop("silver", t, run_id)
    before = {r.table_name: r.row_count for r in row_counts(layer_tables(store, "bronze", names)).collect()}
    done = store.completed(run_id) if skip_done else set()
    run_concurrently(lambda n: store.write("silver", n, store.read("bronze", n), run_id, "silver"),
                     [n for n in names if ("silver", n) not in done])
    after = row_counts(layer_tables(store, "silver", names))
    b = spark.createDataFrame([(n, before[n]) for n in names], "table_name string, bronze_rows bigint")
    return b.join(after.withColumnRenamed("row_count", "silver_rows"), "table_name").select(
        "table_name", F.concat(F.lit("bronze."), "table_name").alias("bronze_table"),
        F.concat(F.lit("silver."), "table_name").alias("silver_table"), "bronze_rows", "silver_rows")


def multiset_difference_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows, and rows of each side unmatched in the other as multisets (nulls equal), in one aggregation."""
    cols = [F.col(f"`{c}`") for c in left.columns]
    tagged = (left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("left_only"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("right_only"))


class LayerMismatch(RuntimeError):
    pass


def reconcile_layers(bronze: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Per table: counts and multiset differences between bronze and silver, and a verdict."""
    out = []
    for name in bronze:
        d = multiset_difference_counts(bronze[name], silver[name])
        out.append(d.select(F.lit(name).alias("table_name"), F.col("left_rows").alias("bronze_rows"),
                            F.col("right_rows").alias("silver_rows"), F.col("left_only").alias("bronze_only"),
                            F.col("right_only").alias("silver_only")))
    r = union_all(out)
    return r.withColumn("passed", (F.col("bronze_rows") == F.col("silver_rows"))
                        & (F.col("bronze_only") == 0) & (F.col("silver_only") == 0))


def enforce_reconciled(report: DataFrame) -> None:
    failed = [r.table_name for r in report.where(~F.col("passed")).select("table_name").collect()]
    if failed:
        raise LayerMismatch("bronze and silver differ for: " + ", ".join(failed))
