"""Structured Streaming jobs over arriving extract files.

Sources are file streams over a landing folder or glob, read with the table's declared
schema, in file order, in micro-batches of many files up to a total size: a backlog takes few
batches, however many files it lies in. Sinks are ``foreachBatch`` writers into
a ``TableStore``: every table write of a batch is committed under the stream's name and the
batch id. A batch replayed after a restart (Spark re-runs the last uncommitted batch) repeats
only the writes that are missing, so a stop between two of them neither loses nor doubles rows. Progress lives
in the query's checkpoint folder on shared storage. Results include late rows: no
watermark drops anything. What has to be known of earlier rows lies in appended tables of the store, not
in executors' memory, and no batch writes it again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.functions import epoch_micros
from lakegraph.model import INSURANCE
from lakegraph.operators import graph as G
from lakegraph.operators.integrity import parent_keys
from lakegraph.sources.store import TableStore, new_run_root
from lakegraph.sources.tables import read_source

ORDER = ["_time", "_file", "_row"]  # in which rows arrive
BATCH_BYTES = 1 << 30


def table_glob(source_dir: str, table: str) -> str:
    """A glob naming one table's file(s) in a source folder, usable as a file-stream path."""
    return os.path.join(source_dir, f"{table}[.]parquet")


def file_stream(spark: SparkSession, path: str, table: str, batch_bytes: int | None = None) -> DataFrame:
    """Stream a table's files with its declared schema, adding the file-order columns _time, _file, _row.

    A batch takes files up to ``batch_bytes`` altogether, and always at least one.
    """
    schema = INSURANCE.table(table).schema
    s = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES).parquet(path)
    return s.select("*", F.col("_metadata.file_modification_time").alias("_time"),
                    F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


class BatchSink:
    """Exactly-once table writes into a store, keyed by stream name, batch id and table."""

    def __init__(self, store: TableStore, stream: str):
        self.store = store
        self.stream = stream

    def _committed(self, batch_id: int, layer: str, name: str) -> bool:
        return any((c.run_id, c.stage, c.layer, c.name) == (self.stream, f"batch-{batch_id}", layer, name)
                   for c in self.store.commits())

    def done(self, batch_id: int) -> bool:
        """Whether every write of the batch was committed."""
        return self._committed(batch_id, "_stages", f"{self.stream}-batch-{batch_id}")

    def append(self, layer: str, name: str, df: DataFrame, batch_id: int) -> None:
        if not self._committed(batch_id, layer, name):
            self.store.append(layer, name, df, self.stream, f"batch-{batch_id}")

    def replace(self, layer: str, name: str, df: DataFrame, batch_id: int) -> None:
        if not self._committed(batch_id, layer, name):
            self.store.write(layer, name, df, self.stream, f"batch-{batch_id}")

    def rows(self, batch_id: int, layer: str, name: str, earlier: bool = False) -> DataFrame | None:
        """What a batch, or all ``earlier`` ones, appended to a table; None where they have written nothing.

        Follow-up writes start from these rows, which a replayed batch finds as they were.
        """
        paths = [c.path for c in self.store.commits() if (c.run_id, c.layer, c.name) == (self.stream, layer, name)
                 and (c.stage == f"batch-{batch_id}") != earlier]
        return self.store.spark.read.format(self.store.fmt).load(paths) if paths else None

    def finish(self, batch_id: int) -> None:
        self.store.mark(f"{self.stream}-batch-{batch_id}", self.stream, f"batch-{batch_id}")


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop (restartable from the checkpoint)."""
    q = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _idempotent(sink: BatchSink, body: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    def handle(df: DataFrame, batch_id: int) -> None:
        if sink.done(batch_id):
            return
        body(df, batch_id)
        sink.finish(batch_id)
    return handle


def _store(spark: SparkSession, job: str) -> tuple[TableStore, str]:
    root = new_run_root(spark, job)
    return TableStore(spark, root), os.path.join(root, "_checkpoint")


def _data(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_")])


# ---------------------------------------------------------------- bronze ingest


def ingest_to_bronze(spark: SparkSession, path: str, store: TableStore, checkpoint: str,
                     table: str = "agent_event_details") -> None:
    """Append every arriving row unchanged to bronze; files whose own schema differs are rejected whole."""
    declared = INSURANCE.table(table).schema
    sink = BatchSink(store, f"bronze_{table}")

    def body(df: DataFrame, batch_id: int) -> None:
        files = [unquote(r._file) for r in df.distinct().collect()]  # given as URIs
        bad = [f for f in files if spark.read.parquet(f).schema.simpleString() != declared.simpleString()]
        # Reading the good files by path keeps a column of another type from failing the whole batch.
        good = spark.read.schema(declared).parquet(*[f for f in files if f not in bad]) if len(bad) < len(files) else (
            spark.createDataFrame([], declared))
        sink.append("bronze", table, good, batch_id)
        if bad:
            rejected = spark.createDataFrame([(f, batch_id) for f in bad], "file string, batch_id long")
            sink.append("ops", f"{table}_rejected_files", rejected, batch_id)

    # The stream itself only names the files, so it reads no column that might have another type.
    run_until_caught_up(file_stream(spark, path, table).select("_file"), _idempotent(sink, body), checkpoint)


def stream_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent events ingested incrementally into bronze; the bronze table once all input is consumed."""
    store, cp = _store(spark, "stream_bronze_ingest")
    ingest_to_bronze(spark, table_glob(source_dir, "agent_event_details"), store, cp)
    return store.read("bronze", "agent_event_details")


# ---------------------------------------------------------------- windowed counts


def call_volume_windows(spark: SparkSession, path: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Distinct calls per routing queue and hourly event-time window, late rows included.

    Each batch appends the (window, queue, call) triples that no earlier one had, then adds their
    counts to the stored result.
    """
    calls = file_stream(spark, path, "route_call_details").where(
        F.col("call_start_dtm").isNotNull() & F.col("route_call_sk").isNotNull())
    triple = ["window_start", "routing_queue_cd", "route_call_sk"]
    keys = calls.select(F.window("call_start_dtm", "1 hour").start.cast("timestamp_ntz").alias("window_start"), *triple[1:])
    sink = BatchSink(store, "call_volume_windows")

    def body(df: DataFrame, batch_id: int) -> None:
        fresh, seen = df.distinct(), sink.rows(batch_id, "stream", "windowed_calls", earlier=True)
        if seen is not None:
            same = [fresh[c].eqNullSafe(seen[c]) for c in triple]
            fresh = fresh.join(seen, same, "left_anti")
        sink.append("stream", "windowed_calls", fresh, batch_id)
        counts = sink.rows(batch_id, "stream", "windowed_calls").groupBy(*triple[:2]).agg(F.count(F.lit(1)).alias("calls"))
        if store.exists("stream", "call_volume_windows"):
            counts = counts.unionByName(store.read("stream", "call_volume_windows").select(counts.columns))
        sink.replace("stream", "call_volume_windows", counts.groupBy(*triple[:2]).agg(F.sum("calls").alias("calls")).select(
            "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "routing_queue_cd", "calls"), batch_id)

    run_until_caught_up(keys, _idempotent(sink, body), checkpoint)
    return store.read("stream", "call_volume_windows")


def stream_call_volume_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly distinct-call counts per routing queue over a stream of routed calls."""
    store, cp = _store(spark, "stream_call_volume_windows")
    return call_volume_windows(spark, table_glob(source_dir, "route_call_details"), store, cp)


# ---------------------------------------------------------------- sessions


def sessionize(events: DataFrame, entity: str, ts: str, gap_seconds: int, row_cols: list[str]) -> DataFrame:
    """Activity sessions per entity: consecutive starts less than ``gap_seconds`` apart.

    Skew-safe: whether a row starts a session is decided within (entity, gap-sized time
    bucket) plus the rows of the bucket before; session numbers come from a per-day
    prefix count (a window over days, not rows) plus a running count within the day.
    """
    micro = epoch_micros(ts)
    gap = gap_seconds * 1_000_000
    e = (events.where(F.col(entity).isNotNull() & F.col(ts).isNotNull()).select(entity, ts, *row_cols).distinct()
         .withColumn("_t", micro))
    times = e.select(entity, "_t").distinct().withColumn("_b", F.floor(F.col("_t") / F.lit(gap)))
    own = times.select(entity, "_b", "_t", F.lit(True).alias("_own"))
    offered = times.select(entity, (F.col("_b") + 1).alias("_b"), "_t", F.lit(False).alias("_own"))
    w = Window.partitionBy(entity, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    starts = (own.unionByName(offered).withColumn("_prev", F.max("_t").over(w))
              .where(F.col("_own")).select(entity, "_t", (F.col("_prev").isNull()
                                                           | (F.col("_t") - F.col("_prev") >= gap)).alias("_start")))
    day = F.floor(F.col("_t") / F.lit(86_400_000_000))
    starts = starts.withColumn("_d", day)
    per_day = starts.groupBy(entity, "_d").agg(F.count_if("_start").alias("_n"))
    per_day = per_day.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy(entity).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(entity, "_d").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (starts.join(per_day.select(entity, "_d", "_before"), [entity, "_d"])
                .withColumn("_seq", F.col("_before") + F.sum(F.col("_start").cast("int")).over(within)))
    rows = e.join(numbered.select(entity, "_t", "_seq"), [entity, "_t"])
    return rows.groupBy(entity, "_seq").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("_last"), F.count(F.lit(1)).cast("bigint").alias("events")
    ).select(entity, F.col("session_start").cast("timestamp_ntz").alias("session_start"),
             (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).cast("timestamp_ntz").alias("session_end"),
             "events")


def joined_sessions(sessions: DataFrame, entity: str) -> DataFrame:
    """Sessions of different rows brought together: those less than the gap apart become one.

    ``session_end`` lies one gap after the last start, so a session that starts before it continues.
    """
    order = Window.partitionBy(entity).orderBy("session_start", "session_end")
    until = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = sessions.withColumn("_new", F.coalesce(F.col("session_start") >= until, F.lit(True)).cast("int"))
    return (marked.withColumn("_seq", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(entity, "_seq").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                         F.sum("events").alias("events")).drop("_seq"))


def agent_sessions(spark: SparkSession, path: str, store: TableStore, checkpoint: str, gap_seconds: int = 1800) -> DataFrame:
    """Keep the distinct agent events seen so far and, each batch, join the sessions of its new ones to the stored sessions."""
    cols = INSURANCE.table("agent_event_details").column_names
    sink = BatchSink(store, "agent_sessions")

    def body(df: DataFrame, batch_id: int) -> None:
        rows, seen = _data(df).where("agent_sk IS NOT NULL AND event_start_dtm IS NOT NULL").distinct(), sink.rows(
            batch_id, "stream", "agent_event_rows", earlier=True)
        if seen is not None:
            rows = rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in cols], "left_anti")
        sink.append("stream", "agent_event_rows", rows, batch_id)
        sessions = sessionize(sink.rows(batch_id, "stream", "agent_event_rows"), "agent_sk", "event_start_dtm", gap_seconds,
                              [c for c in cols if c not in ("agent_sk", "event_start_dtm")])
        if store.exists("stream", "agent_sessions"):
            sessions = joined_sessions(store.read("stream", "agent_sessions").unionByName(sessions), "agent_sk")
        sink.replace("stream", "agent_sessions", sessions, batch_id)

    run_until_caught_up(file_stream(spark, path, "agent_event_details"), _idempotent(sink, body), checkpoint)
    return store.read("stream", "agent_sessions")


def stream_agent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent activity sessions (30-minute inactivity gap) over a stream of agent events."""
    store, cp = _store(spark, "stream_agent_sessions")
    return agent_sessions(spark, table_glob(source_dir, "agent_event_details"), store, cp)


# ---------------------------------------------------------------- quality


def quarantine_events(spark: SparkSession, path: str, agents: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Validate each arriving agent event; accepted rows pass on, the rest are quarantined with reasons."""
    known = parent_keys(agents, "agent_sk").withColumnRenamed("k", "_agent").withColumn("_known", F.lit(True))
    checks = [
        ("agent_event_sk_null", F.col("agent_event_sk").isNull()),
        ("agent_sk_null", F.col("agent_sk").isNull()),
        ("route_call_sk_null", F.col("route_call_sk").isNull()),
        ("agent_unknown", F.col("agent_sk").isNotNull() & F.col("_known").isNull()),
        ("end_before_start", F.coalesce(F.col("event_end_dtm") < F.col("event_start_dtm"), F.lit(False))),
    ]
    checked = (file_stream(spark, path, "agent_event_details")
               .join(known, F.col("agent_sk") == F.col("_agent"), "left")
               .withColumn("_failed", F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]),
                                               lambda x: x.isNotNull())))
    cols = INSURANCE.table("agent_event_details").column_names
    sink = BatchSink(store, "event_quality")

    def body(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        sink.append("stream", "accepted_events", df.where(F.size("_failed") == 0).select(*cols), batch_id)
        sink.append("ops", "event_quarantine", df.where(F.size("_failed") > 0).select(
            *cols, F.col("_failed").alias("failed_rules"), F.lit(batch_id).alias("batch_id")), batch_id)
        counts = df.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.size("_failed") == 0).alias("accepted"),
                        F.count_if(F.size("_failed") > 0).alias("quarantined")).withColumn("batch_id", F.lit(batch_id))
        sink.append("ops", "event_quality_batches", counts, batch_id)
        df.unpersist()

    run_until_caught_up(checked, _idempotent(sink, body), checkpoint)
    return store.read("stream", "accepted_events")


def stream_quality_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted agent events after row-level streaming validation; the rest are quarantined."""
    store, cp = _store(spark, "stream_quality_quarantine")
    return quarantine_events(spark, table_glob(source_dir, "agent_event_details"),
                             read_source(spark, source_dir, "agents"), store, cp)


# ---------------------------------------------------------------- stream-stream join


def call_termination_join(spark: SparkSession, calls_path: str, terms_path: str, store: TableStore,
                          checkpoint: str) -> DataFrame:
    """Each call matched to terminations within a day of its start, as both streams arrive.

    Both sides are appended to the store. A batch's calls meet all terminations so far, its
    terminations also the earlier calls, so a late row on either side still finds its match.
    """
    call, term = ["c_key", "call_start_dtm"], ["t_key", "termination_call_sk", "termination_dtm"]
    calls = file_stream(spark, calls_path, "route_call_details").select(F.col("route_call_sk").alias("c_key"), "call_start_dtm")
    terms = file_stream(spark, terms_path, "terminate_calls").select(
        F.col("route_call_sk").alias("t_key"), "termination_call_sk", "termination_dtm")
    both = calls.where("c_key IS NOT NULL AND call_start_dtm IS NOT NULL").unionByName(
        terms.where("t_key IS NOT NULL AND termination_dtm IS NOT NULL"), allowMissingColumns=True)
    sink = BatchSink(store, "call_termination_join")

    def matches(calls: DataFrame, terms: DataFrame) -> DataFrame:
        near = "c_key = t_key AND termination_dtm >= call_start_dtm AND termination_dtm <= call_start_dtm + INTERVAL 1 DAY"
        return calls.join(terms, F.expr(near)).select(
            F.col("c_key").alias("route_call_sk"), "termination_call_sk", "call_start_dtm", "termination_dtm")

    def body(df: DataFrame, batch_id: int) -> None:
        sink.append("stream", "arrived_calls", df.where("c_key IS NOT NULL").select(*call).distinct(), batch_id)
        sink.append("stream", "arrived_terminations", df.where("t_key IS NOT NULL").select(*term).distinct(), batch_id)
        found = matches(sink.rows(batch_id, "stream", "arrived_calls"), store.read("stream", "arrived_terminations"))
        earlier = sink.rows(batch_id, "stream", "arrived_calls", earlier=True)
        if earlier is not None:
            found = found.unionByName(matches(earlier, sink.rows(batch_id, "stream", "arrived_terminations")))
        sink.append("stream", "call_terminations", found, batch_id)

    run_until_caught_up(both, _idempotent(sink, body), checkpoint)
    matched = store.read("stream", "call_terminations").distinct()
    secs = F.floor((epoch_micros("termination_dtm") - epoch_micros("call_start_dtm")) / F.lit(1_000_000)).cast("bigint")
    return matched.withColumn("seconds_to_termination", secs)


def stream_call_termination_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed calls joined with terminations within a day of the call start, both as streams."""
    store, cp = _store(spark, "stream_call_termination_join")
    return call_termination_join(spark, table_glob(source_dir, "route_call_details"),
                                 table_glob(source_dir, "terminate_calls"), store, cp)


# ---------------------------------------------------------------- de-duplication


def dedupe_events(spark: SparkSession, path: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep the first arrival (file order) of each agent_event_sk, however late a repeat comes.

    Within a batch the earliest row per key is chosen by an aggregate over the file order;
    keys already kept are held in the stored output and anti-joined away.
    """
    cols = INSURANCE.table("agent_event_details").column_names
    sink = BatchSink(store, "event_dedupe")

    def body(df: DataFrame, batch_id: int) -> None:
        keyed = df.where(F.col("agent_event_sk").isNotNull())
        first = keyed.groupBy("agent_event_sk").agg(F.min(F.struct(*ORDER, *[F.col(c) for c in cols])).alias("r"))
        first = first.select(*[F.col(f"r.{c}").alias(c) for c in cols])
        if store.exists("stream", "first_events"):
            first = first.join(store.read("stream", "first_events").select("agent_event_sk"), "agent_event_sk", "left_anti")
        sink.append("stream", "first_events", first, batch_id)

    run_until_caught_up(file_stream(spark, path, "agent_event_details"), _idempotent(sink, body), checkpoint)
    return store.read("stream", "first_events")


def stream_event_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-arriving row of every agent event key over a stream of agent events."""
    store, cp = _store(spark, "stream_event_dedupe")
    return dedupe_events(spark, table_glob(source_dir, "agent_event_details"), store, cp)


# ---------------------------------------------------------------- graph upsert


def graph_upsert_stream(spark: SparkSession, path: str, calls: DataFrame, agents: DataFrame, store: TableStore,
                        checkpoint: str) -> DataFrame:
    """Upsert AgentEventDetail nodes and add HAS_AGENT_EVENT and PERFORMS edges, batch by batch.

    Of a repeated id the row that arrived last wins. Batches append their nodes; once the stream is caught
    up, one upsert brings the node table up to date with all of them, instead of one rewrite for each.
    """
    spec = INSURANCE.table("agent_event_details")
    call_keys, agent_keys = parent_keys(calls, "route_call_sk"), parent_keys(agents, "agent_sk")
    sink = BatchSink(store, "graph_stream")

    def body(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*spec.column_names, F.unix_micros("_time").alias("arrived_time"), F.col("_file").alias("arrived_file"))
        nodes = G.project_nodes(rows, spec.label, spec.key).withColumn("arrived_batch", F.lit(batch_id))
        sink.append("stream", "arrived_nodes", nodes, batch_id)
        keyed = sink.rows(batch_id, "stream", "arrived_nodes")
        has = (keyed.where(F.col("route_call_sk").isNotNull())
               .join(call_keys, F.col("route_call_sk") == F.col("k"), "left_semi")
               .select(F.lit("HAS_AGENT_EVENT").alias("rel_type"), F.col("route_call_sk").cast("string").alias("src_id"),
                       F.col("agent_event_sk").cast("string").alias("dst_id")))
        perf = (keyed.where(F.col("agent_sk").isNotNull())
                .join(agent_keys, F.col("agent_sk") == F.col("k"), "left_semi")
                .select(F.lit("PERFORMS").alias("rel_type"), F.col("agent_sk").cast("string").alias("src_id"),
                        F.col("agent_event_sk").cast("string").alias("dst_id")))
        new = has.unionByName(perf).distinct()
        if store.exists("edge", "agent_event_edges"):
            new = new.join(store.read("edge", "agent_event_edges"), ["rel_type", "src_id", "dst_id"], "left_anti")
        sink.append("edge", "agent_event_edges", new, batch_id)

    run_until_caught_up(file_stream(spark, path, "agent_event_details"), _idempotent(sink, body), checkpoint)
    merged = max((c.seq for c in store.commits() if (c.layer, c.name) == ("node", spec.label)), default=0)
    waiting = [c.path for c in store.commits() if (c.layer, c.name) == ("stream", "arrived_nodes") and c.seq > merged]
    if waiting:
        arrived, order = spark.read.format(store.fmt).load(waiting), ["arrived_batch", "arrived_time", "arrived_file"]
        previous = store.read("node", spec.label) if store.exists("node", spec.label) else arrived.drop(*order).limit(0)
        store.write("node", spec.label, G.upsert_nodes(previous, arrived, "id", order).drop("outcome", *order), "graph_stream")
    return store.read("edge", "agent_event_edges")


def stream_graph_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The agent-event edge table kept current from a stream of agent events."""
    store, cp = _store(spark, "stream_graph_upsert")
    return graph_upsert_stream(spark, table_glob(source_dir, "agent_event_details"),
                               read_source(spark, source_dir, "route_call_details"),
                               read_source(spark, source_dir, "agents"), store, cp)
