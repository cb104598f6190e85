"""A layered table store with all-or-nothing table writes.

Tables live under ``<root>/<layer>/<name>/<version>`` as Parquet. A write goes to a
fresh version folder; only after Spark has committed it is a one-row commit record
written to its own folder under ``<root>/_commits``. Readers resolve a table from the commit records, so a
write interrupted at any moment leaves no partial or doubled table: the half-written
folder is simply never named by a commit. Overwriting a table that is being read is
therefore also safe, and a previous version stays readable until the next is complete.

Commit records are tiny metadata rows (one per table write), the only thing read on the
driver. The root must be shared storage visible to every executor: by default a folder
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import os
import re
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMIT_SCHEMA = (
    "seq long, layer string, name string, op string, path string, run_id string, stage string, committed_at timestamp_ntz, "
    "parts string, emptied string, schema string"
)


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder on the cluster's shared checkpoint storage, from ``spark.checkpoint.dir``.

    Where the setting is absent, a local session uses a folder under its warehouse; any
    other session gets an error, because that default lies on one machine's own disk.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        conf = spark.sparkContext.getConf()
        base = conf.get("spark.checkpoint.dir", None)
        if not base:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return os.path.join(base, *parts) if parts else base


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named store root for one job run on shared storage."""
    return shared_root(spark, "lakegraph", f"{job}-{uuid.uuid4().hex[:12]}")


RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_releasing: dict[str, tuple[int, str | None]] = {}
_releasing_lock = threading.Lock()


@contextmanager
def exchanges_released(spark: SparkSession):
    """Queries started within it delete what they exchanged as soon as they end.

    Otherwise these files stay until the driver happens to collect its garbage, and those of all steps
    of a long job add up on the executors' disks. Writes may overlap; the last one restores the setting.
    """
    session = spark._jsparkSession.sessionUUID()
    with _releasing_lock:
        users, before = _releasing.get(session) or (0, spark.conf.get(RELEASE, None))
        _releasing[session] = users + 1, before
        spark.conf.set(RELEASE, True)
    try:
        yield
    finally:
        with _releasing_lock:
            users, before = _releasing.pop(session)
            if users > 1:
                _releasing[session] = users - 1, before
            elif before is None:
                spark.conf.unset(RELEASE)
            else:
                spark.conf.set(RELEASE, before)


def materialize(df: DataFrame, job: str, session: SparkSession | None = None) -> DataFrame:
    """Write an intermediate result once to shared storage and read it back, in another session if given.

    The result no longer depends on its lineage, survives lost executors, and joins of it
    start from plain exchanges, which adaptive execution can split at hot keys. What the write
    exchanged is deleted with its end.
    """
    path = new_run_root(df.sparkSession, job)
    with exchanges_released(df.sparkSession):
        df.write.parquet(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Commit:
    seq: int
    layer: str
    name: str
    op: str
    path: str
    run_id: str
    stage: str
    parts: str | None = None
    emptied: str | None = None
    schema: str | None = None

    def folders(self) -> dict[str, str]:
        """Where the version's files lie, by part; a version without parts is one."""
        if self.parts is None:
            return {self.path: self.path}
        return {p: f"{self.path}/{PART}={p}" for p in self.parts.split(",") if p}


PART = "_part"


class TableStore:
    """Named tables in layers, each write all-or-nothing."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._commits_dir = os.path.join(root, "_commits")
        self._log: list[Commit] | None = None
        self._lock = threading.Lock()
        self._made: set[str] = set()

    def _files(self, path: str):
        """A path and the file system that holds it."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark._jsc.hadoopConfiguration())

    # -- commit log

    def _read_log(self) -> list[Commit]:
        path, files = self._files(self._commits_dir)
        if not files.exists(path):  # no commit has been written yet
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).json(os.path.join(self._commits_dir, "*")).collect()
        out = [Commit(*[r[c.name] for c in fields(Commit)]) for r in rows]
        return sorted(out, key=lambda c: c.seq)

    def commits(self) -> list[Commit]:
        """The commit log, read once when first needed and then kept current by this store's own commits.

        One store object is the single writer of its root while a job runs; a restarted
        job opens a new store object and so reads the log afresh.
        """
        with self._lock:
            if self._log is None:
                self._log = self._read_log()
            return list(self._log)

    def refresh(self) -> None:
        self._log = None

    def _commit(self, layer: str, name: str, op: str, path: str, run_id: str, stage: str, parts: str | None = None,
                emptied: str | None = None, schema: str | None = None) -> None:
        seq = time.time_ns()
        values = {"seq": F.lit(seq).cast("bigint"), "layer": F.lit(layer), "name": F.lit(name), "op": F.lit(op),
                  "path": F.lit(path), "run_id": F.lit(run_id or ""), "stage": F.lit(stage or ""),
                  "committed_at": F.localtimestamp(),
                  **{k: F.lit(v).cast("string") for k, v in (("parts", parts), ("emptied", emptied), ("schema", schema))}}
        rec = self.spark.range(1).select(*[v.alias(k) for k, v in values.items()])
        self.commits()
        # One folder per record: concurrent commits never share an output folder.
        rec.write.mode("errorifexists").json(os.path.join(self._commits_dir, f"{seq:020d}-{uuid.uuid4().hex[:8]}"))
        with self._lock:
            self._log.append(Commit(seq, layer, name, op, path, run_id or "", stage or "", parts, emptied, schema))

    def _state(self, commits: list[Commit] | None = None) -> dict[tuple[str, str], dict[str, str]]:
        """The folders that make up each table, by part."""
        state: dict[tuple[str, str], dict[str, str]] = {}
        for c in commits if commits is not None else self.commits():
            key = (c.layer, c.name)
            if c.op == "replace":
                state[key] = c.folders()
            elif c.op in ("append", "parts"):
                state.setdefault(key, {}).update(c.folders())
                for part in (c.emptied or "").split(","):
                    state[key].pop(part, None)
            elif c.op == "drop":
                state.pop(key, None)
        return state

    # -- tables

    def tables(self, layer: str | None = None) -> list[tuple[str, str]]:
        return sorted(k for k in self._state() if layer is None or k[0] == layer)

    def exists(self, layer: str, name: str) -> bool:
        return (layer, name) in self._state()

    def read(self, layer: str, name: str) -> DataFrame:
        folders = self._state().get((layer, name))
        if folders is None:
            raise KeyError(f"table {layer}.{name} does not exist in {self.root}")
        return self._load(layer, name, list(folders.values()))

    def _load(self, layer: str, name: str, folders: list[str]) -> DataFrame:
        schema = next((c.schema for c in reversed(self.commits()) if (c.layer, c.name) == (layer, name) and c.path), None)
        if schema is None:
            return self.spark.read.format(self.fmt).load(folders)
        declared = StructType.fromJson(json.loads(schema))
        return self.spark.read.format(self.fmt).schema(declared).load(folders) if folders else self.spark.createDataFrame([], declared)

    def read_parts(self, layer: str, name: str, parts: Iterable[str]) -> DataFrame:
        """Only the given parts of a table written by ``write_parts``; parts without rows are left out."""
        folders = self._state()[layer, name]
        return self._load(layer, name, [folders[p] for p in parts if p in folders])

    def write_parts(self, layer: str, name: str, df: DataFrame, parts: Iterable[str] | None = None, run_id: str = "",
                    stage: str = "") -> None:
        """Write a table in parts, named by its text column ``_part``, which readers don't see.

        With ``parts``, only these are replaced, and emptied where df has no rows for them; the files of
        all others stay as they are. One commit makes all parts visible together.
        """
        path = os.path.join(self.root, layer, name, f"p-{uuid.uuid4().hex}")
        self._made.add(path)
        df.write.format(self.fmt).mode("errorifexists").partitionBy(PART).save(path)
        declared = StructType([f for f in df.schema if f.name != PART])
        read = self.spark.read.format(self.fmt).schema(StructType([*declared.fields, StructField(PART, StringType())]))
        written = {r[0] for r in read.load(path).select(PART).distinct().collect()}
        self._commit(layer, name, "replace" if parts is None else "parts", path, run_id, stage, ",".join(sorted(written)),
                     ",".join(sorted(set(parts or ()) - written)), declared.json())

    def write(self, layer: str, name: str, df: DataFrame, run_id: str = "", stage: str = "",
              partition_by: list[str] | None = None) -> str:
        """Replace a table (data and schema). Returns the new version's path."""
        path = os.path.join(self.root, layer, name, f"v-{uuid.uuid4().hex}")
        w = df.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        self._made.add(path)
        w.save(path)
        self._commit(layer, name, "replace", path, run_id, stage)
        return path

    def append(self, layer: str, name: str, df: DataFrame, run_id: str = "", stage: str = "") -> str:
        """Append rows to an append-only table (logs, audit); each append is all-or-nothing."""
        path = os.path.join(self.root, layer, name, f"a-{uuid.uuid4().hex}")
        self._made.add(path)
        df.write.format(self.fmt).mode("errorifexists").save(path)
        self._commit(layer, name, "append", path, run_id, stage)
        return path

    def drop(self, layer: str, name: str, run_id: str = "") -> None:
        """Drop a table from the store's view if it exists; files are left for retention."""
        if self.exists(layer, name):
            self._commit(layer, name, "drop", "", run_id, "")

    def remove_old_versions(self, layer: str | None = None) -> list[str]:
        """Delete the files of table versions that no reader resolves any more.

        Only versions that this store object wrote are deleted. Returns the paths of all other old
        versions, which whoever keeps the storage has to remove.
        """
        commits = self.commits()
        live = {folder for folders in self._state(commits).values() for folder in folders.values()}
        old = {folder: c.path for c in commits if c.path and layer in (None, c.layer) for folder in c.folders().values() if folder not in live}
        left = []
        for path, version in sorted(old.items()):
            target, files = self._files(path)
            if version in self._made:
                files.delete(target, True)
            elif files.exists(target):
                left.append(path)
        return left

    def mark(self, marker: str, run_id: str, stage: str) -> None:
        """Record that a stage of a run completed."""
        self._commit("_stages", marker, "mark", "", run_id, stage)

    def completed(self, run_id: str) -> set[tuple[str, str]]:
        """(layer, name) written, and ('_stages', stage) marked, by a run."""
        return {(c.layer, c.name) for c in self.commits() if c.run_id == run_id and c.op in ("replace", "mark")}


def run_concurrently(fn: Callable, items: Iterable, max_workers: int = 8) -> list:
    """Apply ``fn`` to independent items as concurrent Spark jobs; results keep the input order.

    Writes of small independent tables are dominated by job scheduling, so submitting them
    together keeps the cluster busy; large writes still use all executors each.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def log_store(spark: SparkSession) -> TableStore:
    """The store of logs that outlive a session; every row in it carries its run id.

    Spark adds a folder of its own to the checkpoint directory for each session; the logs lie beside these.
    """
    return TableStore(spark, os.path.join(os.path.dirname(shared_root(spark).rstrip("/")), "lakegraph-logs"))


def logged(spark: SparkSession, name: str, rows: DataFrame, run_id: str) -> DataFrame:
    """Append a run's rows to a log and return them as read back from it, without the run id."""
    logs = log_store(spark)
    logs.append("ops", name, rows.withColumn("run_id", F.lit(run_id)), run_id)
    return logs.read("ops", name).where(F.col("run_id") == run_id).drop("run_id")
