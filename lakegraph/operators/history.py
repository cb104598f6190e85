"""Validity history (type-2 slowly changing dimensions) and keyed upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegraph.functions import norm_code, ntz_literal
from lakegraph.operators.graph import pick_one_per_key

OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def latest_rows(df: DataFrame, key: str, updated: str) -> DataFrame:
    """One row per key: the one with the greatest ``updated`` (remaining columns break ties)."""
    return pick_one_per_key(df.where(F.col(key).isNotNull()), key, [updated])


def current_versions(versions: DataFrame, entity: str, version_key: str, effective: str,
                     carry: list[str], flag: str = "current_ind") -> DataFrame:
    """Per entity: its version with the latest ``effective`` (ties: larger version key), plus counts.

    ``versions`` holds one row per version key. Adds versions (distinct version keys) and
    flagged_current (versions whose flag reads 'Y' after trimming and upper-casing).
    """
    best = versions.groupBy(entity).agg(
        F.max(F.struct(F.col(effective), F.col(version_key), *[F.col(c) for c in carry])).alias("_b"),
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.count_if(norm_code(flag) == "Y").cast("int").alias("flagged_current"))
    return best.select(entity, F.col(f"_b.{version_key}").alias(version_key), *[F.col(f"_b.{c}").alias(c) for c in carry],
                       F.col(f"_b.{effective}").alias(effective), "versions", "flagged_current")


def window_overlaps(versions: DataFrame, entity: str, version_key: str, start: str, end: str) -> DataFrame:
    """Pairs of versions of one entity whose half-open [start, end) windows share an instant."""
    v = versions.select(entity, version_key, start, end).where(F.col(start) < F.col(end))
    a = v.select(*[F.col(c).alias(f"a_{c}") for c in v.columns])
    b = v.select(*[F.col(c).alias(f"b_{c}") for c in v.columns])
    j = a.join(b, (F.col(f"a_{entity}") == F.col(f"b_{entity}")) & (F.col(f"a_{version_key}") < F.col(f"b_{version_key}"))
               & (F.col(f"a_{start}") < F.col(f"b_{end}")) & (F.col(f"b_{start}") < F.col(f"a_{end}")))
    return j.select(F.col(f"a_{entity}").alias(entity), F.col(f"a_{version_key}").alias(f"{version_key}_a"),
                    F.col(f"b_{version_key}").alias(f"{version_key}_b"),
                    F.greatest(f"a_{start}", f"b_{start}").alias("overlap_start"),
                    F.least(f"a_{end}", f"b_{end}").alias("overlap_end"))


def upsert_latest(target: DataFrame, batch: DataFrame, key: str, updated: str) -> DataFrame:
    """Merge a batch into a table by key, the most recently updated row winning; no key repeats.

    A target row never loses to an older batch row; merging the same batch again, or in
    another order, gives the same table.
    """
    return latest_rows(target.unionByName(batch.select(*target.columns)), key, updated)


def apply_type2(history: DataFrame, changes: DataFrame, entity: str, version_key: str, at: dt.datetime,
                changed: dict, effective: str = "effective_dtm", expiry: str = "expiry_dtm",
                flag: str = "current_ind", updated: str | None = "updated_dtm") -> DataFrame:
    """Apply changes as type-2 history: close the changed current version and add a new current one.

    ``history`` holds one row per version; ``changes`` lists the entities (column ``entity``)
    changing at time ``at`` to the values in ``changed``. A new version's key is its
    predecessor's key plus 10^d, where d is the number of digits of the largest existing
    key: distinct predecessors give distinct keys, all above every existing key, with no
    global ranking. Re-applying the same changes at the same ``at`` changes nothing: an
    entity whose current version already starts at ``at`` is left as it is.
    """
    top = history.agg(F.max(version_key)).first()[0] or 0
    offset = 10 ** len(str(abs(int(top))))
    cur = current_versions(history, entity, version_key, effective, [], flag).select(
        entity, F.col(version_key).alias("_cur"), F.col(effective).alias("_cur_eff"))
    todo = (changes.select(entity).distinct().join(cur, entity)
            .where(F.col("_cur_eff") < ntz_literal(at)).select(F.col("_cur").alias(version_key), F.lit(True).alias("_close")))
    marked = history.join(todo, version_key, "left")
    closed = marked.select(*[
        (F.when(F.col("_close"), ntz_literal(at)).otherwise(F.col(c)) if c == expiry else
         F.when(F.col("_close"), F.lit("N")).otherwise(F.col(c)) if c == flag else F.col(c)).alias(c)
        for c in history.columns])
    overrides = {version_key: F.col(version_key) + F.lit(offset), effective: ntz_literal(at),
                 expiry: ntz_literal(OPEN_END), flag: F.lit("Y")}
    if updated:
        overrides[updated] = ntz_literal(at)
    overrides.update({c: F.lit(v) for c, v in changed.items()})
    new = marked.where(F.col("_close")).select(
        *[overrides.get(c, F.col(c)).cast(history.schema[c].dataType).alias(c) for c in history.columns])
    return closed.unionByName(new)
