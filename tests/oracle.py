"""Compare a Spark job's result with a DuckDB reference query over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(norm(x) for x in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def compare(df, con, sql: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if list(scols) != list(dcols):
        return f"columns differ: spark={scols} duckdb={dcols}"
    if srows != drows:
        only_s = list((srows - drows).elements())[:5]
        only_d = list((drows - srows).elements())[:5]
        return (f"rows differ: spark={sum(srows.values())} duckdb={sum(drows.values())}; "
                f"only spark {only_s}; only duckdb {only_d}")
    return None
