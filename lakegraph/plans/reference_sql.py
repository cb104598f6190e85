"""DuckDB reference SQL for the jobs, one ``<query>.sql`` file beside the job modules.

Each file states, over views named after the source tables, what the job of the same
name returns. The test suite runs both and compares the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for f in sorted(os.listdir(SQL_DIR)):
            if f.endswith(".sql"):
                with open(os.path.join(SQL_DIR, f)) as fh:
                    out[f[:-4]] = fh.read()
    return out
