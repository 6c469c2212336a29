"""Reference SQL for the jobs whose result can be stated as a query.

Each ``sql/<job>.sql`` file is a DuckDB query over the input tables
registered as views under their own names. The test-suite runs both the
Spark job and this query on the same data and compares the results; the
SQL is a specification, not an execution path.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
