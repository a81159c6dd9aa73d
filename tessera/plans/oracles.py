"""SQL statements, for DuckDB, of queries whose result plain SQL can state; tests compare the Spark jobs with them."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
ORACLE_QUERIES = ["upsert_catalog", "pending_work", "coarse_raw_ndvi", "land_filter",
                  "granule_completeness", "validate_chunks"
                  ]


def oracle_sql() -> dict[str, str]:
    out = {}
    for name in ORACLE_QUERIES:
        with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
            out[name] = fh.read()
    return out
