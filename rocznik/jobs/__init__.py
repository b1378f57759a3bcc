"""Runnable jobs over a folder of landed and stored tables.

Each job takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` dataset each: observations, api_pages, registry,
measure_catalog, stored_unit_map, stored_area, stored_year, stored_fact) and
returns a DataFrame.  Jobs that must leave tables behind write them to a
fresh folder under the session's ``spark.checkpoint.dir``.

Beside the job modules, ``<job>.sql`` files state what some jobs return as
plain SQL over the same tables (DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
