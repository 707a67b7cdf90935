"""Named jobs over the passenger tables.

Each job is a function ``job(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns a lazy result. Where SQL can
state the same result, a ``<job>.sql`` file beside the module holds it; the
test suite runs it on DuckDB over the same Parquet files and compares.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def sql_statement(name: str) -> str:
    """The SQL statement that states the result of job ``name`` (tables as views by name)."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_statement_names() -> list[str]:
    """Names of all jobs that have a SQL statement of their result."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
