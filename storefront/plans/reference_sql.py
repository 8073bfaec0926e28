"""Reference SQL of the queries, for checking results with another engine.

Each file in ``sql/`` states in plain DuckDB SQL what one query returns, over
views named after the source tables (``shop_events``, ``late_events``,
``log_lines``).  The test suite runs them and compares the rows with the
Spark jobs; they are not used to compute anything.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
