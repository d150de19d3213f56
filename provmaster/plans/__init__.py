"""Query plans of the provider master build, as (spark, folder) -> DataFrame jobs.

Where a job's result can be stated in plain SQL, that statement lives beside the code
as `sql/<job>.sql`, written for DuckDB over the four source tables registered as views
under their table names; the tests check each job against it. `{shared}` in a statement
stands for the named queries of `shared_tables.sql`.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def result_sql(name: str) -> str:
    """The SQL statement of what job `name` returns."""
    shared = _SQL_DIR.with_name("shared_tables.sql").read_text()
    return (_SQL_DIR / f"{name}.sql").read_text().replace("{shared}", shared)


def result_sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
