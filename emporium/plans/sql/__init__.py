"""Independent SQL statements of what the queries return.

Each ``<query>.sql`` file states a query's result in plain SQL over the raw
tables registered as views under their own names (written for DuckDB, with
the session zone set to UTC).  The test suite compares every query with its
statement.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """SQL text of the named query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
