"""The named jobs. Each takes ``(spark, tables)`` - a session and the folder holding
the tables - plus keyword parameters with defaults, and returns a lazy DataFrame.

``duckdb_statement(name)`` returns the DuckDB statement kept beside a job's code
that states the same result over the same tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The DuckDB statement for job ``name`` (tables registered as views under their names)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def duckdb_statement_names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
