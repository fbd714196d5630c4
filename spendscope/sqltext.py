"""Equivalent SQL texts shipped beside the jobs they describe.

Some jobs come with an equivalent query in plain SQL (DuckDB dialect) over
the same tables, stored as ``<name>.sql`` next to the job's module. The tests
run those queries with DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    """All equivalent SQL files of the package, by name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_text(name: str, **parts: str) -> str:
    """The text of the equivalent SQL file ``name``.

    ``parts`` names tables that the text reads and the SQL files that compute them.
    """
    tables = ", ".join(f"{table} AS (\n{sql_text(part)})" for table, part in parts.items())
    return (f"WITH {tables}\n" if tables else "") + sql_files()[name].read_text()
