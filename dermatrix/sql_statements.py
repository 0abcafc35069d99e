"""SQL statements kept beside the jobs they state.

Some jobs carry a ``<name>.sql`` file next to their module: a plain SQL
statement of what the job returns, over views named after the stored tables.
Tests run it on DuckDB and compare its rows with the Spark job's rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every SQL statement in the package, by job name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def load(name: str) -> str:
    return sql_files()[name].read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {name: path.read_text(encoding="utf-8") for name, path in sql_files().items()}
