"""Independent SQL statements of what some jobs return.

Each ``<job>.sql`` file beside a job's code states the job's result in plain
SQL over views named after the tables, with the job's standard parameters.
They run in an embedded engine (DuckDB) to cross-check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """All statements, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


def statement(name: str) -> str:
    """The statement of one job."""
    return statements()[name]
