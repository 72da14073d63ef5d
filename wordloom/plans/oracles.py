"""Reference SQL for the queries, as DuckDB statements over the raw tables.

Each ``sql/<query>.sql`` file states what one query returns in plain SQL,
reading the tables as views named after them. The tests run these
statements in DuckDB and compare their rows with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """The SQL text for one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """SQL text of every query that has a reference statement."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
