"""Reference SQL for the reports, in DuckDB's dialect, kept as ``sql/<name>.sql``.

Each file states what one report returns over the input tables registered as
views under their own names. The SQL is written for clarity, not speed, and
serves as an independent statement of each report's result in tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The reference SQL of report ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
