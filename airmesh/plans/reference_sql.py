"""Reference SQL of the jobs whose result plain SQL can state, for checking them with another
engine. Each file in ``sql/`` is one job's statement over views named after the stored tables
(DuckDB dialect)."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
