"""Reference SQL (DuckDB dialect) for the exact corpus queries. Tests use it to compute expected results."""

from __future__ import annotations

from pathlib import Path


def load_sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
