"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package stores its statements in its ``sql`` directory. They are written for clarity, not scale, and the tests
compare the Spark jobs against them. ``{{name}}`` includes another statement as a subquery. Statements read the six
feeds by name, the dates from ``run`` and the brand lists from ``brands``; an enclosing ``WITH`` may override any of
these.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from fibreledger.config import DEFAULT_SCOPE, Scope


def render_sql(name: str, scope: Scope = DEFAULT_SCOPE) -> str:
    """Render the named statement as executable SQL, with includes expanded and the scope defined as CTEs."""
    brand_values = ", ".join(
        f"({_quote_literal(group.name)}, {_quote_literal(brand)})"
        for group in scope.groups
        for brand in group.brands
    )
    period = scope.period
    date_values = ", ".join(
        f"DATE '{day}'"
        for day in (period.start, period.end, period.first_month, period.current_month)
    )
    return (
        f"WITH run(start_day, end_day, first_month, current_month) AS (VALUES ({date_values})),\n"
        f"brands(brand_group, brand_ds) AS (VALUES {brand_values})\n"
        f"SELECT * FROM (\n{_expand_includes(name)}\n)"
    )


def _expand_includes(name: str) -> str:
    statement = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{_expand_includes(match[1])}\n)", statement
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
