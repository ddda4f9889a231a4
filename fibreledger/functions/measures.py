"""Aggregates, labels and predicates with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, treating nulls and empty input as zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(19,2)")


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum counts, optionally filtered by ``where``. Returns zero instead of null if no rows match."""
    count_col = F.col(count) if isinstance(count, str) else count
    return F.coalesce(
        F.sum(count_col if where is None else F.when(where, count_col)), F.lit(0)
    )


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true, or ``otherwise`` if none is."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules.items()),
        F.lit(otherwise),
    )


def is_false_or_null(condition: Column) -> Column:
    """Check whether a condition is false or null, i.e. whether a filter on it would drop the row."""
    return ~F.coalesce(condition, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the file scan."""
    return F.expr(" and ".join(f"{name} is not null" for name in columns))
