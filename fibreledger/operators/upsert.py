"""Upsert one DataFrame into another, updating only selected columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.functions.measures import all_not_null
from fibreledger.functions.text import quoted


class DuplicateKeyError(ValueError):
    """Raised when multiple source rows share a key, which makes the upsert ambiguous."""


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], updated: Sequence[str]
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result.

    Matched rows take the ``updated`` columns from the source, including nulls, and keep their other columns.
    Unmatched source rows are inserted and unmatched target rows are kept. Rows with a null key never match and
    bypass the join, where they would all be shuffled to one task. The source must pass ``require_unique_keys``.
    """
    has_key = all_not_null(keys)
    keyed_target_df = target.filter(has_key).alias("stored")
    keyed_source_df = source.filter(has_key).alias("arriving")
    join_conditions = [
        F.col(f"stored.{key}") == F.col(f"arriving.{key}") for key in keys
    ]
    update_cols = {name.lower() for name in updated}

    def build_merge_expr(name: str) -> str:
        preferred, fallback = (
            ("arriving", "stored")
            if name.lower() in update_cols
            else ("stored", "arriving")
        )
        column = quoted(name)
        return f"if({preferred}.{keys[0]} is not null, {preferred}.{column}, {fallback}.{column}) as {column}"

    return (
        keyed_target_df.join(keyed_source_df, join_conditions, "full")
        .selectExpr(*map(build_merge_expr, target.columns))
        .unionByName(target.filter(~has_key))
        .unionByName(source.filter(~has_key))
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if multiple rows share a non-null key. Reads only the key columns."""
    duplicate = (
        df.filter(all_not_null(keys)).groupBy(*keys).count().filter("count > 1").first()
    )
    if duplicate:
        formatted_key = ", ".join(f"{name}={duplicate[name]}" for name in keys)
        raise DuplicateKeyError(
            f"the source has {duplicate['count']} rows for {formatted_key}"
        )
