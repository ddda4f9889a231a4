"""Column projection and union operators. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_as(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and alias columns or struct fields, given as ``{alias: source}``."""
    return df.selectExpr(*(f"{source} as {alias}" for alias, source in columns.items()))


def require_no_column_conflicts(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the names is already a column of ``df`` (case-insensitive)."""
    existing_cols = {name.lower() for name in df.columns}
    conflicts = [name for name in names if name.lower() in existing_cols]
    if conflicts:
        raise ValueError(f"the input already has these columns: {', '.join(conflicts)}")


def append_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns after the existing ones. Unlike ``withColumns``, this never replaces a column."""
    require_no_column_conflicts(df, columns)
    return df.withColumns(dict(columns))


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any of the given columns that are missing from ``df`` as typed nulls."""
    existing_cols = {name.lower() for name in df.columns}
    null_exprs = [
        f"cast(null as {dtype}) as {name}"
        for name, dtype in column_types.items()
        if name.lower() not in existing_cols
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union the DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
