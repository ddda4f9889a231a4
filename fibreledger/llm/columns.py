"""Column helpers that avoid name collisions with the caller's columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup_fields(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup_df`` and add the fields of the struct returned by ``derive_fields`` as columns.

    ``derive_fields`` receives the matching lookup row as a struct, or null if there is no match. The lookup table must
    be unique on its ``key`` column. The join condition also includes a hash of the key, so that adaptive query
    execution can split a skewed key even if the lookup table was just grouped by it.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    entry_col = temp_column_name()
    entries_df = lookup_df.select(
        F.col("key").alias(right_key),
        F.struct(*lookup_df.drop("key").columns).alias(entry_col),
    )
    join_condition = (F.xxhash64(left_key) == F.xxhash64(right_key)) & (
        F.col(left_key) == F.col(right_key)
    )
    joined_df = df.withColumn(left_key, join_key).join(
        entries_df, join_condition, "left"
    )
    return with_struct_fields(joined_df, derive_fields(F.col(entry_col))).drop(
        left_key, right_key, entry_col
    )


def apply_preserving_columns(
    df: DataFrame,
    required_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that reads ``required_columns`` and return its rows with exactly the input columns.

    All other columns are temporarily renamed so that the transform cannot overwrite them.
    """
    aliases = [
        name if name.lower() in required_columns else temp_column_name()
        for name in df.columns
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)
