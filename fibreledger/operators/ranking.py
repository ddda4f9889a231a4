"""Skew-tolerant ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

from fibreledger.functions.text import quoted
from fibreledger.operators.joins import lookup_join


def window_by_keys(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by the keys.

    The leading hash lets Spark sort on a number instead of on strings with long common prefixes.
    """
    return Window.partitionBy(F.hash(*keys), *keys)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with their row number in ``rank_col``.

    Spark applies the limit in each input task before the shuffle, so a hot key contributes at most ``n`` rows per
    task. Null keys are grouped like any other value.
    """
    return df.withColumn(
        rank_col, F.row_number().over(window_by_keys(*keys).orderBy(*order_by))
    ).filter(F.col(rank_col) <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the greatest row per key by ``order_by``. Nulls rank lowest; non-orderable columns are ignored."""
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    sort_cols = [
        F.desc_nulls_last(quoted(name))
        for name in order_by
        if _is_orderable(column_types[name.lower()])
    ]
    return top_n_per_key(df, keys, sort_cols, 1, "_rank").drop("_rank")


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[Column],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``row_number`` and the group size ``group_rows`` per key, ordering by ``bucket_cols`` and then ``order_by``.

    A plain window would sort all rows of a key in one task. Instead, ``bucket_cols``, which must have bounded
    cardinality, split each key into buckets that are numbered independently and offset by the row count of the
    preceding buckets. The input is scanned twice.
    """
    bucket = F.struct(
        *(col.alias(f"level_{level}") for level, col in enumerate(bucket_cols))
    )
    bucketed_df = df.withColumns({"_key": F.struct(*keys), "_band": bucket})
    key_window = Window.partitionBy("_key")
    offsets_df = (
        bucketed_df.groupBy("_key", "_band")
        .count()
        .select(
            "_key",
            "_band",
            (F.sum("count").over(key_window.orderBy("_band")) - F.col("count")).alias(
                "_before"
            ),
            F.sum("count").over(key_window).alias("group_rows"),
        )
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("_key", "_band").orderBy(*order_by)
    )
    return lookup_join(bucketed_df, offsets_df, ["_key", "_band"]).select(
        *map(quoted, df.columns),
        (F.col("_before") + bucket_row_number).alias("row_number"),
        "group_rows",
    )


def _is_orderable(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_orderable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_orderable(dtype.elementType)
    return not isinstance(dtype, (MapType, VariantType, CalendarIntervalType))
