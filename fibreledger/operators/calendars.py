"""Calendar helpers for reports that must include days with no activity."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import Period
from fibreledger.functions.dates import calendar_days


def build_calendar_grid(
    spark: SparkSession, period: Period, **dimensions: Iterable[str]
) -> DataFrame:
    """Build a date spine with one row per ``data_day`` in the period and combination of dimension values."""
    grid_df = spark.range(1, numPartitions=1).select(
        F.explode(calendar_days(period)).alias("data_day")
    )
    for name, values in dimensions.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(values))))
    return grid_df


def with_day_sequence(df: DataFrame, days_df: DataFrame, day_col: str) -> DataFrame:
    """Add a zero-based ``day_number`` and a ``next_day``, based on the distinct days in ``days_df``.

    The broadcast side has one row per distinct day, regardless of the input size.
    """
    sorted_days_df = days_df.agg(F.array_sort(F.collect_set(day_col)).alias("days"))
    numbered_df = sorted_days_df.select(
        "days", F.posexplode("days").alias("day_number", day_col)
    )
    sequence_df = numbered_df.select(
        day_col, "day_number", F.get("days", F.col("day_number") + 1).alias("next_day")
    )
    return df.join(F.broadcast(sequence_df), day_col)


def collect_distinct_days(df: DataFrame, day_col: str) -> list[date]:
    """Return the sorted distinct days or months of a non-null column. Dates have low cardinality, so collecting is safe."""
    return sorted(row[0] for row in df.select(day_col).distinct().collect())
