"""Completeness, freshness and profiling checks for the feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fibreledger.config import Period, Scope
from fibreledger.functions.dates import is_date_in_period, to_utc_date
from fibreledger.functions.measures import first_matching_label, total
from fibreledger.functions.text import normalise_text, quoted
from fibreledger.operators.calendars import build_calendar_grid
from fibreledger.operators.layout import union_with_label
from fibreledger.sources.feeds import data_day, is_in_period
from fibreledger.sources.schemas import iter_leaf_types
from fibreledger.stages.brands import is_in_brand_groups

BASELINE_DAYS = 7


def compute_daily_freshness(
    feeds: Mapping[str, DataFrame], period: Period, late_after_days: int = 3
) -> DataFrame:
    """Count total, duplicate and late-arriving rows per feed and calendar day, including days with no data.

    A row is a duplicate if it matches another on every column except ``loaded_at``.
    """

    def aggregate_duplicates(feed: str, df: DataFrame) -> DataFrame:
        content_columns = [
            quoted(name) for name in df.columns if name.lower() != "loaded_at"
        ]
        in_period_df = df.filter(is_in_period(feed, period)).withColumn(
            "data_day", data_day(feed)
        )
        return (
            in_period_df.withColumn(
                "_delay", F.datediff(to_utc_date("loaded_at"), "data_day")
            )
            .groupBy("data_day", *content_columns)
            .agg(
                F.count("*").alias("copies"),
                F.count_if(F.col("_delay") > late_after_days).alias("late_copies"),
                F.max("_delay").alias("longest_delay"),
            )
            .select("data_day", "copies", "late_copies", "longest_delay")
        )

    record_counts_df = union_with_label(
        {feed: aggregate_duplicates(feed, df) for feed, df in feeds.items()},
        "source_table",
    )
    calendar_df = build_calendar_grid(
        record_counts_df.sparkSession, period, source_table=feeds
    )
    return (
        record_counts_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("source_table", "data_day")
        .agg(
            total("copies").alias("row_count"),
            total(F.col("copies") - 1).alias("repeated_rows"),
            total("late_copies").alias("late_rows"),
            F.max("longest_delay").alias("max_delay_days"),
        )
    )


def detect_volume_anomalies(
    feeds: Mapping[str, DataFrame],
    scope: Scope,
    tolerance: float = 0.5,
    min_baseline: int = 2,
) -> DataFrame:
    """Return the days on which a device feed's row count for a brand deviates from the previous week's median.

    ``tolerance`` is the allowed deviation as a fraction of that median. Days with a median below ``min_baseline``
    are not flagged, because the volume is too low to be meaningful.
    """
    extended_period = Period(
        scope.period.start - timedelta(days=BASELINE_DAYS), scope.period.end
    )
    readings_by_feed = {
        feed: df.selectExpr("brand_ds", "data_day_dt as data_day")
        for feed, df in feeds.items()
    }
    readings_df = union_with_label(readings_by_feed, "source_table").filter(
        is_in_brand_groups(scope.groups)
        & is_date_in_period("data_day", extended_period)
    )
    calendar_df = build_calendar_grid(
        readings_df.sparkSession,
        extended_period,
        source_table=feeds,
        brand_ds=scope.brands,
    )
    daily_counts_df = (
        readings_df.withColumn("reading", F.lit(1))
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("source_table", "brand_ds", "data_day")
        .agg(F.count("reading").alias("row_count"))
    )

    baseline_window = (
        Window.partitionBy("source_table", "brand_ds")
        .orderBy("data_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    median = F.get(
        F.sort_array(F.collect_list("row_count").over(baseline_window)),
        BASELINE_DAYS // 2,
    )
    count = F.col("row_count")
    baseline = F.col("baseline")
    direction = first_matching_label(
        {
            "low": count < baseline * (1 - tolerance),
            "high": count > baseline * (1 + tolerance),
        }
    )
    return (
        daily_counts_df.withColumn("baseline", median)
        .withColumn("direction", direction)
        .filter(
            is_date_in_period("data_day", scope.period)
            & (baseline >= min_baseline)
            & F.isnotnull("direction")
        )
    )


def profile_text_columns(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, empty strings, padding and spelling variants in every string column and nested string field.

    Each feed is scanned once and aggregated to value frequencies, from which all metrics are computed exactly.
    """

    def count_value_frequencies(df: DataFrame) -> DataFrame:
        paths = [
            path
            for path, data_type in iter_leaf_types(df.schema)
            if isinstance(data_type, StringType)
        ]
        column_names = F.lit([".".join(path) for path in paths])
        string_values = F.array(*(".".join(map(quoted, path)) for path in paths))
        frequencies_df = (
            df.select(F.posexplode(string_values).alias("position", "value"))
            .groupBy("position", "value")
            .count()
        )
        all_columns_df = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(column_names).alias("column_name")
        )
        labelled_df = frequencies_df.select(
            F.get(column_names, "position").alias("column_name"), "value", "count"
        )
        return labelled_df.unionByName(all_columns_df, allowMissingColumns=True)

    value = F.col("value")
    metrics = {
        "row_count": total("count"),
        "null_count": total("count", value.isNull()),
        "empty_count": total("count", value == ""),
        "padded_count": total("count", value != F.trim(value)),
        "distinct_values": F.count(value),
    }
    normalised_stats_df = (
        union_with_label(
            {feed: count_value_frequencies(df) for feed, df in feeds.items()},
            "source_table",
        )
        .groupBy("source_table", "column_name", normalise_text(value).alias("folded"))
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    return normalised_stats_df.groupBy("source_table", "column_name").agg(
        *(F.sum(name).alias(name) for name in metrics),
        F.count("folded").alias("distinct_folded"),
        F.max("max_length").alias("max_length"),
    )
