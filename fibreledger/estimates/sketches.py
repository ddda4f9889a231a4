"""Distinct counts, overlaps, percentiles and heavy hitters, each computed in a single pass over the feeds."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibreledger.config import Period
from fibreledger.functions.dates import is_date_in_period, minutes_since, month_start
from fibreledger.operators.layout import union_by_name, union_with_label
from fibreledger.sources.feeds import data_day
from fibreledger.stages.snapshots import CUSTOMER_KEY

# Sketches of 2 ** 14 entries have a relative standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MERGE_TASKS = 256


def build_line_sketches(readings_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of line codes per feed, router model and month."""
    df = readings_df.filter("model is not null").withColumn("mes", month_start("day"))
    sketch = F.hll_sketch_agg(_to_sketch_input("line_code"), SKETCH_SIZE_LOG2)
    return _aggregate_two_stage(
        df, ["feed", "model", "mes"], sketch=(sketch, F.hll_union_agg("sketch"))
    )


def estimate_lines_per_model(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct lines per model using only the stored ``build_line_sketches`` output."""
    cumulative_window = Window.partitionBy("feed", "model").orderBy("mes")
    return sketches_df.select(
        "feed",
        "model",
        "mes",
        F.hll_sketch_estimate("sketch").alias("month_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "cumulative_lines"
        ),
    )


def estimate_feed_overlap(
    router_feeds: Iterable[DataFrame], tv_feeds: Iterable[DataFrame], period: Period
) -> DataFrame:
    """Estimate the distinct customers per brand in the router feeds, the TV feeds and both, using theta sketches."""

    def select_customer_keys(feeds: Iterable[DataFrame]) -> DataFrame:
        return union_by_name(
            feed.filter(is_date_in_period("data_day_dt", period))
            .select(CUSTOMER_KEY)
            .dropna()
            for feed in feeds
        )

    def build_sketch_aggs(kind: str) -> tuple[Column, Column]:
        customer_hash = F.when(F.col("kind") == kind, _to_sketch_input("customer_id"))
        return F.theta_sketch_agg(customer_hash, SKETCH_SIZE_LOG2), F.theta_union_agg(
            kind, SKETCH_SIZE_LOG2
        )

    customers_df = union_with_label(
        {
            "router": select_customer_keys(router_feeds),
            "tv": select_customer_keys(tv_feeds),
        },
        "kind",
    )
    router_count = F.theta_sketch_estimate("router")
    tv_count = F.theta_sketch_estimate("tv")
    overlap_count = F.theta_sketch_estimate(F.theta_intersection("router", "tv"))
    return _aggregate_two_stage(
        customers_df,
        ["brand_ds"],
        router=build_sketch_aggs("router"),
        tv=build_sketch_aggs("tv"),
    ).select(
        "brand_ds",
        router_count.alias("router_customers"),
        tv_count.alias("tv_customers"),
        F.least(overlap_count, router_count, tv_count).alias("both_customers"),
    )


def compute_delay_percentiles(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute delay percentiles per feed and month, in minutes from the start of a row's event date to ``loaded_at``.

    Uses a histogram with one-minute buckets. Its size depends on the range of the delays rather than the row count,
    and unlike a percentile sketch it is exact and is merged in parallel.
    """
    dated_feeds = {
        feed: df.select(data_day(feed).alias("day"), "loaded_at")
        for feed, df in feeds.items()
    }
    histogram_df = (
        union_with_label(dated_feeds, "source_table")
        .filter("day is not null")
        .groupBy(
            "source_table",
            month_start("day").alias("mes"),
            minutes_since("day", "loaded_at").alias("delay"),
        )
        .count()
    )
    month_window = Window.partitionBy("source_table", "mes")
    cumulative_share = F.sum("count").over(month_window.orderBy("delay")) / F.sum(
        "count"
    ).over(month_window)
    percentiles = [
        F.min(F.when(F.col("share_arrived") >= quantile, F.col("delay"))).alias(name)
        for name, quantile in PERCENTILES.items()
    ]
    return (
        histogram_df.withColumn("share_arrived", cumulative_share)
        .groupBy("source_table", "mes")
        .agg(
            F.sum("count").alias("row_count"),
            *percentiles,
            F.max("delay").alias("max_delay"),
        )
    )


def find_heavy_hitter_customers(
    feeds: Mapping[str, DataFrame], min_share: float = 0.001
) -> DataFrame:
    """Return every customer with at least ``min_share`` of a feed's rows, and none with less than half that share.

    A frequent-items sketch that tracks ``12 / min_share`` customers has an error below ``0.25 * min_share``, so
    a threshold of ``0.75 * min_share`` separates the two groups.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    customer_key_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in CUSTOMER_KEY))
    ).alias("customer")
    sketches_df = _aggregate_two_stage(
        union_with_label(
            {feed: df.select(customer_key_json) for feed, df in feeds.items()},
            "source_table",
        ),
        ["source_table"],
        sketch=(
            F.expr(f"approx_top_k_accumulate(customer, {max_items_tracked})"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
        ),
        table_rows=(F.count("*"), F.sum("table_rows")),
    )
    key_parts = F.from_json("item", "array<string>")
    return (
        sketches_df.selectExpr(
            "source_table",
            "table_rows",
            f"inline(approx_top_k_estimate(sketch, {top_k}))",
        )
        .filter(F.col("count") >= F.col("table_rows") * min_share * 0.75)
        .withColumns(
            {name: key_parts[index] for index, name in enumerate(CUSTOMER_KEY)}
        )
        .selectExpr(
            "source_table", *CUSTOMER_KEY, "count as estimated_rows", "table_rows"
        )
    )


def _aggregate_two_stage(
    df: DataFrame, keys: Sequence[str], **aggregations: tuple[Column, Column]
) -> DataFrame:
    """Aggregate by low-cardinality keys in two stages, so that no task has to merge a sketch from every input task.

    Each aggregation is a ``(partial, merge)`` pair of expressions. The first aggregates the input rows into a column
    named after the keyword argument, and the second merges that column.
    """
    partial_aggs = [
        partial_agg.alias(name) for name, (partial_agg, _) in aggregations.items()
    ]
    merge_aggs = [
        merge_agg.alias(name) for name, (_, merge_agg) in aggregations.items()
    ]
    salted_groups = df.withColumn(
        "merge_task", F.spark_partition_id() % MERGE_TASKS
    ).groupBy(*keys, "merge_task")
    return salted_groups.agg(*partial_aggs).groupBy(*keys).agg(*merge_aggs)


def _to_sketch_input(column: str) -> Column:
    """Hash the column, because sketches would otherwise ignore empty strings."""
    return F.xxhash64(column)
