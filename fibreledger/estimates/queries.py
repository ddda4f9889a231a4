"""Approximate queries over the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibreledger.config import DEFAULT_SCOPE, Scope
from fibreledger.estimates import sketches
from fibreledger.sources.feeds import Feeds, feed_names
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.devices import get_line_readings


def approx_model_reach(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Estimate monthly and cumulative distinct lines per router model, storing sketches in ``output`` or scratch space."""
    sketches_df = sketches.build_line_sketches(
        get_line_readings(Feeds.in_folder(spark, data_dir), scope)
    )
    sketch_table = (
        Warehouse.at_or_scratch(spark, output)
        .table("router_line_sketches")
        .replace(sketches_df)
    )
    return sketches.estimate_lines_per_model(sketch_table.read())


def approx_feed_overlap(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate the distinct customers per brand in the router feeds, the TV feeds and both."""
    feeds = Feeds.in_folder(spark, data_dir)
    router_feeds = [feeds[group.router_feed] for group in scope.groups]
    return sketches.estimate_feed_overlap(
        router_feeds, [feeds[group.tv_feed] for group in scope.groups], scope.period
    )


def approx_delivery_delay(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute delivery delay percentiles per feed, to help decide how long a month should accept late-arriving data."""
    return sketches.compute_delay_percentiles(
        Feeds.in_folder(spark, data_dir).open(feed_names(scope.groups))
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find the heavy hitters: wholesale and business customers that account for at least 0.1% of any feed's rows."""
    return sketches.find_heavy_hitter_customers(
        Feeds.in_folder(spark, data_dir).open(feed_names(scope.groups))
    )
