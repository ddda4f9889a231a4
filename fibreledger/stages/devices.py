"""Normalize router and set-top-box readings to a common schema and deduplicate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup, Period, Scope
from fibreledger.functions.dates import is_date_in_period, month_start
from fibreledger.operators.layout import select_as, union_with_label
from fibreledger.operators.ranking import max_row_per_key
from fibreledger.sources.feeds import Feeds

LINE_KEY = ["feed", "line_code"]


def get_router_readings(
    feed: DataFrame, group: BrandGroup, period: Period
) -> DataFrame:
    """Return readings of active routers since the start of the period. There is no upper date bound."""
    readings_df = feed.filter(F.col("data_day_dt") >= period.start)
    if group.active_flag:
        readings_df = readings_df.filter(F.col(group.active_flag))
    return select_as(
        readings_df, {"data_day_dt": "data_day_dt", **group.router_columns}
    )


def router_months(feed: DataFrame, group: BrandGroup, period: Period) -> DataFrame:
    """Build the router stage: one row per month and distinct combination of router attributes."""
    readings_df = get_router_readings(feed, group, period)
    return readings_df.select(
        month_start("data_day_dt").alias("mes"), *group.router_columns
    ).distinct()


def get_box_readings(feed: DataFrame, group: BrandGroup, period: Period) -> DataFrame:
    """Return the period's set-top-box readings that have a non-null customer and model."""
    readings_df = feed.select(
        "data_day_dt",
        "customer_id",
        "brand_ds",
        F.col(group.box_model).alias("deco_model"),
    )
    return readings_df.filter(
        is_date_in_period("data_day_dt", period)
        & F.isnotnull("customer_id")
        & F.isnotnull("deco_model")
    )


def box_models(feed: DataFrame, group: BrandGroup, period: Period) -> DataFrame:
    """Build the set-top-box stage: the distinct models for each customer and brand."""
    return get_box_readings(feed, group, period).drop("data_day_dt").distinct()


def tv_readings(feeds: Feeds, scope: Scope) -> DataFrame:
    """Union the set-top-box readings of all groups, with the group name in ``feed``."""
    readings_by_group = {
        group.name: get_box_readings(feeds[group.tv_feed], group, scope.period)
        for group in scope.groups
    }
    return union_with_label(readings_by_group, "feed")


def get_line_readings(feeds: Feeds, scope: Scope) -> DataFrame:
    """Union the router readings of all groups, keyed by line (feed and upper-cased provisioning code)."""
    readings_by_group = {
        group.name: get_router_readings(feeds[group.router_feed], group, scope.period)
        .filter("provcode_id is not null")
        .selectExpr(
            "upper(provcode_id) as line_code",
            "data_day_dt as day",
            "router_model_id as model",
            "brand_ds",
            "customer_id",
        )
        for group in scope.groups
    }
    return union_with_label(readings_by_group, "feed")


def get_daily_models(readings_df: DataFrame) -> DataFrame:
    """Return one non-null model per line and day, taking the maximum if several were reported."""
    models_df = readings_df.select(*LINE_KEY, "day", "model").filter(
        "model is not null"
    )
    return max_row_per_key(models_df, [*LINE_KEY, "day"], ["model"])
