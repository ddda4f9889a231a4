"""Extracts that each apply a single load filter to the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import DEFAULT_SCOPE, GMM, KRTV, Period, Scope
from fibreledger.functions.dates import is_date_in_period
from fibreledger.sources.feeds import INDICATORS_FEED, SNAPSHOTS_FEED, Feeds
from fibreledger.stages.snapshots import build_portfolio_filters


def all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfiltered service indicators after schema validation."""
    return Feeds.in_folder(spark, data_dir)[INDICATORS_FEED]


def postpaid_broadband_snapshots(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return snapshots whose billing type and service type exactly match the portfolio's required values."""
    filters = build_portfolio_filters(scope)
    return Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED].filter(
        filters["not_postpaid"] & filters["not_broadband"]
    )


def snapshots_in_period(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return snapshots whose ``fecha_datos`` parses to a valid date within the period."""
    return Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED].filter(
        build_portfolio_filters(scope)["outside_period"]
    )


def snapshots_of_listed_brands(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return snapshots whose brand belongs to a brand group in scope."""
    return Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED].filter(
        build_portfolio_filters(scope)["unlisted_brand"]
    )


def active_router_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gmm router readings flagged as active. Readings with a null flag are dropped."""
    return Feeds.in_folder(spark, data_dir)[GMM.router_feed].filter(
        F.col(GMM.active_flag)
    )


def indicators_since_start(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return indicators dated on or after the period start, including those after the period end."""
    return Feeds.in_folder(spark, data_dir)[INDICATORS_FEED].filter(
        F.col("period") >= scope.period.start
    )


def tv_readings_in_period(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the krtv TV readings within the period, inclusive of both bounds."""
    return Feeds.in_folder(spark, data_dir)[KRTV.tv_feed].filter(
        is_date_in_period("data_day_dt", scope.period)
    )


def complete_tv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gmm TV readings with a non-null customer id and a non-null model in the device struct."""
    return Feeds.in_folder(spark, data_dir)[GMM.tv_feed].filter(
        F.isnotnull("customer_id") & F.isnotnull(GMM.box_model)
    )


def indicators_between(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-10-01",
    end_date: str = "2024-11-30",
) -> DataFrame:
    """Return indicators within an inclusive date range given as user-supplied ISO date strings."""
    return Feeds.in_folder(spark, data_dir)[INDICATORS_FEED].filter(
        is_date_in_period("period", Period.parse(start_date, end_date))
    )
