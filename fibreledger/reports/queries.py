"""Report entry points that run on the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibreledger.config import DEFAULT_SCOPE, GMM, Scope
from fibreledger.reports import changes, equipment, fleet, retention, upgrades
from fibreledger.sources.feeds import INDICATORS_FEED, SNAPSHOTS_FEED, Feeds
from fibreledger.stages.devices import get_line_readings, tv_readings
from fibreledger.stages.portfolio import (
    build_current_portfolio,
    customer_boxes,
    keyed_portfolio,
)
from fibreledger.stages.snapshots import get_service_months


def device_coverage_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute monthly router and set-top-box coverage by brand, with group and overall totals."""
    return equipment.compute_device_coverage(
        keyed_portfolio(Feeds.in_folder(spark, data_dir), scope), scope.groups
    )


def router_model_share(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each router model's monthly share per brand, with the month-over-month change."""
    portfolio_df = keyed_portfolio(
        Feeds.in_folder(spark, data_dir), scope, with_boxes=False
    )
    return equipment.compute_model_share(portfolio_df, scope.period)


def footprint_wifi_cube(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build a monthly cube of services, customers and fees by territory, network owner and Wi-Fi type."""
    return equipment.build_footprint_cube(
        keyed_portfolio(Feeds.in_folder(spark, data_dir), scope, with_boxes=False)
    )


def device_pair_mix(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report current router and set-top-box pairs and their association strength, to plan joint replacements."""
    return equipment.compute_device_pair_mix(
        build_current_portfolio(Feeds.in_folder(spark, data_dir), scope), scope.groups
    )


def customer_device_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarize each current broadband customer's services, fees, mobile lines and device models."""
    feeds = Feeds.in_folder(spark, data_dir)
    return equipment.summarize_customers(
        build_current_portfolio(feeds, scope),
        customer_boxes(feeds, scope),
        feeds[SNAPSHOTS_FEED],
        scope.period.month_to_date,
    )


def router_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated router model catalog from the gmm feed, the only one with trade names and Wi-Fi types."""
    return upgrades.build_model_catalog(
        Feeds.in_folder(spark, data_dir)[GMM.router_feed]
    )


def outdated_router_services(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find current services on the oldest Wi-Fi generation, using the router reading with the catalog as fallback."""
    feeds = Feeds.in_folder(spark, data_dir)
    wifi_types_df = upgrades.get_model_wifi_types(feeds[GMM.router_feed])
    return upgrades.find_outdated_services(
        build_current_portfolio(feeds, scope, with_boxes=False), wifi_types_df
    )


def upgrade_priority_buildings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top 20 buildings per territory by the number of outdated routers one visit would replace."""
    feeds = Feeds.in_folder(spark, data_dir)
    wifi_types_df = upgrades.get_model_wifi_types(feeds[GMM.router_feed])
    return upgrades.rank_priority_buildings(
        build_current_portfolio(feeds, scope, with_boxes=False), wifi_types_df
    )


def new_customer_gap(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find existing services with a higher fee or older router than new ones on their plan, for retention offers."""
    feeds = Feeds.in_folder(spark, data_dir)
    wifi_types_df = upgrades.get_model_wifi_types(feeds[GMM.router_feed])
    return upgrades.find_new_customer_gaps(
        build_current_portfolio(feeds, scope, with_boxes=False),
        wifi_types_df,
        scope.period.start,
    )


def portfolio_movements(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each brand's monthly bridge of services and fees: opening, new, returned, lost, repriced and closing."""
    service_months_df = get_service_months(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED],
        scope,
        ["brand_ds", "monthly_fee"],
    )
    return retention.compute_monthly_bridge(service_months_df, scope.period)


def cohort_retention(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute monthly service retention by brand and first-month cohort."""
    service_months_df = get_service_months(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope, ["brand_ds"]
    )
    return retention.compute_cohort_retention(service_months_df, scope.period)


def churn_by_device(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute next-month churn rates by router model, with and without a set-top box."""
    return retention.compute_churn_by_device(
        keyed_portfolio(Feeds.in_folder(spark, data_dir), scope), scope.period
    )


def brand_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true churn from brand migrations, based on activations at the same dwelling within 30 days."""
    return retention.count_brand_migrations(
        Feeds.in_folder(spark, data_dir)[INDICATORS_FEED]
    )


def service_validity_ranges(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Collapse daily snapshots into validity ranges for each service's plan and fee."""
    return changes.build_validity_ranges(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services inserted, updated and deleted between consecutive snapshot dates."""
    return changes.build_change_feed(Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED])


def router_swaps(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find every router model change on a line, with how long the previous model was installed."""
    return fleet.find_model_swaps(
        get_line_readings(Feeds.in_folder(spark, data_dir), scope)
    )


def silent_routers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find services that are still billed although their router has not reported for three weeks."""
    feeds = Feeds.in_folder(spark, data_dir)
    portfolio_df = build_current_portfolio(feeds, scope, with_boxes=False)
    return fleet.find_silent_services(
        portfolio_df, get_line_readings(feeds, scope), scope
    )


def unreturned_routers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find routers still reporting more than two weeks after the last service on their line ended."""
    feeds = Feeds.in_folder(spark, data_dir)
    return fleet.find_unreturned_routers(
        get_line_readings(feeds, scope), feeds[INDICATORS_FEED]
    )


def active_lines_rolling(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day counts of active lines per feed and brand."""
    return fleet.count_rolling_active_lines(
        get_line_readings(Feeds.in_folder(spark, data_dir), scope), scope.period
    )


def set_top_box_fleet(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarize the monthly installed base of each set-top-box model, with the customers who added or dropped it."""
    return fleet.summarize_box_fleet(
        tv_readings(Feeds.in_folder(spark, data_dir), scope), scope.period
    )
