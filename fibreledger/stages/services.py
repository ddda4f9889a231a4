"""Extract fixed services from the indicator feed and join them to routers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup, Period, Scope
from fibreledger.operators.joins import fan_out_join, lookup_join
from fibreledger.operators.layout import (
    add_missing_columns,
    select_as,
    union_with_label,
)
from fibreledger.operators.ranking import max_row_per_key
from fibreledger.sources.feeds import INDICATORS_FEED, Feeds
from fibreledger.stages.brands import brand_group, is_in_brand_groups
from fibreledger.stages.devices import get_router_readings

# Columns of the services stage that come from the indicator feed.
SERVICE_COLUMNS = {
    "brand_ds": "brand_ds",
    "customer_id": "customer_id",
    "phone_nm": "phone_nm",
    "service_id_semantic": "service_id",
    "account_id_semantic": "account_id",
    "workorderid": "fix_access.workorderid",
    "provisioning_code": "fix_access.provisioning_code",
    "remote_id": "fix_access.remote_id",
    "territoryowner": "fix_access.territoryowner",
    "gescal17": "fix_access.gescal17",
    "gescal37": "fix_access.gescal37",
    "footprint_owner": "fix_access.footprint_owner",
    "footprint_rank": "fix_access.footprint_rank",
}

# Columns of the services stage that come from the router stage, if the group's router stage has them.
ROUTER_COLUMNS = {
    "router_model_id": "router_model_id",
    "router_model_alias": "router_model_alias",
    "router_model_wifi_type": "router_model_wifi_type",
    "provcode_id_router": "provcode_id",
    "workorder_id_router": "workorder_id",
    "remote_id_router": "remote_id",
}

MATCH_KEYS = ["line_code", "access_line"]


def filter_fixed_indicators(indicators_df: DataFrame) -> DataFrame:
    """Filter indicators to fixed services with a non-null period."""
    return indicators_df.filter("service_type = 'FIX' and period is not null")


def get_active_services(indicators_df: DataFrame, period: Period) -> DataFrame:
    """Return the end-of-period rows of fixed services since the start of the period. There is no upper date bound."""
    return filter_fixed_indicators(indicators_df).filter(
        (F.col("kpi") == "eop") & (F.col("period") >= period.start)
    )


def line_code() -> Column:
    """Return an indicator row's provisioning code, upper-cased to match the routers' ``line_code``."""
    return F.upper("fix_access.provisioning_code").alias("line_code")


def build_match_keys(
    code_col: str, match_access_line: Column | bool
) -> dict[str, Column]:
    """Build the upper-cased join keys between services and routers. Whitespace is not trimmed.

    Where the access line is not used for matching, it is set to the same constant on both sides of the join.
    """
    access_line = F.lit("")
    if match_access_line is not False:
        access_line = F.when(F.lit(match_access_line), F.upper("iua")).otherwise(
            access_line
        )
    return {"line_code": F.upper(code_col), "access_line": access_line}


def uses_access_line(groups: Sequence[BrandGroup]) -> Column:
    return is_in_brand_groups(group for group in groups if group.match_access_line)


def get_keyed_services(
    indicators_df: DataFrame, period: Period, match_access_line: Column | bool
) -> DataFrame:
    """Return the distinct active services, flattened, with their ``MATCH_KEYS``."""
    flattened_df = select_as(
        get_active_services(indicators_df, period),
        {**SERVICE_COLUMNS, "iua": "fix_access.iua"},
    )
    return (
        flattened_df.withColumns(
            build_match_keys("provisioning_code", match_access_line)
        )
        .drop("iua")
        .distinct()
    )


def get_keyed_routers(routers_df: DataFrame, group: BrandGroup) -> DataFrame:
    """Return the distinct routers of a router stage with their ``MATCH_KEYS``, dropping rows with a null key."""
    column_mapping = {
        name: source
        for name, source in ROUTER_COLUMNS.items()
        if source in group.router_columns
    }
    keyed_df = routers_df.withColumns(
        build_match_keys("provcode_id", group.match_access_line)
    )
    matchable_df = keyed_df.filter(
        "provcode_id is not null and access_line is not null"
    )
    return select_as(
        matchable_df, {**{key: key for key in MATCH_KEYS}, **column_mapping}
    ).distinct()


def build_services_stage(
    indicators_df: DataFrame, routers_df: DataFrame, group: BrandGroup, period: Period
) -> DataFrame:
    """Build the services stage: each distinct service joined to every matching router from any month."""
    return join_matching_routers(
        get_keyed_services(indicators_df, period, group.match_access_line),
        routers_df,
        group,
    )


def join_matching_routers(
    services_df: DataFrame, routers_df: DataFrame, group: BrandGroup
) -> DataFrame:
    """Build the services stage from services that are already deduplicated and have the group's join keys."""
    if not group.stage_other_brands:
        services_df = services_df.filter(is_in_brand_groups([group]))
    joined_df = fan_out_join(
        services_df, get_keyed_routers(routers_df, group), MATCH_KEYS
    ).drop(*MATCH_KEYS)
    # The access line is not an output column, so rows that differ only by access line become duplicates.
    return joined_df.distinct() if group.match_access_line else joined_df


def get_scope_services(feeds: Feeds, scope: Scope) -> DataFrame:
    """Compute ``get_keyed_services`` for all brands in scope in one scan, adding the ``feed`` to join each against."""
    return _with_feed(
        get_keyed_services(
            feeds[INDICATORS_FEED], scope.period, uses_access_line(scope.groups)
        ),
        scope.groups,
    )


def get_shared_services(feeds: Feeds, scope: Scope) -> DataFrame:
    """Compute ``get_keyed_services`` once for all groups, keeping every brand and access line that any group needs."""
    services_df = get_keyed_services(
        feeds[INDICATORS_FEED],
        scope.period,
        any(group.match_access_line for group in scope.groups),
    )
    if any(group.stage_other_brands for group in scope.groups):
        return services_df
    return services_df.filter(is_in_brand_groups(scope.groups))


def get_services_for_group(shared_df: DataFrame, group: BrandGroup) -> DataFrame:
    """Return the distinct rows of ``get_shared_services`` with the join keys of one group."""
    return (
        shared_df
        if group.match_access_line
        else shared_df.withColumn("access_line", F.lit("")).distinct()
    )


def get_services_by_feed(
    shared_df: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Derive ``get_scope_services`` from ``get_shared_services``. May contain duplicates, which do not affect ranking."""
    access_line = F.when(uses_access_line(groups), F.col("access_line")).otherwise("")
    return _with_feed(shared_df.withColumn("access_line", access_line), groups)


def get_router_candidates(
    stages: Mapping[str, DataFrame], groups: Sequence[BrandGroup]
) -> DataFrame:
    """Union ``get_keyed_routers`` of each group's router stage or readings under one schema, labelled by ``feed``."""
    column_types = dict.fromkeys(ROUTER_COLUMNS, "string")
    routers_by_group = {
        group.name: add_missing_columns(
            get_keyed_routers(stages[group.name], group), column_types
        )
        for group in groups
    }
    return union_with_label(routers_by_group, "feed")


def get_scope_routers(feeds: Feeds, scope: Scope) -> DataFrame:
    """Compute ``get_router_candidates`` directly from the feeds."""
    readings_by_group = {
        group.name: get_router_readings(feeds[group.router_feed], group, scope.period)
        for group in scope.groups
    }
    return get_router_candidates(readings_by_group, scope.groups)


def get_best_matched_services(
    services_df: DataFrame, routers_df: DataFrame
) -> DataFrame:
    """Join each row of ``get_scope_services`` to its top-ranked router candidate.

    The portfolio can only select the maximum router per line, so routers are deduplicated first to avoid join fan-out.
    """
    join_keys = ["feed", *MATCH_KEYS]
    best_routers_df = max_row_per_key(routers_df, join_keys, list(ROUTER_COLUMNS))
    return lookup_join(services_df, best_routers_df, join_keys).select(
        *SERVICE_COLUMNS, *ROUTER_COLUMNS
    )


def _with_feed(services_df: DataFrame, groups: Sequence[BrandGroup]) -> DataFrame:
    return services_df.filter(is_in_brand_groups(groups)).withColumn(
        "feed", brand_group(groups)
    )
