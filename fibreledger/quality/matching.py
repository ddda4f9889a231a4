"""Quality checks for service-to-router matching and ambiguous portfolio enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup, Period, Scope
from fibreledger.functions.text import normalise_text
from fibreledger.operators.joins import as_of_join, fan_out_join, lookup_join
from fibreledger.operators.layout import select_as, union_with_label
from fibreledger.sources.feeds import INDICATORS_FEED, Feeds
from fibreledger.stages.brands import brand_group, is_in_brand_groups
from fibreledger.stages.devices import LINE_KEY, get_daily_models
from fibreledger.stages.portfolio import SUBSCRIPTION_KEY, with_subscription_key
from fibreledger.stages.services import (
    MATCH_KEYS,
    ROUTER_COLUMNS,
    line_code,
    build_match_keys,
    get_active_services,
    uses_access_line,
)
from fibreledger.stages.snapshots import CUSTOMER_KEY, HISTORY_KEY, snapshot_day

# Possible outcomes of matching a service to router readings, ordered from best to worst.
MATCH_OUTCOMES = [
    "matched",
    "no_model",
    "inactive",
    "iua_differs",
    "padded_code",
    "unseen",
]


def count_service_candidates(
    services: DataFrame, routers: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Count the services stage's rows, service ids and router models per subscription, without building those rows.

    Routers are pre-aggregated by line and model. A router that reports on multiple access lines gets its own
    group, so a service that has used several of those lines counts it only once. ``routers`` is read twice.
    """
    router_key = ["feed", "router"]
    join_keys = ["feed", *MATCH_KEYS]
    routers = routers.withColumn("router", F.struct(*ROUTER_COLUMNS))
    multi_line_routers = (
        routers.groupBy(router_key)
        .count()
        .filter("count > 1")
        .select(*router_key, F.lit(True).alias("roams"))
    )
    dedup_key = F.expr(
        "struct(if(roams, router, null), if(roams, null, access_line))"
    ).alias("bundle")
    router_counts = (
        lookup_join(routers, multi_line_routers, router_key)
        .groupBy(*join_keys, "router_model_id", dedup_key)
        .count()
    )
    matches = (
        fan_out_join(services, router_counts, join_keys).drop(*join_keys).distinct()
    )
    return (
        with_subscription_key(matches, "service_id_semantic", groups)
        .groupBy(SUBSCRIPTION_KEY)
        .agg(
            F.sum(F.coalesce("count", F.lit(1))).alias("service_rows"),
            F.count_distinct("service_id_semantic").alias("service_ids"),
            F.count_distinct("router_model_id").alias("router_models"),
        )
    )


def find_ambiguous_rows(
    service_months: DataFrame,
    candidate_counts: DataFrame,
    boxes: DataFrame,
    groups: Sequence[BrandGroup],
) -> DataFrame:
    """Return portfolio rows with multiple candidates for the service id, router model or set-top box model."""
    box_counts = boxes.groupBy(CUSTOMER_KEY).agg(F.count("*").alias("box_models"))
    joined_df = lookup_join(
        with_subscription_key(service_months, "service_id", groups),
        candidate_counts,
        SUBSCRIPTION_KEY,
    )
    count_cols = ["service_rows", "service_ids", "router_models", "box_models"]
    return (
        lookup_join(joined_df, box_counts, CUSTOMER_KEY)
        .filter("greatest(service_ids, router_models, box_models) > 1")
        .select(*HISTORY_KEY, "brand_ds", *count_cols)
        .fillna(0, count_cols)
    )


def diagnose_router_matches(feeds: Feeds, scope: Scope) -> DataFrame:
    """Report whether each fixed service matches a router model in its brand group's feed and, if not, why.

    Each reading records an outcome under three progressively looser join keys: the full match key, the line code
    and the trimmed line code. Each service is joined on the same three keys and takes the best outcome.
    """
    readings = union_with_label(
        {
            group.name: _get_unfiltered_readings(
                feeds[group.router_feed], group, scope.period
            )
            for group in scope.groups
        },
        "feed",
    )
    is_usable = F.col("usable")
    outcome_ranks = F.array(
        F.when(is_usable & F.col("has_model"), MATCH_OUTCOMES.index("matched")).when(
            is_usable, MATCH_OUTCOMES.index("no_model")
        ),
        F.when(is_usable, MATCH_OUTCOMES.index("iua_differs")).otherwise(
            MATCH_OUTCOMES.index("inactive")
        ),
        F.lit(MATCH_OUTCOMES.index("padded_code")),
    )
    join_keys = ["feed", "looseness", "code", "access"]
    outcomes = (
        readings.select("*", _build_probe_keys())
        .groupBy(join_keys)
        .agg(F.min(F.get(outcome_ranks, "looseness")).alias("finding"))
    )

    service_key = ["brand_ds", "service_id", "line_code", "iua"]
    services = (
        get_active_services(feeds[INDICATORS_FEED], scope.period)
        .filter(is_in_brand_groups(scope.groups))
        .select(
            "brand_ds",
            "service_id",
            line_code(),
            F.upper("fix_access.iua").alias("iua"),
        )
        .distinct()
        .withColumn("feed", brand_group(scope.groups))
        .withColumn(
            "access_line",
            F.when(uses_access_line(scope.groups), F.col("iua")).otherwise(""),
        )
    )
    best_outcome = F.get(
        F.lit(MATCH_OUTCOMES),
        F.coalesce(F.min("finding"), F.lit(MATCH_OUTCOMES.index("unseen"))),
    )
    return (
        lookup_join(services.select("*", _build_probe_keys()), outcomes, join_keys)
        .groupBy(service_key)
        .agg(
            F.when(F.isnull("line_code"), "no_code")
            .otherwise(best_outcome)
            .alias("reason")
        )
    )


def find_orphan_lines(readings: DataFrame, services: DataFrame) -> DataFrame:
    """Return lines with readings whose line code matches no active service of any brand."""
    line_stats = readings.groupBy("line_code", "feed").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.size(F.collect_set("day")).cast("long").alias("days_seen"),
        F.count_distinct("model").alias("models"),
    )
    orphans = lookup_join(
        line_stats, services.select(line_code()).distinct(), ["line_code"], "left_anti"
    )
    return orphans.select(*LINE_KEY, "first_day", "last_day", "days_seen", "models")


def find_owner_mismatches(readings: DataFrame, services: DataFrame) -> DataFrame:
    """Return line codes whose router and service have different customers, ignoring case and padding.

    Both sides are deduplicated by line and owner before the join, so nearly every joined row is an output row.
    """

    def build_owner_cols(prefix: str) -> list[Column]:
        return [
            normalise_text("brand_ds").alias(f"{prefix}_brand"),
            normalise_text("customer_id").alias(f"{prefix}_customer"),
        ]

    service_owners = (
        services.select(line_code(), *build_owner_cols("service")).dropna().distinct()
    )
    router_owners = (
        readings.dropna(subset=CUSTOMER_KEY)
        .groupBy(*LINE_KEY, *build_owner_cols("router"))
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    return (
        fan_out_join(service_owners, router_owners, ["line_code"], "inner")
        .filter("service_brand != router_brand or service_customer != router_customer")
        .select(
            *LINE_KEY,
            "service_brand",
            "service_customer",
            "router_brand",
            "router_customer",
            "first_day",
            "last_day",
        )
    )


def get_router_as_of(
    portfolio: DataFrame, readings: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Compare each portfolio row's date-independent router model with the latest one as of its snapshot day."""
    keyed_df = portfolio.select(
        *HISTORY_KEY,
        "router_model_id",
        brand_group(groups).alias("feed"),
        F.upper("provisioning_code").alias("line_code"),
        snapshot_day().alias("snapshot_day"),
    )
    return as_of_join(
        keyed_df, get_daily_models(readings), LINE_KEY, "snapshot_day", "day"
    ).selectExpr(
        *HISTORY_KEY,
        "router_model_id",
        "model as model_as_of",
        "day as reading_day",
        "router_model_id is distinct from model as differs",
    )


def _get_unfiltered_readings(
    feed_df: DataFrame, group: BrandGroup, period: Period
) -> DataFrame:
    is_usable = (
        F.col(group.active_flag).eqNullSafe(True) if group.active_flag else F.lit(True)
    )
    recent_df = feed_df.filter(F.col("data_day_dt") >= period.start).withColumn(
        "usable", is_usable
    )
    return (
        select_as(recent_df, {**group.router_columns, "usable": "usable"})
        .filter("provcode_id is not null")
        .withColumns(build_match_keys("provcode_id", group.match_access_line))
        .selectExpr(
            "line_code",
            "access_line",
            "usable",
            "router_model_id is not null as has_model",
        )
        .distinct()
    )


def _build_probe_keys() -> Column:
    keys = F.expr(
        "stack(3, 0, line_code, access_line, 1, line_code, '', 2, trim(line_code), '')"
    )
    return keys.alias("looseness", "code", "access")
