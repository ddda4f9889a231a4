"""Candidate rows from the feeds in ``data_dir``, before the load deduplicates them to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import DEFAULT_SCOPE, Scope
from fibreledger.operators.joins import fan_out_join
from fibreledger.operators.ranking import add_row_numbers
from fibreledger.session import materialize
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds
from fibreledger.stages.brands import brand_group
from fibreledger.stages.devices import get_line_readings, tv_readings
from fibreledger.stages.portfolio import (
    SUBSCRIPTION_KEY,
    customer_boxes,
    with_subscription_key,
)
from fibreledger.stages.services import (
    MATCH_KEYS,
    get_scope_routers,
    get_scope_services,
)
from fibreledger.stages.snapshots import (
    CUSTOMER_KEY,
    HISTORY_KEY,
    PK_COLUMNS,
    get_latest_snapshots,
    get_qualifying_snapshots,
)


def routers_by_code(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join gmm services to router models on provisioning code, case-insensitively."""
    return _get_router_candidates(Feeds.in_folder(spark, data_dir), scope.only("gmm"))


def routers_by_code_and_line(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join krtv services to router models on provisioning code and access line, case-insensitively."""
    return _get_router_candidates(Feeds.in_folder(spark, data_dir), scope.only("krtv"))


def services_by_phone(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join gmm snapshot services to indicator services on brand, customer and phone."""
    return _get_service_candidates(Feeds.in_folder(spark, data_dir), scope.only("gmm"))


def services_by_phone_and_id(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join krtv snapshot services to indicator services on brand, customer, phone and service id."""
    return _get_service_candidates(Feeds.in_folder(spark, data_dir), scope.only("krtv"))


def boxes_by_customer(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Join snapshot services to set-top-box models on the customer key, since box readings have no service id."""
    feeds = Feeds.in_folder(spark, data_dir)
    candidates_df = fan_out_join(
        _get_snapshot_services(feeds, scope), customer_boxes(feeds, scope), CUSTOMER_KEY
    )
    return candidates_df.select(*PK_COLUMNS, "deco_model")


def distinct_line_models(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct combinations of line, model and owner in the router readings, treating nulls as equal."""
    return (
        get_line_readings(Feeds.in_folder(spark, data_dir), scope)
        .drop("day")
        .distinct()
    )


def stacked_tv_readings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Union the valid readings from all TV feeds, keeping duplicates."""
    return tv_readings(Feeds.in_folder(spark, data_dir), scope)


def numbered_snapshots(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank the candidate services and dates per brand group, ``pk`` and ``mes``, in the portfolio's deduplication order.

    Services with a null key all fall into the same window partition. To avoid this skew, the rows are
    range-partitioned and numbered in parallel.
    """
    partition_keys = ["brand_group", *HISTORY_KEY]
    sort_columns = ["fecha_datos", *PK_COLUMNS]
    sort_order = [F.desc_nulls_last(name) for name in sort_columns]
    qualifying_df = get_qualifying_snapshots(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )
    candidates_df = (
        qualifying_df.withColumn("brand_group", brand_group(scope.groups))
        .select(*partition_keys, *sort_columns)
        .distinct()
    )
    partitioned_df = materialize(
        candidates_df.repartitionByRange(*partition_keys, *sort_order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    return add_row_numbers(
        partitioned_df, partition_keys, [F.col("range")], sort_order
    ).drop("range")


def winning_snapshots(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the latest snapshot per brand group, ``pk`` and ``mes``, before enrichment."""
    return get_latest_snapshots(
        get_qualifying_snapshots(
            Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
        ),
        scope.groups,
    )


def current_winning_snapshots(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the month-to-date subset of ``winning_snapshots``, which is the input to the daily upsert."""
    return winning_snapshots(spark, data_dir, scope.during(scope.period.month_to_date))


def _get_snapshot_services(feeds: Feeds, scope: Scope) -> DataFrame:
    return (
        get_qualifying_snapshots(feeds[SNAPSHOTS_FEED], scope)
        .select(PK_COLUMNS)
        .distinct()
    )


def _get_router_candidates(feeds: Feeds, scope: Scope) -> DataFrame:
    services_df = get_scope_services(feeds, scope).select(
        *MATCH_KEYS, "service_id_semantic", "provisioning_code"
    )
    routers_df = get_scope_routers(feeds, scope).select(
        *MATCH_KEYS, "provcode_id_router", "router_model_id"
    )
    return (
        fan_out_join(services_df.distinct(), routers_df.distinct(), MATCH_KEYS)
        .drop(*MATCH_KEYS)
        .distinct()
    )


def _get_service_candidates(feeds: Feeds, scope: Scope) -> DataFrame:
    service_columns = ["service_id_semantic", "provisioning_code"]
    services_df = with_subscription_key(
        get_scope_services(feeds, scope), "service_id_semantic", scope.groups
    )
    snapshots_df = with_subscription_key(
        _get_snapshot_services(feeds, scope), "service_id", scope.groups
    )
    candidates_df = fan_out_join(
        snapshots_df,
        services_df.select(*SUBSCRIPTION_KEY, *service_columns).distinct(),
        SUBSCRIPTION_KEY,
    )
    return candidates_df.select(*PK_COLUMNS, *service_columns)
