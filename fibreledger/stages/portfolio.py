"""The monthly portfolio: each service's latest snapshot per month, enriched with its access, router and set-top box.

A snapshot can match many services, routers and boxes. The maximum combination is selected, ordered by the
snapshot's columns, then the router model, then the other service columns, then the box model. This ordering lets
each input be deduplicated independently before joining, so the joins never fan out.
Enrichment is not point-in-time: a device seen in any month applies to every month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fibreledger.config import BrandGroup, Scope
from fibreledger.functions.text import parse_integer_id, label_if_not_null, quoted
from fibreledger.operators.joins import lookup_join
from fibreledger.operators.layout import (
    add_missing_columns,
    require_no_column_conflicts,
    union_by_name,
)
from fibreledger.operators.ranking import max_row_per_key
from fibreledger.session import materialize, run_concurrently
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds, feed_names
from fibreledger.stages.brands import is_in_brand_groups
from fibreledger.stages.devices import box_models
from fibreledger.stages.services import (
    ROUTER_COLUMNS,
    SERVICE_COLUMNS,
    get_best_matched_services,
    get_scope_routers,
    get_scope_services,
)
from fibreledger.stages.snapshots import (
    CUSTOMER_KEY,
    HISTORY_KEY,
    get_keyed_snapshots,
    get_latest_snapshots,
    get_qualifying_snapshots,
)

# Columns that portfolio and history rows append to the snapshot columns, in output order.
ADDED_COLUMNS = {
    "mes": "date",
    "service_id_semantic": "bigint",
    "account_id_semantic": "bigint",
    "workorder_id": "string",
    "provisioning_code": "string",
    "remote_id": "string",
    "territoryowner": "string",
    "gescal37": "string",
    "footprint_owner": "string",
    "footprint_rank": "string",
    "router_model_id": "string",
    "router_model_alias": "string",
    "router_model_wifi_type": "string",
    "provcode_id_router": "string",
    "remote_id_router": "string",
    "deco_model": "string",
    "pk": "string",
    "device_type": "string",
    "device_type2": "string",
}
ENRICHMENT_COLUMNS = [name for name in ADDED_COLUMNS if name not in HISTORY_KEY]

SUBSCRIPTION_KEY = ["brand_ds", "customer_id", "phone_nm", "_service"]


@dataclass(frozen=True)
class Enrichment:
    """Lookup tables with one service per subscription and, optionally, one set-top box per customer."""

    services: DataFrame
    boxes: DataFrame | None
    groups: Sequence[BrandGroup]

    @classmethod
    def choose(
        cls,
        services_df: DataFrame,
        boxes_df: DataFrame | None,
        groups: Sequence[BrandGroup],
    ) -> Enrichment:
        """Build the lookups by deduplicating the output of ``get_best_matched_services`` and ``get_box_candidates``."""
        order_cols = [
            name
            for name in ("router_model_id", *SERVICE_COLUMNS, *ROUTER_COLUMNS)
            if name not in SUBSCRIPTION_KEY
        ]
        keyed_df = with_subscription_key(
            services_df, "service_id_semantic", groups
        ).dropna(subset=SUBSCRIPTION_KEY)
        services_df = max_row_per_key(
            keyed_df, SUBSCRIPTION_KEY, order_cols
        ).withColumnRenamed("workorderid", "workorder_id")
        if boxes_df is not None:
            boxes_df = boxes_df.groupBy("customer_id", "brand_ds").agg(
                F.max("deco_model").alias("deco_model")
            )
        return cls(services_df, boxes_df, groups)

    @classmethod
    def from_feeds(
        cls, feeds: Feeds, scope: Scope, with_boxes: bool = True
    ) -> Enrichment:
        """Build the lookups from the feeds. With ``with_boxes=False``, TV feeds are not opened and no row has a box."""
        skipped_feeds = [] if with_boxes else [group.tv_feed for group in scope.groups]
        feeds.open(
            [
                name
                for name in feed_names(scope.groups)
                if name not in (SNAPSHOTS_FEED, *skipped_feeds)
            ]
        )
        boxes_df = customer_boxes(feeds, scope) if with_boxes else None
        services_df = get_best_matched_services(
            get_scope_services(feeds, scope), get_scope_routers(feeds, scope)
        )
        return cls.choose(services_df, boxes_df, scope.groups)

    def materialized(self) -> Enrichment:
        """Return a copy with materialized lookups, to avoid recomputing them when applied several times."""
        tasks = [
            partial(materialize, self.services),
            lambda: None if self.boxes is None else materialize(self.boxes),
        ]
        return Enrichment(
            *run_concurrently(self.services.sparkSession, tasks), self.groups
        )

    def apply(self, snapshots_df: DataFrame) -> DataFrame:
        """Enrich each qualifying snapshot into exactly one portfolio row. Snapshot columns pass through."""
        require_no_column_conflicts(snapshots_df, ENRICHMENT_COLUMNS)
        lookup_cols = [
            name for name in self.services.columns if name in ENRICHMENT_COLUMNS
        ]
        df = with_subscription_key(snapshots_df, "service_id", self.groups)
        df = lookup_join(
            df, self.services.select(*SUBSCRIPTION_KEY, *lookup_cols), SUBSCRIPTION_KEY
        )
        if self.boxes is not None:
            df = lookup_join(df, self.boxes, CUSTOMER_KEY)
        df = add_missing_columns(df, {"deco_model": "string"}).withColumns(
            {
                "service_id_semantic": parse_integer_id("service_id_semantic"),
                "account_id_semantic": parse_integer_id("account_id_semantic"),
                "device_type": label_if_not_null("router_model_id", "CPE"),
                "device_type2": label_if_not_null("deco_model", "STB"),
            }
        )
        return df.selectExpr(
            *map(quoted, get_snapshot_columns(snapshots_df)),
            *(
                f"cast({name} as {data_type}) as {name}"
                for name, data_type in ADDED_COLUMNS.items()
            ),
        )


def with_subscription_key(
    df: DataFrame, service_id_col: str, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Add ``_service`` to complete the snapshot-to-service join key. It is empty unless the group matches on service ID."""
    uses_service_id = is_in_brand_groups(
        group for group in groups if group.match_service_id
    )
    return df.withColumn(
        "_service",
        F.when(uses_service_id, F.col(service_id_col).cast("string")).otherwise(""),
    )


def get_box_candidates(
    stages: Mapping[str, DataFrame], groups: Sequence[BrandGroup]
) -> DataFrame:
    """Union the groups' set-top-box stages, each filtered to its group's brands."""
    return union_by_name(
        stages[group.name].filter(is_in_brand_groups([group])) for group in groups
    )


def customer_boxes(feeds: Feeds, scope: Scope) -> DataFrame:
    """Compute ``get_box_candidates`` directly from the feeds."""
    stages = {
        group.name: box_models(feeds[group.tv_feed], group, scope.period)
        for group in scope.groups
    }
    return get_box_candidates(stages, scope.groups)


def get_snapshot_columns(df: DataFrame) -> list[str]:
    """Return the portfolio or history columns that come from the snapshot."""
    return [name for name in df.columns if name not in ADDED_COLUMNS]


def build_history_schema(snapshots_df: DataFrame) -> StructType:
    """Derive the portfolio and history schema from the snapshot columns, without reading any data."""
    require_no_column_conflicts(snapshots_df, ADDED_COLUMNS)
    return add_missing_columns(snapshots_df, ADDED_COLUMNS).schema


def monthly_portfolio(
    snapshots_df: DataFrame, enrichment: Enrichment, scope: Scope
) -> DataFrame:
    """Return one enriched row per brand group, ``pk`` and ``mes``, from a single scan of the snapshots."""
    return enrichment.apply(
        get_latest_snapshots(
            get_qualifying_snapshots(snapshots_df, scope), scope.groups
        )
    )


def keyed_portfolio(feeds: Feeds, scope: Scope, with_boxes: bool = True) -> DataFrame:
    """Build the portfolio rows that have a key, directly from the feeds. This is the base dataset for reports."""
    latest_df = get_latest_snapshots(
        get_keyed_snapshots(feeds[SNAPSHOTS_FEED], scope), scope.groups
    )
    return Enrichment.from_feeds(feeds, scope, with_boxes).apply(latest_df)


def build_current_portfolio(
    feeds: Feeds, scope: Scope, with_boxes: bool = True
) -> DataFrame:
    """Build ``keyed_portfolio`` for the current month. Earlier snapshots are not read; earlier devices still apply."""
    snapshots_df = get_keyed_snapshots(
        feeds[SNAPSHOTS_FEED], scope.during(scope.period.month_to_date)
    )
    return Enrichment.from_feeds(feeds, scope, with_boxes).apply(
        get_latest_snapshots(snapshots_df, scope.groups)
    )
