"""Standalone stage entry points. Each builds a stage from the feeds in ``data_dir``, writes its table and reads it back.

``output`` is the path of the warehouse whose stage table is overwritten. If omitted, a temporary warehouse is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibreledger.config import DEFAULT_SCOPE, Scope
from fibreledger.quality.validation import FAULTS_TABLE, blocking_faults, report_faults
from fibreledger.session import run_concurrently
from fibreledger.sources.feeds import INDICATORS_FEED, SNAPSHOTS_FEED, Feeds
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.devices import box_models, router_months, get_router_readings
from fibreledger.stages.portfolio import Enrichment, monthly_portfolio
from fibreledger.stages.services import build_services_stage
from fibreledger.stages.tables import PORTFOLIO_STAGE, get_group_table


def gmm_routers(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return the distinct monthly rows of the active routers in the gmm feed."""
    return _StageWriter(spark, data_dir, scope.only("gmm"), output).routers()


def krtv_routers(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return the distinct monthly rows of all routers in the krtv feed."""
    return _StageWriter(spark, data_dir, scope.only("krtv"), output).routers()


def gmm_set_top_boxes(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return the set-top-box models for each customer and brand in the gmm TV feed."""
    return _StageWriter(spark, data_dir, scope.only("gmm"), output).set_top_boxes()


def krtv_set_top_boxes(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return the set-top-box models for each customer and brand in the krtv TV feed."""
    return _StageWriter(spark, data_dir, scope.only("krtv"), output).set_top_boxes()


def gmm_services(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return fixed services of any brand, joined to gmm routers on provisioning code."""
    return _StageWriter(spark, data_dir, scope.only("gmm"), output).services()


def krtv_services(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return fixed services of krtv brands, joined to routers on provisioning code and access line."""
    return _StageWriter(spark, data_dir, scope.only("krtv"), output).services()


def gmm_monthly_portfolio(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return gmm postpaid broadband services by month, enriched with fibre access, router and set-top box."""
    return _StageWriter(spark, data_dir, scope.only("gmm"), output).portfolio()


def krtv_monthly_portfolio(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return krtv postpaid broadband services by month, with the same schema as the gmm portfolio."""
    return _StageWriter(spark, data_dir, scope.only("krtv"), output).portfolio()


class _StageWriter:
    def __init__(
        self, spark: SparkSession, data_dir: str, scope: Scope, output: str | None
    ) -> None:
        self.feeds = Feeds.in_folder(spark, data_dir)
        self.warehouse = Warehouse.at_or_scratch(spark, output)
        self.scope = scope
        (self.group,) = scope.groups

    def routers(self) -> DataFrame:
        return self._store(
            "routers",
            router_months(
                self.feeds[self.group.router_feed], self.group, self.scope.period
            ),
        )

    def set_top_boxes(self) -> DataFrame:
        return self._store(
            "set_top_boxes",
            box_models(self.feeds[self.group.tv_feed], self.group, self.scope.period),
        )

    def services(self) -> DataFrame:
        routers_df = get_router_readings(
            self.feeds[self.group.router_feed], self.group, self.scope.period
        )
        return self._store(
            "services",
            build_services_stage(
                self.feeds[INDICATORS_FEED], routers_df, self.group, self.scope.period
            ),
        )

    def portfolio(self) -> DataFrame:
        portfolio_df = monthly_portfolio(
            self.feeds[SNAPSHOTS_FEED],
            Enrichment.from_feeds(self.feeds, self.scope),
            self.scope,
        )
        stored_df, _ = run_concurrently(
            self.feeds.spark,
            [lambda: self._store(PORTFOLIO_STAGE, portfolio_df), self._report_faults],
        )
        return stored_df

    def _report_faults(self) -> None:
        report_faults(
            self.warehouse.table(FAULTS_TABLE)
            .replace(blocking_faults(self.feeds))
            .read(),
            strict=False,
        )

    def _store(self, stage_name: str, df: DataFrame) -> DataFrame:
        return (
            get_group_table(self.warehouse, self.group, stage_name).replace(df).read()
        )
