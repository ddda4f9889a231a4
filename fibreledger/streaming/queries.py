"""Entry points that replay each streaming job over the feed files in ``data_dir``.

Tables are written to the warehouse at ``output``, from which a later call resumes, or to scratch space by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibreledger.config import DEFAULT_SCOPE, Scope
from fibreledger.sources.feeds import Feeds
from fibreledger.sources.warehouse import Warehouse
from fibreledger.streaming.devices import (
    BoxActivity,
    CurrentRouters,
    RouterMonths,
    RouterSpells,
)
from fibreledger.streaming.replay import replay
from fibreledger.streaming.services import InstallConfirmations, ServiceAccess
from fibreledger.streaming.snapshots import ClosedMonthQueue, LivePortfolio


def stream_router_months(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Build the gmm router stage by appending each distinct monthly row once."""
    return replay(
        RouterMonths(Warehouse.at_or_scratch(spark, output), scope.only("gmm")),
        data_dir,
    )


def stream_history_upsert(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Build the keyed monthly history of all groups by enriching and upserting snapshots as they arrive."""
    job = LivePortfolio(Warehouse.at_or_scratch(spark, output), scope)
    job.fix_enrichment(Feeds.in_folder(spark, data_dir))
    return replay(job, data_dir)


def stream_service_access(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return the latest status and fibre access details of each fixed service."""
    return replay(
        ServiceAccess(Warehouse.at_or_scratch(spark, output), scope), data_dir
    )


def stream_current_router(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return the current and previous router model of each line."""
    return replay(
        CurrentRouters(Warehouse.at_or_scratch(spark, output), scope), data_dir
    )


def stream_router_spells(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return each line's activity spells, split at gaps of more than two weeks."""
    return replay(RouterSpells(Warehouse.at_or_scratch(spark, output), scope), data_dir)


def stream_box_daily_activity(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Count readings and distinct customers per day, brand and set-top-box model."""
    return replay(BoxActivity(Warehouse.at_or_scratch(spark, output), scope), data_dir)


def stream_install_confirmation(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return every installation, with the date it came online if that was within two weeks."""
    return replay(
        InstallConfirmations(Warehouse.at_or_scratch(spark, output), scope), data_dir
    )


def stream_closed_month_queue(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Count on-time snapshots and late snapshots queued for backfill, per brand and month."""
    return replay(
        ClosedMonthQueue(Warehouse.at_or_scratch(spark, output), scope), data_dir
    )
