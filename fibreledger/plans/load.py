"""The load job: stage the raw feeds for each brand group, update the history tables and publish the unified table.

Each run first records its parameters, then tags every table it writes with its run number. After a failure,
``resume_load`` can therefore determine the remaining steps from storage alone.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fibreledger.config import (
    BRAND_GROUPS,
    HISTORY_START,
    BrandGroup,
    Period,
    Scope,
    utc_today,
)
from fibreledger.operators.layout import union_by_name
from fibreledger.plans.history import (
    UNIFIED_HISTORY_TABLE,
    publish_unified,
    upsert_months,
)
from fibreledger.plans.request import Mode, LoadRequest, Staging
from fibreledger.plans.staging import STAGE_TABLES, StageBuilder
from fibreledger.quality.histories import count_staged_rows
from fibreledger.session import run_concurrently
from fibreledger.sources.catalog import expose, refresh_catalog
from fibreledger.sources.erased import ERASURE_REQUESTS_TABLE, filter_erased_from_feeds
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds, feed_names
from fibreledger.sources.files import Journal
from fibreledger.sources.warehouse import CommitMarker, Warehouse
from fibreledger.stages.portfolio import build_history_schema
from fibreledger.stages.tables import PORTFOLIO_STAGE, get_group_table

log = logging.getLogger(__name__)

WRITER_ID = "load"


def run_load(
    feeds: Feeds,
    output: str,
    *,
    start: date = HISTORY_START,
    run_date: date | None = None,
    groups: Sequence[BrandGroup] = BRAND_GROUPS,
    mode: Mode = Mode.DAILY,
    months: Period | None = None,
    staging: Staging = Staging.FULL,
    strict: bool = False,
    stop_after: str | None = None,
    database: str | None = None,
) -> Warehouse:
    """Rebuild the staging tables under ``output``, then update and publish the history tables.

    Args:
        start: First day of the history.
        run_date: Last day to include. Defaults to today (UTC).
        months: Date range to backfill or replace; a month is included if its first day is in the range. Defaults
            to everything from ``start`` to ``run_date``.
        strict: Fail on an unparseable snapshot date or a non-integer id, before any history table is modified.
        stop_after: Stop the run after this step: ``stages``, ``portfolios`` or ``<group>_history``.
        database: Catalog database in which to register the tables, refreshed after this run and every later change.
    """
    scope = Scope(Period(start, run_date or utc_today()), tuple(groups))
    request = LoadRequest.create(scope, Mode(mode), months, Staging(staging), strict)
    warehouse = Warehouse(feeds.spark, output)
    steps = _plan_steps(warehouse, request, stop_after)
    schema = build_history_schema(feeds.open(feed_names(scope.groups))[SNAPSHOTS_FEED])
    if request.mode is not Mode.REBUILD:
        require_no_open_rebuild(warehouse)
    _validate_histories(warehouse, request, schema)
    if database:
        expose(warehouse, database)

    run_journal = _get_run_journal(warehouse)
    previous_run_number, previous_record = run_journal.latest()
    watermark = _get_staging_watermark(
        warehouse, request, schema, previous_run_number, previous_record
    )
    run_record = {
        **request.to_json(),
        "started_on": str(utc_today()),
        "staged_until": watermark and str(watermark),
        "erasures": warehouse.table(ERASURE_REQUESTS_TABLE).changes(),
    }
    run_journal.add(previous_run_number + 1, run_record)
    _execute_steps(feeds, warehouse, previous_run_number + 1, run_record, steps)
    return warehouse


def resume_load(feeds: Feeds, output: str) -> Warehouse:
    """Resume the latest run with its recorded parameters, skipping completed steps."""
    warehouse = Warehouse(feeds.spark, output)
    run_number, run_record = _get_latest_run(warehouse)
    _execute_steps(
        feeds,
        warehouse,
        run_number,
        run_record,
        _plan_steps(warehouse, LoadRequest.from_json(run_record)),
    )
    return warehouse


def delete_months(
    spark: SparkSession,
    output: str,
    months: Period,
    groups: Sequence[BrandGroup] = BRAND_GROUPS,
) -> Warehouse:
    """Delete the history partitions of months whose first day is in the range, then republish the unified table."""
    warehouse = Warehouse(spark, output)
    require_no_open_rebuild(warehouse)
    for group in groups:
        get_group_table(warehouse, group, "history").delete_months(months.months)
    publish_unified(warehouse)
    refresh_catalog(warehouse)
    return warehouse


def build_control_log(warehouse: Warehouse) -> DataFrame:
    """Return the row count and date coverage of each group's portfolio staged by the latest run."""
    request = LoadRequest.from_json(_get_latest_run(warehouse)[1])
    staged_df = union_by_name(
        get_group_table(warehouse, group, request.source_kind).read()
        for group in request.scope.groups
    )
    return count_staged_rows(staged_df, request.snapshot_scope)


def require_no_open_rebuild(warehouse: Warehouse) -> None:
    """Raise ``ValueError`` if a rebuild is unfinished, since it may have left history tables missing or empty."""
    run_number, run_record = _get_run_journal(warehouse).latest()
    if (
        run_record
        and run_record["mode"] == Mode.REBUILD
        and not warehouse.table(UNIFIED_HISTORY_TABLE).has(
            CommitMarker(WRITER_ID, run_number)
        )
    ):
        raise ValueError(
            f"the rebuild of run {run_number} is unfinished; resume it or rebuild again"
        )


def _get_latest_run(warehouse: Warehouse) -> tuple[int, dict[str, Any]]:
    run_number, run_record = _get_run_journal(warehouse).latest()
    if run_record is None:
        raise LookupError(f"no load has been started in {warehouse.path}")
    return run_number, run_record


def _get_run_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.root, "runs")


def _plan_steps(
    warehouse: Warehouse, request: LoadRequest, stop_after: str | None = None
) -> list[str]:
    history_steps = [
        get_group_table(warehouse, group, "history").name
        for group in request.scope.groups
    ]
    steps = ["stages", "portfolios", *history_steps, UNIFIED_HISTORY_TABLE]
    if stop_after not in (None, *steps):
        raise ValueError(
            f"cannot stop after {stop_after}; the steps are {', '.join(steps)}"
        )
    return steps[: steps.index(stop_after) + 1] if stop_after else steps


def _validate_histories(
    warehouse: Warehouse, request: LoadRequest, schema: StructType
) -> None:
    """Fail before any write if the existing history tables are incompatible with the schema or load mode."""
    for group in request.scope.groups:
        history_table = get_group_table(warehouse, group, "history")
        if history_table.exists() and request.mode is not Mode.REBUILD:
            history_table.require_layout(schema)
        if request.mode is Mode.FIRST_LOAD and history_table.folders():
            raise ValueError(
                f"{history_table.name} already has rows; backfill or rebuild it instead"
            )


def _get_staging_watermark(
    warehouse: Warehouse,
    request: LoadRequest,
    schema: StructType,
    previous_run_number: int,
    previous_record: dict[str, Any] | None,
) -> date | None:
    """Return the date up to which the previous run's staging tables can be reused, or None for a full refresh."""
    if request.staging is not Staging.INCREMENTAL or previous_record is None:
        return None
    if (
        previous_record.get("erasures", 0)
        != warehouse.table(ERASURE_REQUESTS_TABLE).changes()
    ):
        # An erased row may have taken precedence over an existing row that incremental staging would not reprocess.
        return None
    previous_request = LoadRequest.from_json(previous_record)
    groups = request.scope.groups
    staging_tables = [
        get_group_table(warehouse, group, stage)
        for group in groups
        for stage in STAGE_TABLES
    ]
    if not (
        request.extends(previous_request)
        and all(
            table.has(CommitMarker(WRITER_ID, previous_run_number))
            for table in staging_tables
        )
    ):
        return None
    if (
        get_group_table(warehouse, groups[0], PORTFOLIO_STAGE)
        .read()
        .schema.simpleString()
        != schema.simpleString()
    ):
        return None
    return min(
        previous_request.scope.period.end,
        date.fromisoformat(previous_record["started_on"]),
    )


def _execute_steps(
    feeds: Feeds,
    warehouse: Warehouse,
    run_number: int,
    run_record: dict[str, Any],
    steps: Sequence[str],
) -> None:
    request = LoadRequest.from_json(run_record)
    commit_marker = CommitMarker(WRITER_ID, run_number)
    watermark = run_record["staged_until"] and date.fromisoformat(
        run_record["staged_until"]
    )
    staging_description = f"rows new since {watermark}" if watermark else "all rows"
    log.info(
        "%s run %d for %s is staging %s",
        request.mode.value,
        run_number,
        request.scope.period.end,
        staging_description,
    )

    StageBuilder(
        filter_erased_from_feeds(feeds, warehouse),
        warehouse,
        request,
        commit_marker,
        watermark,
    ).write("portfolios" in steps)
    groups_to_load = [
        group
        for group in request.scope.groups
        if get_group_table(warehouse, group, "history").name in steps
    ]
    run_concurrently(
        feeds.spark,
        [
            partial(_load_history, warehouse, group, request, commit_marker)
            for group in groups_to_load
        ],
    )
    if UNIFIED_HISTORY_TABLE in steps:
        publish_unified(warehouse, commit_marker)
    refresh_catalog(warehouse)
    log.info("run %d has stored %s", run_number, ", ".join(steps))


def _load_history(
    warehouse: Warehouse, group: BrandGroup, request: LoadRequest, mark: CommitMarker
) -> None:
    history_table = get_group_table(warehouse, group, "history")
    staging_table = get_group_table(warehouse, group, request.source_kind)
    if history_table.has(mark):
        return
    portfolio_df = staging_table.read(request.months)
    if request.mode is Mode.REBUILD:
        history_table.drop()
    history_table.ensure(portfolio_df.schema)
    if request.mode in (Mode.DAILY, Mode.BACKFILL):
        upsert_months(history_table, portfolio_df, request.months, mark)
    else:
        history_table.take_months(staging_table, request.months, mark)
