"""Write the staging tables for a run, skipping any table that already has the run's commit marker."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup, Period
from fibreledger.functions.text import hash_columns
from fibreledger.operators.calendars import collect_distinct_days
from fibreledger.operators.joins import find_missing_rows
from fibreledger.operators.layout import union_by_name
from fibreledger.plans.request import LoadRequest, Staging
from fibreledger.quality.validation import (
    FAULTS_TABLE,
    blocking_faults,
    report_faults,
    add_bad_date_counts,
)
from fibreledger.session import run_concurrently
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds
from fibreledger.sources.warehouse import CommitMarker, Table, Warehouse
from fibreledger.stages.devices import box_models, router_months
from fibreledger.stages.portfolio import (
    ENRICHMENT_COLUMNS,
    Enrichment,
    get_box_candidates,
)
from fibreledger.stages.services import (
    get_best_matched_services,
    get_router_candidates,
    get_services_by_feed,
    get_services_for_group,
    get_shared_services,
    join_matching_routers,
)
from fibreledger.stages.snapshots import (
    BAD_DATE_COUNT_COLUMN,
    PK_COLUMNS,
    can_preaggregate,
    preaggregate_snapshots,
    get_latest_snapshots,
    get_qualifying_snapshots,
    split_at_period_start,
)
from fibreledger.stages.tables import (
    PORTFOLIO_STAGE,
    get_group_table,
    replace_group_tables,
)

STAGE_TABLES = ("routers", "set_top_boxes", "services", PORTFOLIO_STAGE)

DeviceStage = Callable[[DataFrame, BrandGroup, Period], DataFrame]


class StageBuilder:
    """Builds the staging tables in full or, given ``staged_until``, incrementally from the run on that date.

    An incremental build gives the same rows because the device stages are sets and the portfolio keeps a maximum,
    so neither batching nor reprocessing affects the result. Services and faults are always computed from all rows.
    """

    def __init__(
        self,
        feeds: Feeds,
        warehouse: Warehouse,
        request: LoadRequest,
        commit_marker: CommitMarker,
        staged_until: date | None = None,
    ) -> None:
        self.feeds = feeds
        self.unstaged = feeds.new_since(staged_until) if staged_until else feeds
        self.extends = staged_until is not None
        self.warehouse = warehouse
        self.request = request
        self.period = request.scope.period
        self.groups = request.scope.groups
        self.mark = commit_marker

    def write(self, with_portfolios: bool) -> None:
        """Write the device stages and the fault report, then write the services and portfolios concurrently."""
        spark = self.feeds.spark
        groups_to_stage = () if self.request.staging is Staging.NONE else self.groups
        device_tasks = [
            partial(write, group)
            for write in (self._write_routers, self._write_boxes)
            for group in groups_to_stage
        ]
        portfolios_pending = with_portfolios and any(
            self._is_due(group, self.request.source_kind) for group in self.groups
        )
        with self._condensed(portfolios_pending) as preaggregated_df:
            run_concurrently(
                spark, [*device_tasks, partial(self._report_faults, preaggregated_df)]
            )
            write_tasks = [
                partial(self._write_services, group)
                for group in groups_to_stage
                if self._is_due(group, "services")
            ]
            if portfolios_pending:
                write_tasks.insert(0, partial(self._write_portfolios, preaggregated_df))
            if groups_to_stage and write_tasks:
                with self.warehouse.interim(
                    get_shared_services(self.feeds, self.request.scope)
                ) as shared_services_df:
                    run_concurrently(
                        spark,
                        [partial(task, shared_services_df) for task in write_tasks],
                    )
            else:
                run_concurrently(spark, write_tasks)

    @contextmanager
    def _condensed(self, portfolios_pending: bool) -> Iterator[DataFrame | None]:
        """Pre-aggregate the period's snapshots so that the portfolios and fault checks share one scan.

        Yields None unless the run ranks all of the period's snapshots and the feed can be pre-aggregated.
        """
        needs_full_ranking = (
            portfolios_pending
            and not self.extends
            and self.request.staging is not Staging.NONE
        )
        if needs_full_ranking and can_preaggregate(self.feeds[SNAPSHOTS_FEED]):
            _, since_start_df = split_at_period_start(
                self.feeds[SNAPSHOTS_FEED], self.request.scope
            )
            with self.warehouse.interim(
                preaggregate_snapshots(since_start_df, self.request.scope)
            ) as preaggregated_df:
                yield preaggregated_df
        else:
            yield None

    def _write_portfolios(
        self,
        preaggregated_df: DataFrame | None,
        shared_services_df: DataFrame | None = None,
    ) -> None:
        """Write every group's portfolio from one snapshot scan. ``shared_services_df`` is None when staging is skipped."""
        kind = self.request.source_kind
        snapshots_df = get_qualifying_snapshots(
            self.unstaged[SNAPSHOTS_FEED], self.request.snapshot_scope
        )
        enrichment = self._enrichment(shared_services_df)
        if self.extends:
            enrichment = enrichment.materialized()
            latest_df, months = self._changed_months(snapshots_df, enrichment)
        elif preaggregated_df is None:
            latest_df = get_latest_snapshots(snapshots_df, self.groups)
            months = None
        else:
            latest_df = get_qualifying_snapshots(
                preaggregated_df.drop(BAD_DATE_COUNT_COLUMN), self.request.scope
            )
            months = None
        replace_group_tables(
            self.warehouse,
            self.groups,
            kind,
            enrichment.apply(latest_df),
            self.mark,
            months,
        )

    def _enrichment(self, shared_services_df: DataFrame | None) -> Enrichment:
        """Build the enrichment from each line's best router match.

        The services tables, which join every router matching a code, are not read.
        """
        if shared_services_df is None:
            return Enrichment.from_feeds(self.feeds, self.request.scope)
        routers = get_router_candidates(self._read("routers"), self.groups)
        services = get_best_matched_services(
            get_services_by_feed(shared_services_df, self.groups), routers
        )
        return Enrichment.choose(
            services,
            get_box_candidates(self._read("set_top_boxes"), self.groups),
            self.groups,
        )

    def _changed_months(
        self, new_snapshots_df: DataFrame, enrichment: Enrichment
    ) -> tuple[DataFrame, list[date]]:
        """Return the latest snapshots for the month partitions that must be rewritten, and the list of those months.

        Only months with new snapshots are re-ranked. Other months are rewritten only if a row's enrichment has
        changed. To detect that, only a hash of the stored enrichment columns is carried through the joins.
        """
        tables = [self._table(group, PORTFOLIO_STAGE) for group in self.groups]

        def read_staged(months: Collection[date]) -> DataFrame:
            return union_by_name(table.read(months) for table in tables)

        new_data_months = collect_distinct_days(new_snapshots_df, "mes")
        other_months_df = read_staged(
            {month for table in tables for month in table.months()}.difference(
                new_data_months
            )
        )
        enrichment_hash = hash_columns(*ENRICHMENT_COLUMNS)
        comparison_df = enrichment.apply(
            other_months_df.select(
                *PK_COLUMNS, "pk", "mes", enrichment_hash.alias("staged_details")
            )
        )
        stale_months = collect_distinct_days(
            comparison_df.filter(enrichment_hash != F.col("staged_details")), "mes"
        )
        candidates_df = new_snapshots_df.unionByName(
            read_staged(new_data_months).drop(*ENRICHMENT_COLUMNS)
        )
        latest_df = get_latest_snapshots(candidates_df, self.groups).unionByName(
            read_staged(stale_months).drop(*ENRICHMENT_COLUMNS)
        )
        return latest_df, new_data_months + stale_months

    def _write_services(self, group: BrandGroup, shared_services_df: DataFrame) -> None:
        routers_table = self._table(group, "routers")
        services_table = self._table(group, "services")
        services_table.replace(
            join_matching_routers(
                get_services_for_group(shared_services_df, group),
                routers_table.read(),
                group,
            ),
            self.mark,
        )

    def _write_routers(self, group: BrandGroup) -> None:
        self._write_devices(
            self._table(group, "routers"), router_months, group.router_feed, group
        )

    def _write_boxes(self, group: BrandGroup) -> None:
        self._write_devices(
            self._table(group, "set_top_boxes"), box_models, group.tv_feed, group
        )

    def _write_devices(
        self, table: Table, transform: DeviceStage, feed: str, group: BrandGroup
    ) -> None:
        if table.has(self.mark):
            return
        devices_df = transform(self.unstaged[feed], group, self.period)
        if self.extends:
            table.append(find_missing_rows(devices_df, table.read()), self.mark)
        else:
            table.replace(devices_df, self.mark, rebalance=False)

    def _report_faults(self, preaggregated_df: DataFrame | None) -> None:
        faults_table = self.warehouse.table(FAULTS_TABLE)
        if not faults_table.has(self.mark):
            faults_table.replace(self._faults(preaggregated_df), self.mark)
        report_faults(faults_table.read(), self.request.strict)

    def _faults(self, preaggregated_df: DataFrame | None) -> DataFrame:
        if preaggregated_df is None:
            return blocking_faults(self.feeds)
        before_start_df, _ = split_at_period_start(
            self.feeds[SNAPSHOTS_FEED], self.request.scope
        )
        return add_bad_date_counts(
            blocking_faults(self.feeds.replacing(**{SNAPSHOTS_FEED: before_start_df})),
            preaggregated_df,
        )

    def _is_due(self, group: BrandGroup, kind: str) -> bool:
        return not self._table(group, kind).has(self.mark)

    def _read(self, kind: str) -> dict[str, DataFrame]:
        return {group.name: self._table(group, kind).read() for group in self.groups}

    def _table(self, group: BrandGroup, kind: str) -> Table:
        return get_group_table(self.warehouse, group, kind)
