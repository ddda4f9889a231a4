"""Dry runs of every load and repair operation on the feeds in ``data_dir``.

Each function runs the real job against a scratch warehouse and returns the resulting data, so that an
operation can be inspected before it is applied to the live tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import DEFAULT_SCOPE, Period, Scope
from fibreledger.operators.layout import union_with_label
from fibreledger.plans.history import (
    UNIFIED_HISTORY_TABLE,
    ensure_history_table,
    publish_unified,
    upsert_months,
)
from fibreledger.plans.load import delete_months, resume_load, run_load
from fibreledger.plans.rehearsal import (
    PREVIOUS_LOAD_DATE,
    feeds_by_name,
    build_histories_as_of,
    build_scratch_histories,
    prepare_upsert_inputs,
    scratch_database,
)
from fibreledger.plans.request import Mode, Staging
from fibreledger.plans.staging import STAGE_TABLES
from fibreledger.quality.histories import count_catalog_table_rows
from fibreledger.session import materialize, run_concurrently
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.brands import is_in_brand_groups
from fibreledger.stages.portfolio import Enrichment, monthly_portfolio
from fibreledger.stages.tables import get_group_table

MONTH_END_RUNS = (date(2024, 11, 29), date(2024, 11, 30), date(2024, 12, 1))
MONTHS_TO_DELETE = Period(date(2024, 9, 15), date(2024, 11, 1))
MONTHS_TO_REPLACE = Period(date(2024, 11, 1), date(2024, 12, 15))
MONTHS_TO_RELOAD = Period(date(2024, 10, 1), date(2024, 12, 15))
BRAND_CORRECTIONS = MappingProxyType({"DUNAVEL": "DUNAVELL"})


def initial_load(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the unified history after an initial load into an empty warehouse."""
    return _run_load_and_read_history(
        Feeds.in_folder(spark, data_dir),
        Warehouse.at_or_scratch(spark),
        scope,
        mode=Mode.FIRST_LOAD,
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Return the unified history after a daily run on top of a previous load."""
    feeds = Feeds.in_folder(spark, data_dir)
    return _run_load_and_read_history(
        feeds, build_histories_as_of(feeds, scope, previous_load_date), scope
    )


def daily_run_incremental(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Return the same result as ``daily_run``, reading only the snapshots and readings added since the previous load."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = Warehouse.at_or_scratch(spark)
    _run_load_and_read_history(
        feeds.arrived_by(previous_load_date),
        warehouse,
        scope.until(previous_load_date),
        mode=Mode.FIRST_LOAD,
    )
    return _run_load_and_read_history(
        feeds, warehouse, scope, staging=Staging.INCREMENTAL
    )


def daily_run_repeat(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Return the unified history after submitting the same daily run twice. Only null-key rows are inserted again."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = build_histories_as_of(feeds, scope, previous_load_date)
    _run_load_and_read_history(feeds, warehouse, scope)
    return _run_load_and_read_history(feeds, warehouse, scope)


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Return the unified history after stopping a daily run after the first group's upsert and then resuming it."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = build_histories_as_of(feeds, scope, previous_load_date)
    _run_load_and_read_history(
        feeds,
        warehouse,
        scope,
        stop_after=get_group_table(warehouse, scope.groups[0], "history").name,
    )
    return (
        resume_load(Feeds.in_folder(spark, data_dir), warehouse.path)
        .table(UNIFIED_HISTORY_TABLE)
        .read()
    )


def daily_runs_month_end(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    run_dates: Sequence[date] = MONTH_END_RUNS,
) -> DataFrame:
    """Return the unified history after an initial load and later daily runs, each using the feeds as of its run date."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = Warehouse.at_or_scratch(spark)
    for run_index, run_date in enumerate(sorted(run_dates)):
        mode = Mode.DAILY if run_index else Mode.FIRST_LOAD
        _run_load_and_read_history(
            feeds.arrived_by(run_date),
            warehouse,
            scope.until(run_date),
            mode=mode,
            staging=Staging.INCREMENTAL,
        )
    return warehouse.table(UNIFIED_HISTORY_TABLE).read()


def merge_backfill(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    months: Period | None = None,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Return the unified history after upserting a range of months (all by default) into a previous load."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = build_histories_as_of(feeds, scope, previous_load_date)
    return _run_load_and_read_history(
        feeds, warehouse, scope, mode=Mode.BACKFILL, months=months, staging=Staging.NONE
    )


def replace_period(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    months: Period = MONTHS_TO_REPLACE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Return the unified history after overwriting a range of months of a previous load with recomputed rows."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = build_histories_as_of(feeds, scope, previous_load_date)
    return _run_load_and_read_history(
        feeds, warehouse, scope, mode=Mode.REPLACE, months=months, staging=Staging.NONE
    )


def delete_period(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    months: Period = MONTHS_TO_DELETE,
) -> DataFrame:
    """Return the unified history after deleting a range of months from a full load."""
    warehouse = build_scratch_histories(Feeds.in_folder(spark, data_dir), scope)
    return (
        delete_months(spark, warehouse.path, months, scope.groups)
        .table(UNIFIED_HISTORY_TABLE)
        .read()
    )


def brand_list_reload(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    group_name: str = "gmm",
    corrections: Mapping[str, str] = BRAND_CORRECTIONS,
    months: Period = MONTHS_TO_RELOAD,
) -> DataFrame:
    """Return one group's history after correcting its brand list and overwriting a range of months."""
    feeds = Feeds.in_folder(spark, data_dir)
    group = scope.group(group_name)
    warehouse = build_scratch_histories(feeds, scope.only(group_name))
    corrected_scope = Scope(
        scope.period,
        (group.with_brands(corrections.get(brand, brand) for brand in group.brands),),
    )
    _run_load_and_read_history(
        feeds,
        warehouse,
        corrected_scope,
        mode=Mode.REPLACE,
        months=months,
        staging=Staging.NONE,
    )
    return get_group_table(warehouse, group, "history").read()


def named_tables_run(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
    months: Period = MONTHS_TO_DELETE,
) -> DataFrame:
    """Return each catalog table's monthly row counts after an initial load, a daily run and a deletion."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = Warehouse.at_or_scratch(spark)
    tables = [
        get_group_table(warehouse, group, kind)
        for group in scope.groups
        for kind in (*STAGE_TABLES, "history")
    ]
    table_names = [*(table.name for table in tables), UNIFIED_HISTORY_TABLE]
    counts = {}
    with scratch_database(spark) as database:
        with feeds_by_name(
            feeds.arrived_by(previous_load_date), scope
        ) as catalog_feeds:
            _run_load_and_read_history(
                catalog_feeds,
                warehouse,
                scope.until(previous_load_date),
                mode=Mode.FIRST_LOAD,
                database=database,
            )
        counts["first_load"] = materialize(
            count_catalog_table_rows(spark, database, table_names)
        )
        with feeds_by_name(feeds, scope) as catalog_feeds:
            _run_load_and_read_history(catalog_feeds, warehouse, scope)
        counts["daily"] = materialize(
            count_catalog_table_rows(spark, database, table_names)
        )
        delete_months(spark, warehouse.path, months, scope.groups)
        counts["delete"] = materialize(
            count_catalog_table_rows(spark, database, table_names)
        )
    return union_with_label(counts, "operation")


def unified_history(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Load every group's history and return the published unified table."""
    return (
        build_scratch_histories(Feeds.in_folder(spark, data_dir), scope)
        .table(UNIFIED_HISTORY_TABLE)
        .read()
    )


def merge_current_month(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    previous_load_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Return the scope's histories after upserting the current month into a previous load, without staging tables."""
    feeds = Feeds.in_folder(spark, data_dir)
    months = [scope.period.current_month]
    warehouse, source_df = prepare_upsert_inputs(
        feeds, scope, previous_load_date, scope.period.month_to_date
    )
    upsert_tasks = [
        partial(
            upsert_months,
            get_group_table(warehouse, group, "history"),
            source_df.filter(is_in_brand_groups([group])),
            months,
        )
        for group in scope.groups
    ]
    run_concurrently(spark, upsert_tasks)
    return publish_unified(warehouse).read()


def gmm_history_merge(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the gmm history after upserting the current month into a previous load."""
    return merge_current_month(spark, data_dir, scope.only("gmm"))


def krtv_history_merge(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the krtv history after upserting the current month into a previous load."""
    return merge_current_month(spark, data_dir, scope.only("krtv"))


def history_init(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each history's columns and row counts after creating the tables, loading the first and rerunning creation."""
    feeds = Feeds.in_folder(spark, data_dir)
    warehouse = Warehouse.at_or_scratch(spark)
    snapshots_df = feeds[SNAPSHOTS_FEED]
    initial_counts = {
        group.name: ensure_history_table(warehouse, group, snapshots_df).read().count()
        for group in scope.groups
    }

    first_group_scope = scope.only(scope.groups[0].name)
    portfolio_df = monthly_portfolio(
        snapshots_df, Enrichment.from_feeds(feeds, first_group_scope), first_group_scope
    )
    get_group_table(warehouse, scope.groups[0], "history").append(portfolio_df)

    summaries = {}
    for group in scope.groups:
        history_df = ensure_history_table(warehouse, group, snapshots_df).read()
        summaries[group.name] = history_df.agg(
            F.lit(",".join(history_df.columns).lower()).alias("column_names"),
            F.lit(initial_counts[group.name]).cast("long").alias("rows_at_creation"),
            F.count("*").alias("rows_at_end"),
        )
    return union_with_label(summaries, "brand_group")


def gmm_history_init(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run ``history_init`` for the gmm group only."""
    return history_init(spark, data_dir, scope.only("gmm"))


def krtv_history_init(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run ``history_init`` for the krtv group only."""
    return history_init(spark, data_dir, scope.only("krtv"))


def _run_load_and_read_history(
    feeds: Feeds, warehouse: Warehouse, scope: Scope, **options: Any
) -> DataFrame:
    run_load(
        feeds,
        warehouse.path,
        start=scope.period.start,
        run_date=scope.period.end,
        groups=scope.groups,
        **options,
    )
    return warehouse.table(UNIFIED_HISTORY_TABLE).read()
