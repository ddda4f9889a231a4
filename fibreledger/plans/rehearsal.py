"""Dry-run helpers that rebuild an earlier state of the history tables in a scratch warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fibreledger.config import Period, Scope
from fibreledger.functions.text import sql_text
from fibreledger.plans.history import ensure_history_table, publish_unified
from fibreledger.session import materialize, run_concurrently, create_scratch_folder
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds, feed_names
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.portfolio import Enrichment, monthly_portfolio
from fibreledger.stages.tables import replace_group_tables

# Default date of the load that a dry run starts from.
PREVIOUS_LOAD_DATE = date(2024, 12, 7)


def build_scratch_histories(feeds: Feeds, scope: Scope) -> Warehouse:
    """Build a scratch warehouse with the published histories of an initial load, without staging tables."""
    warehouse = Warehouse.at_or_scratch(feeds.spark)
    portfolio_df = monthly_portfolio(
        feeds[SNAPSHOTS_FEED], Enrichment.from_feeds(feeds, scope), scope
    )
    for group in scope.groups:
        ensure_history_table(warehouse, group, feeds[SNAPSHOTS_FEED])
    replace_group_tables(warehouse, scope.groups, "history", portfolio_df)
    publish_unified(warehouse)
    return warehouse


def build_histories_as_of(feeds: Feeds, scope: Scope, as_of_date: date) -> Warehouse:
    """Run ``build_scratch_histories`` as of an earlier date, using only the rows that had arrived by then."""
    return build_scratch_histories(
        feeds.arrived_by(as_of_date), scope.until(as_of_date)
    )


def prepare_upsert_inputs(
    feeds: Feeds, scope: Scope, previous_load_date: date, source_period: Period
) -> tuple[Warehouse, DataFrame]:
    """Return an upsert's target (the histories of a previous load) and source (the portfolio for ``source_period``)."""

    def build_source() -> DataFrame:
        enrichment = Enrichment.from_feeds(feeds, scope)
        return materialize(
            monthly_portfolio(
                feeds[SNAPSHOTS_FEED], enrichment, scope.during(source_period)
            )
        )

    warehouse, source_df = run_concurrently(
        feeds.spark,
        [lambda: build_histories_as_of(feeds, scope, previous_load_date), build_source],
    )
    return warehouse, source_df


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty catalog database, yield its name and drop it on exit."""
    database = f"rehearsal_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {sql_text(create_scratch_folder(spark, 'database'))}"
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


@contextmanager
def feeds_by_name(feeds: Feeds, scope: Scope) -> Iterator[Feeds]:
    """Register the feeds as temporary views, yield a catalog-backed ``Feeds`` and drop the views on exit."""
    view_names = {feed: f"{feed}_{uuid4().hex}" for feed in feed_names(scope.groups)}
    for feed, df in feeds.open(list(view_names)).items():
        df.createTempView(view_names[feed])
    try:
        yield Feeds.in_catalog(feeds.spark, view_names)
    finally:
        for view_name in view_names.values():
            feeds.spark.catalog.dropTempView(view_name)
