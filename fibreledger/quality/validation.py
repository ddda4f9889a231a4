"""Row-level validation of the feeds before a load."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup
from fibreledger.functions.measures import first_matching_label
from fibreledger.functions.text import is_integer_id
from fibreledger.operators.layout import append_columns, union_with_label
from fibreledger.session import run_concurrently
from fibreledger.sources.catalog import refresh_catalog
from fibreledger.sources.erased import filter_erased_from_feeds
from fibreledger.sources.feeds import (
    INDICATORS_FEED,
    SNAPSHOTS_FEED,
    Feeds,
    data_day,
    get_date_column,
    feed_names,
)
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.snapshots import BAD_DATE_COUNT_COLUMN

log = logging.getLogger(__name__)

BLOCKING_VERDICTS = ("bad_date", "bad_service_id", "bad_account_id")
FAULTS_TABLE = "load_faults"
VERDICTS_TABLE = "feed_verdicts"


class BlockingFaultError(ValueError):
    """Raised when a strict run finds an unparseable snapshot date or a non-integer id."""


def verdict(feed_name: str, groups: Sequence[BrandGroup] = ()) -> Column:
    """Return a column with the first validation rule that each row of the feed fails, or ``ok``."""
    rules = {"missing_date": F.isnull(get_date_column(feed_name))}
    if feed_name == SNAPSHOTS_FEED:
        rules["bad_date"] = data_day(feed_name).isNull()
    if feed_name == INDICATORS_FEED:
        rules["bad_service_id"] = ~is_integer_id("service_id")
        rules["bad_account_id"] = ~is_integer_id("account_id")
    for group in groups:
        if feed_name == group.router_feed:
            rules["missing_code"] = F.isnull(group.router_columns["provcode_id"])
        if feed_name == group.tv_feed:
            rules["missing_customer"] = F.isnull("customer_id")
            rules["missing_model"] = F.isnull(group.box_model)
    return first_matching_label(rules, "ok")


def count_verdicts(
    feed_dfs: Mapping[str, DataFrame], groups: Sequence[BrandGroup] = ()
) -> DataFrame:
    """Count rows per feed and verdict, flagging the verdicts that block a strict load."""
    verdict_dfs = {
        feed_name: df.select(verdict(feed_name, groups).alias("verdict"))
        for feed_name, df in feed_dfs.items()
    }
    return (
        union_with_label(verdict_dfs, "source_table")
        .groupBy("source_table", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.col("verdict").isin(*BLOCKING_VERDICTS).alias("blocks_load"),
        )
    )


def blocking_faults(feeds: Feeds) -> DataFrame:
    """Return verdict counts for unparseable snapshot dates and non-integer ids only. Reads four columns in total."""
    return count_verdicts(feeds.open([SNAPSHOTS_FEED, INDICATORS_FEED])).filter(
        "blocks_load"
    )


def add_bad_date_counts(
    fault_counts: DataFrame, preaggregated_df: DataFrame
) -> DataFrame:
    """Add the bad dates that ``preaggregate_snapshots`` counted in other snapshots to the ``blocking_faults`` counts."""
    label_cols = {
        "source_table": F.lit(SNAPSHOTS_FEED),
        "verdict": F.lit("bad_date"),
        "blocks_load": F.lit(True),
    }
    bad_date_counts = (
        preaggregated_df.select(F.col(BAD_DATE_COUNT_COLUMN).alias("row_count"))
        .filter("row_count > 0")
        .withColumns(label_cols)
    )
    totals = (
        fault_counts.unionByName(bad_date_counts)
        .groupBy(*label_cols)
        .agg(F.sum("row_count").alias("row_count"))
    )
    return totals.select(fault_counts.columns)


def report_faults(verdict_counts: DataFrame, strict: bool) -> None:
    """Log a warning for any blocking verdicts, or raise ``BlockingFaultError`` if ``strict`` is set.

    A non-strict load continues: it skips snapshots with unparseable dates and stores non-integer ids as null.
    """
    faults = sorted(verdict_counts.filter("blocks_load").collect())
    message = ", ".join(
        f"{fault.row_count} rows of {fault.source_table} with {fault.verdict}"
        for fault in faults
    )
    if faults and strict:
        raise BlockingFaultError(message)
    if faults:
        log.warning("the feeds hold %s", message)


def validate_feeds(
    feeds: Feeds,
    warehouse: Warehouse,
    groups: Sequence[BrandGroup],
    strict: bool = False,
) -> DataFrame:
    """Validate each feed's schema, copy invalid rows to ``quarantined_<feed>`` and return the verdict counts."""
    feed_dfs = filter_erased_from_feeds(feeds, warehouse).open(feed_names(groups))
    tables = {VERDICTS_TABLE: count_verdicts(feed_dfs, groups)}
    for feed_name, df in feed_dfs.items():
        validated_df = append_columns(df, {"verdict": verdict(feed_name, groups)})
        tables[f"quarantined_{feed_name}"] = validated_df.filter(
            "verdict != 'ok'"
        ).hint("rebalance")
    run_concurrently(
        feeds.spark,
        [partial(warehouse.table(name).replace, df) for name, df in tables.items()],
    )
    refresh_catalog(warehouse)
    verdict_counts = warehouse.table(VERDICTS_TABLE).read()
    report_faults(verdict_counts, strict)
    return verdict_counts
