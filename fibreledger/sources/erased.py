"""Filter customers with an erasure request out of all feed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fibreledger.functions.text import normalise_text, quoted
from fibreledger.operators.joins import lookup_join
from fibreledger.sources.feeds import Feeds
from fibreledger.sources.warehouse import Warehouse

ERASURE_REQUESTS_TABLE = "erasure_requests"

# Maps each join key in the erasure requests table to its source column in the data.
ERASURE_KEY_COLUMNS = {"erased_brand": "brand_ds", "erased_customer": "customer_id"}


def with_erasure_keys(df: DataFrame) -> DataFrame:
    """Add the erasure request join keys: each row's brand and customer ID, trimmed and case-normalized."""
    return df.withColumns(
        {
            key_column: normalise_text(source_column)
            for key_column, source_column in ERASURE_KEY_COLUMNS.items()
        }
    )


def select_erased_rows(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    return _join_erasure_requests(df, requests_df, "left_semi")


def exclude_erased_rows(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    return _join_erasure_requests(df, requests_df, "left_anti")


def filter_erased_from_feeds(feeds: Feeds, warehouse: Warehouse) -> Feeds:
    """Return the feeds without the rows that match an erasure request in the warehouse."""
    requests_table = warehouse.table(ERASURE_REQUESTS_TABLE)
    if not requests_table.exists():
        return feeds
    return Feeds(
        feeds.spark,
        lambda name: exclude_erased_rows(feeds[name], requests_table.read()),
    )


def _join_erasure_requests(
    df: DataFrame, requests_df: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        with_erasure_keys(df), requests_df, list(ERASURE_KEY_COLUMNS), how
    ).select(*map(quoted, df.columns))
