"""Erase customers from all warehouse tables, including closed months."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.operators.joins import find_missing_rows
from fibreledger.operators.layout import add_missing_columns
from fibreledger.plans.history import (
    UNIFIED_HISTORY_TABLE,
    list_group_history_tables,
    publish_unified,
)
from fibreledger.plans.load import require_no_open_rebuild
from fibreledger.session import materialize, run_concurrently
from fibreledger.sources.catalog import refresh_catalog
from fibreledger.sources.erased import (
    ERASURE_REQUESTS_TABLE,
    ERASURE_KEY_COLUMNS,
    with_erasure_keys,
    select_erased_rows,
    exclude_erased_rows,
)
from fibreledger.sources.warehouse import MONTH_COLUMN, Table, Warehouse

log = logging.getLogger(__name__)

ERASURE_LOG_TABLE = "erasure_log"


def erase_customers(warehouse: Warehouse, customers_df: DataFrame) -> DataFrame:
    """Delete all rows for each ``brand_ds`` and ``customer_id`` in ``customers_df``; return deleted row counts per table.

    Matching ignores case and surrounding spaces, and nulls never match. Requests are persisted first, so later runs
    exclude these customers and a retry completes a failed erasure. Requests are idempotent. Source feeds are not
    modified, and only month partitions with matching rows are rewritten.

    Superseded files written through this ``warehouse`` instance are deleted. Those from earlier runs still contain
    the erased rows: a warning is logged, and ``Warehouse.unused_folders`` lists them for cleanup.
    """
    require_no_open_rebuild(warehouse)
    requests_df = with_erasure_keys(customers_df).select(*ERASURE_KEY_COLUMNS).dropna()
    requests_table = warehouse.table(ERASURE_REQUESTS_TABLE).ensure(requests_df.schema)
    new_requests_df = materialize(find_missing_rows(requests_df, requests_table.read()))
    has_new_requests = not new_requests_df.isEmpty()
    if has_new_requests:
        requests_table.append(new_requests_df)

    tables = [table for table in warehouse.tables() if _has_customer_columns(table)]
    deleted_counts = run_concurrently(
        warehouse.spark,
        [partial(_erase_from_table, table, requests_table.read()) for table in tables],
    )
    erasure_log_df = _build_erasure_log(
        warehouse, {table.name: count for table, count in zip(tables, deleted_counts)}
    )
    if has_new_requests or any(deleted_counts):
        warehouse.table(ERASURE_LOG_TABLE).append(erasure_log_df)
        if list_group_history_tables(warehouse):
            publish_unified(warehouse)
    refresh_catalog(warehouse)
    warehouse.discard_own_unused()
    if unused_folders := warehouse.unused_folders():
        log.warning(
            "%d unused folders of earlier runs may still hold erased rows; remove them to finish",
            len(unused_folders),
        )
    return erasure_log_df


def _has_customer_columns(table: Table) -> bool:
    return set(ERASURE_KEY_COLUMNS.values()) <= {
        name.lower() for name in table.schema().names
    }


def _erase_from_table(table: Table, requests: DataFrame) -> int:
    """Delete the rows that match an erasure request and return their count.

    Rows in the unified table are only counted, because it is republished from the history tables.
    """
    counts_by_month = dict(
        add_missing_columns(
            select_erased_rows(table.read(), requests), {MONTH_COLUMN: "date"}
        )
        .groupBy(MONTH_COLUMN)
        .count()
        .collect()
    )
    if counts_by_month and table.name != UNIFIED_HISTORY_TABLE:
        if table.months():
            table.replace_months(
                exclude_erased_rows(table.read(counts_by_month), requests),
                list(counts_by_month),
            )
        else:
            table.replace(exclude_erased_rows(table.read(), requests))
    return sum(counts_by_month.values())


def _build_erasure_log(
    warehouse: Warehouse, counts_by_table: dict[str, int]
) -> DataFrame:
    counts_map = F.create_map(
        *(F.lit(value) for entry in counts_by_table.items() for value in entry)
    ).cast("map<string, long>")
    erased_at = F.lit(datetime.now(timezone.utc)).alias("erased_at")
    entries = F.explode(counts_map).alias("table_name", "rows_lost")
    return warehouse.spark.range(1, numPartitions=1).select(erased_at, entries)
