"""Maintain each brand group's history table and publish their union as the unified table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup
from fibreledger.operators.upsert import require_unique_keys, upsert
from fibreledger.sources.warehouse import CommitMarker, Table, Warehouse
from fibreledger.stages.portfolio import ENRICHMENT_COLUMNS, build_history_schema
from fibreledger.stages.snapshots import HISTORY_KEY
from fibreledger.stages.tables import get_group_table

UNIFIED_HISTORY_TABLE = "unified_history"


def ensure_history_table(
    warehouse: Warehouse, group: BrandGroup, snapshots_df: DataFrame
) -> Table:
    """Return the group's history table. If missing, create it empty with a schema derived from ``snapshots_df``."""
    return get_group_table(warehouse, group, "history").ensure(
        build_history_schema(snapshots_df)
    )


def upsert_months(
    history: Table,
    portfolio: DataFrame,
    months: Sequence[date],
    mark: CommitMarker | None = None,
) -> Table:
    """Upsert the given months of a staged portfolio into a history table. Other partitions are not read or written.

    Matched rows keep their original snapshot columns and have their enrichment columns overwritten, even with nulls.
    No rows are deleted. Rows with a null key never match, so every upsert inserts them again.
    """
    history.require_layout(portfolio.schema)
    source_df = portfolio.filter(F.col("mes").isin(*months))
    require_unique_keys(source_df, HISTORY_KEY)
    return history.replace_months(
        upsert(history.read(months), source_df, HISTORY_KEY, ENRICHMENT_COLUMNS),
        months,
        mark,
    )


def list_group_history_tables(warehouse: Warehouse) -> list[Table]:
    return [
        table
        for table in warehouse.tables("*_history")
        if table.name != UNIFIED_HISTORY_TABLE
    ]


def publish_unified(warehouse: Warehouse, mark: CommitMarker | None = None) -> Table:
    """Overwrite the unified table with the union of all group history tables, keeping duplicates."""
    return warehouse.table(UNIFIED_HISTORY_TABLE).replace_with_union(
        list_group_history_tables(warehouse), mark
    )
