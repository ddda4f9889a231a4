"""Look up and overwrite the warehouse tables of each brand group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup
from fibreledger.sources.warehouse import CommitMarker, Table, Warehouse
from fibreledger.stages.brands import brand_group

PORTFOLIO_STAGE = "monthly_portfolio"


def get_group_table(warehouse: Warehouse, group: BrandGroup, suffix: str) -> Table:
    """Return a group's ``routers``, ``set_top_boxes``, ``services``, ``monthly_portfolio`` or ``history`` table."""
    return warehouse.table(f"{group.name}_{suffix}")


def replace_group_tables(
    warehouse: Warehouse,
    groups: Sequence[BrandGroup],
    suffix: str,
    df: DataFrame,
    marker: CommitMarker | None = None,
    months: Sequence[date] | None = None,
) -> None:
    """Overwrite one table per group, or only the given months, with the rows of that group's brands in a single pass.

    The existing partitioning is preserved to avoid shuffling enriched rows again after their last join.
    """
    table_names = [get_group_table(warehouse, group, suffix).name for group in groups]
    warehouse.replace_tables(
        df,
        F.concat(brand_group(groups), F.lit(f"_{suffix}")),
        table_names,
        marker,
        months,
        rebalance=False,
    )
