"""CSV export and import of the unified history. A history built by daily upserts cannot be reproduced from the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fibreledger.config import BRAND_GROUPS, BrandGroup
from fibreledger.functions.dates import month_start
from fibreledger.functions.measures import is_false_or_null
from fibreledger.operators.upsert import require_unique_keys
from fibreledger.plans.history import publish_unified
from fibreledger.session import materialize
from fibreledger.sources.catalog import refresh_catalog
from fibreledger.sources.erased import ERASURE_REQUESTS_TABLE, exclude_erased_rows
from fibreledger.sources.feeds import SNAPSHOTS_FEED
from fibreledger.sources.schemas import FEED_SCHEMAS
from fibreledger.sources.text_files import CORRUPT_FLAG_COLUMN, read_csv, write_csv
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.brands import brand_group
from fibreledger.stages.portfolio import build_history_schema
from fibreledger.stages.snapshots import HISTORY_KEY
from fibreledger.stages.tables import get_group_table

IMPORT_QUARANTINE_TABLE = "quarantined_history_rows"


def export_history(history_df: DataFrame, folder: str) -> None:
    """Write history rows to a new folder as CSV files, in the format described in ``sources.text_files``."""
    write_csv(history_df, folder)


def import_history(
    folder: str,
    warehouse: Warehouse,
    groups: Sequence[BrandGroup] = BRAND_GROUPS,
    snapshot_schema: StructType = FEED_SCHEMAS[SNAPSHOTS_FEED],
) -> None:
    """Load an export into the per-group history tables and publish them, so that daily runs can continue from it.

    Rows are not re-enriched or deduplicated. Rows of unlisted brands go to ``IMPORT_QUARANTINE_TABLE``, and rows of
    erased customers are dropped. Nothing is written if a history table already exists, or if the export has mismatched
    columns, an unparseable value, a ``mes`` that is not the first day of a month or a duplicate key within a month.
    """
    history_tables = [get_group_table(warehouse, group, "history") for group in groups]
    for table in history_tables:
        if table.exists():
            raise ValueError(
                f"{table.name} already exists; import into an empty warehouse"
            )
    schema = build_history_schema(warehouse.spark.createDataFrame([], snapshot_schema))
    parsed_df = materialize(read_csv(warehouse.spark, folder, schema))
    if invalid_count := parsed_df.filter(
        F.col(CORRUPT_FLAG_COLUMN)
        | is_false_or_null(month_start("mes") == F.col("mes"))
    ).count():
        raise ValueError(f"{invalid_count} rows of {folder} are unreadable")
    history_df = parsed_df.drop(CORRUPT_FLAG_COLUMN)
    require_unique_keys(history_df, HISTORY_KEY)

    erasure_requests = warehouse.table(ERASURE_REQUESTS_TABLE)
    if erasure_requests.exists():
        history_df = exclude_erased_rows(history_df, erasure_requests.read())
    destination = F.coalesce(
        F.concat(brand_group(groups), F.lit("_history")), F.lit(IMPORT_QUARANTINE_TABLE)
    )
    warehouse.replace_tables(
        history_df,
        destination,
        [IMPORT_QUARANTINE_TABLE, *(table.name for table in history_tables)],
    )
    publish_unified(warehouse)
    refresh_catalog(warehouse)
