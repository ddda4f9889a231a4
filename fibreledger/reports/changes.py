"""Derive validity ranges (SCD Type 2) and a change data feed from full snapshots.

Both deduplicate to one row per service and day first, so each window partition is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import Scope
from fibreledger.functions.measures import first_matching_label
from fibreledger.operators.calendars import with_day_sequence
from fibreledger.operators.ranking import window_by_keys, max_row_per_key
from fibreledger.stages.snapshots import get_keyed_snapshots, snapshot_day


def build_validity_ranges(snapshots: DataFrame, scope: Scope) -> DataFrame:
    """Collapse each service's consecutive snapshot days with the same plan and fee into validity ranges.

    A range ends when the service is missing from a snapshot. Calendar days with no snapshot do not end a range.
    """
    tracked_cols = ["plan_id", "monthly_fee"]
    df = get_keyed_snapshots(snapshots, scope).select(
        "pk", snapshot_day().alias("day"), "loaded_at", *tracked_cols
    )
    daily_df = with_day_sequence(
        max_row_per_key(df, ["pk", "day"], ["loaded_at", *tracked_cols]), df, "day"
    )
    run_id = F.col("day_number") - F.row_number().over(
        window_by_keys("pk", *tracked_cols).orderBy("day_number")
    )
    return (
        daily_df.withColumn("run", run_id)
        .groupBy("pk", *tracked_cols, "run")
        .agg(
            F.min("day").alias("valid_from"),
            F.max("day").alias("valid_to"),
            F.count("*").alias("snapshot_days"),
            F.bool_or(F.isnull("next_day")).alias("is_current"),
        )
        .select(
            "pk", "valid_from", "valid_to", *tracked_cols, "snapshot_days", "is_current"
        )
    )


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive daily snapshots, for all brands and service types."""
    service_key = ["brand_ds", "customer_id", "service_id"]
    tracked_cols = ["phone_nm", "billing_type", "plan_id"]
    df = snapshots.filter("daily").select(
        *service_key, snapshot_day().alias("day"), "loaded_at", *tracked_cols
    )
    df = df.dropna(subset=[*service_key, "day"])
    daily_df = with_day_sequence(
        max_row_per_key(df, [*service_key, "day"], ["loaded_at", *tracked_cols]),
        df,
        "day",
    )

    window = window_by_keys(*service_key).orderBy("day_number")
    day_number = F.col("day_number")
    compared_df = daily_df.withColumn("state", F.struct(*tracked_cols)).withColumns(
        {
            "before": F.when(
                F.lag(day_number).over(window) == day_number - 1,
                F.lag("state").over(window),
            ),
            "stays": F.lead(day_number).over(window).eqNullSafe(day_number + 1),
        }
    )
    upsert_type = first_matching_label(
        {
            "insert": F.isnull("before") & (day_number > 0),
            "update": F.col("before") != F.col("state"),
        }
    )
    delete_type = F.when(F.isnotnull("next_day") & ~F.col("stays"), "delete")

    def build_change(day_col: str, change_type: Column, new_state: Column) -> Column:
        return F.struct(
            F.col(day_col).alias("snapshot_day"),
            change_type.alias("change_type"),
            new_state.alias("new_state"),
        )

    changes = F.array(
        build_change("day", upsert_type, F.col("state")),
        build_change("next_day", delete_type, F.lit(None)),
    )
    return (
        compared_df.select(*service_key, F.inline(changes))
        .filter("change_type is not null")
        .select(*service_key, "snapshot_day", "change_type", "new_state.*")
    )
