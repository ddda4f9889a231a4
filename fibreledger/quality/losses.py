"""Checks for services missing from the history due to filters, key collisions, null keys or late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibreledger.config import Scope
from fibreledger.functions.dates import (
    is_compact_date_in_period,
    is_date_in_period,
    month_start,
    to_utc_date,
)
from fibreledger.functions.measures import is_false_or_null, first_matching_label
from fibreledger.operators.joins import lookup_join, timeline_join
from fibreledger.operators.layout import union_with_label
from fibreledger.operators.ranking import window_by_keys
from fibreledger.stages.brands import is_in_brand_groups
from fibreledger.stages.services import line_code, get_active_services
from fibreledger.stages.snapshots import (
    HISTORY_KEY,
    PK_COLUMNS,
    get_keyed_snapshots,
    build_portfolio_filters,
    get_qualifying_snapshots,
    snapshot_day,
)


def compute_filter_funnel(snapshots_df: DataFrame, scope: Scope) -> DataFrame:
    """Count all snapshot rows by raw brand value and the first portfolio filter they fail, if any."""
    drop_conditions = {
        outcome: is_false_or_null(predicate)
        for outcome, predicate in build_portfolio_filters(scope).items()
    }
    outcome = first_matching_label(
        {"no_date": snapshot_day().isNull(), **drop_conditions}, "qualifies"
    )
    counts_df = snapshots_df.groupBy("brand_ds", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("service_id").alias("services"),
    )
    return counts_df.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("brand_ds")),
    )


def find_key_collisions(snapshots_df: DataFrame, scope: Scope) -> DataFrame:
    """Find distinct services whose key columns concatenate to the same ``pk`` in a month, and flag the one kept."""
    grouped_services = get_keyed_snapshots(snapshots_df, scope).groupBy(
        *HISTORY_KEY, *PK_COLUMNS
    )
    # Window partition size is bounded by the number of ways a key can be split into four parts.
    key_window = window_by_keys(*HISTORY_KEY)
    ranking_window = key_window.orderBy(*map(F.desc, ["last_fecha_datos", *PK_COLUMNS]))
    unbounded_window = ranking_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        grouped_services.agg(F.max("fecha_datos").alias("last_fecha_datos"))
        .withColumns(
            {
                "services_sharing": F.count("*").over(unbounded_window),
                "kept": F.row_number().over(ranking_window) == 1,
            }
        )
        .filter("services_sharing > 1")
    )


def count_null_keys(snapshots_df: DataFrame, scope: Scope) -> DataFrame:
    """Count null-key snapshots, and services that have only null-key snapshots, per brand and month."""
    null_checks = {
        "null_key_rows": "pk",
        "no_customer": "customer_id",
        "no_service": "service_id",
        "no_phone": "phone_nm",
    }
    service_counts_df = (
        get_qualifying_snapshots(snapshots_df, scope)
        .groupBy("brand_ds", "mes", "service_id")
        .agg(
            *(
                F.count_if(F.isnull(column)).alias(name)
                for name, column in null_checks.items()
            ),
            F.count("pk").alias("keyed"),
        )
    )
    has_only_null_keys = F.expr("service_id is not null and keyed = 0")
    return (
        service_counts_df.filter("null_key_rows > 0")
        .groupBy("brand_ds", "mes")
        .agg(
            *(F.sum(name).alias(name) for name in null_checks),
            F.count_if(has_only_null_keys).alias("services_without_key"),
        )
    )


def find_late_only_months(snapshots_df: DataFrame, scope: Scope) -> DataFrame:
    """Find service months that no daily run could load because every snapshot arrived after the month had closed."""
    closed_months_df = get_keyed_snapshots(snapshots_df, scope).filter(
        F.col("mes") < scope.period.current_month
    )
    day_bit = F.expr("shiftleft(1L, cast(fecha_datos % 100 as int))")
    return (
        closed_months_df.groupBy(*HISTORY_KEY)
        .agg(
            F.bit_count(F.bit_or(day_bit)).cast("long").alias("snapshot_days"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .withColumn(
            "days_late", F.datediff(to_utc_date("first_loaded_at"), F.last_day("mes"))
        )
        .filter("days_late > 0")
    )


def reconcile_services(
    snapshots_df: DataFrame, indicators_df: DataFrame, scope: Scope
) -> DataFrame:
    """Count the services found only in the snapshots, only in the indicators or in both, per brand and month."""
    key_columns = ["brand_ds", "mes", "customer_id", "service_id"]
    active_df = get_active_services(indicators_df, scope.period).filter(
        is_date_in_period("period", scope.period)
    )
    sources = {
        "base": get_qualifying_snapshots(snapshots_df, scope).select(key_columns),
        "kpi": active_df.filter(is_in_brand_groups(scope.groups))
        .withColumn("mes", month_start("period"))
        .select(key_columns),
    }
    presence_df = (
        union_with_label(sources, "side")
        .filter("customer_id is not null and service_id is not null")
        .groupBy(key_columns)
        .agg(*(F.bool_or(F.col("side") == source).alias(source) for source in sources))
    )
    in_base, in_kpi = F.col("base"), F.col("kpi")
    return presence_df.groupBy("brand_ds", "mes").agg(
        F.count_if(in_base & in_kpi).alias("in_both"),
        F.count_if(~in_kpi).alias("base_only"),
        F.count_if(~in_base).alias("kpi_only"),
        (F.count_if(in_base & in_kpi) / F.count("*")).alias("agreement"),
    )


def find_unbilled_months(
    snapshots_df: DataFrame,
    indicators_df: DataFrame,
    readings_df: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Find months in which a service was online under any of its line codes but has no snapshot, qualifying or not.

    Service IDs are compared without leading zeros. Each code's online days in a month are aggregated into a bitmask,
    so a code shared by many services and routers does not cause join fan-out.
    """
    period = scope.period
    service_key = F.expr("trim(leading '0' from string(service_id)) as service_key")
    active_df = get_active_services(indicators_df, period).filter(
        is_date_in_period("period", period) & is_in_brand_groups(scope.groups)
    )
    line_codes_df = active_df.select(
        "brand_ds", service_key, month_start("period").alias("mes"), line_code()
    ).dropna()
    day_bitmasks_df = (
        readings_df.filter(is_date_in_period("day", period))
        .groupBy("line_code", month_start("day").alias("mes"))
        .agg(F.expr("bit_or(shiftleft(1L, dayofmonth(day))) as days"))
    )
    online_df = (
        lookup_join(line_codes_df, day_bitmasks_df, ["line_code", "mes"], "inner")
        .groupBy("brand_ds", "service_key", "mes")
        .agg(F.bit_count(F.bit_or("days")).cast("long").alias("days_online"))
    )
    billed_df = snapshots_df.filter(
        is_compact_date_in_period("fecha_datos", period) & F.isnotnull("service_id")
    )
    billed_df = billed_df.select(
        service_key, month_start(snapshot_day()).alias("month")
    )
    last_billed_month = F.array_max(
        F.filter("timeline.month", lambda month: month <= F.col("mes"))
    )
    return (
        timeline_join(online_df, billed_df, ["service_key"])
        .select(*online_df.columns, last_billed_month.alias("last_billed_mes"))
        .filter("last_billed_mes is distinct from mes")
    )
