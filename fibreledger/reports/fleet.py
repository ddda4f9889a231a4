"""Time-series reports on readings from deployed routers and set-top boxes.

Readings are reduced to one row per line and day first, so window partitions and arrays are bounded by the number
of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import Period, Scope
from fibreledger.functions.dates import calendar_days, month_start
from fibreledger.functions.measures import all_not_null, total
from fibreledger.operators.joins import as_of_join, timeline_join
from fibreledger.operators.ranking import window_by_keys
from fibreledger.stages.brands import brand_group
from fibreledger.stages.devices import LINE_KEY, get_daily_models
from fibreledger.stages.services import filter_fixed_indicators, line_code
from fibreledger.stages.snapshots import CUSTOMER_KEY, snapshot_day


def find_model_swaps(readings: DataFrame) -> DataFrame:
    """Return each change in a line's router model, with the number of days the previous model was in use."""
    line_window = window_by_keys(*LINE_KEY).orderBy("day")
    lag_cols = {
        "old_model": F.lag("model").over(line_window),
        "previous_day": F.lag("day").over(line_window),
    }
    model_changes = (
        get_daily_models(readings)
        .withColumns(lag_cols)
        .filter("model is distinct from old_model")
    )
    return model_changes.select(
        *LINE_KEY,
        F.col("day").alias("swap_day"),
        "old_model",
        F.col("model").alias("new_model"),
        "previous_day",
        F.datediff("day", F.lag("day").over(line_window)).alias("old_model_days"),
    ).filter("old_model is not null")


def find_silent_services(
    current_portfolio: DataFrame,
    readings: DataFrame,
    scope: Scope,
    min_silent_days: int = 21,
) -> DataFrame:
    """Return current-month services whose last router reading is at least ``min_silent_days`` before the snapshot day.

    Readings before the month are reduced to the latest one per line, since older ones cannot affect the result.
    """
    reading_days = (
        readings.filter(F.col("day") <= scope.period.end)
        .groupBy(*LINE_KEY, F.greatest("day", F.lit(scope.period.current_month)))
        .agg(F.max("day").alias("day"))
    )
    service_cols = ["pk", *CUSTOMER_KEY, "router_model_id"]
    services = current_portfolio.filter("provcode_id_router is not null").select(
        *service_cols,
        brand_group(scope.groups).alias("feed"),
        F.upper("provcode_id_router").alias("line_code"),
        snapshot_day().alias("snapshot_day"),
    )
    return (
        as_of_join(
            services,
            reading_days.select(*LINE_KEY, "day"),
            LINE_KEY,
            "snapshot_day",
            "day",
        )
        .selectExpr(
            *service_cols,
            "day as last_reading_day",
            "datediff(snapshot_day, day) as silent_days",
        )
        .filter(F.col("silent_days") >= min_silent_days)
    )


def find_unreturned_routers(
    readings: DataFrame, indicators: DataFrame, grace_days: int = 14
) -> DataFrame:
    """Return lines that still send readings more than ``grace_days`` after their last service ended."""

    def get_latest_period(*kpis: str) -> Column:
        return F.max(F.when(F.col("kpi").isin(*kpis), F.col("period")))

    churned_lines = (
        filter_fixed_indicators(indicators)
        .groupBy(line_code())
        .agg(
            get_latest_period("churn").alias("ended_on"),
            get_latest_period("churn", "adds", "eop").alias("last_indicator"),
        )
        .filter("ended_on = last_indicator")
    )
    joined_df = timeline_join(
        churned_lines,
        readings.select("line_code", "feed", "day"),
        ["line_code"],
        "inner",
    )
    return (
        joined_df.select("line_code", "ended_on", F.inline("timeline"))
        .filter(F.datediff("day", "ended_on") > grace_days)
        .groupBy(*LINE_KEY, "ended_on")
        .agg(F.count("*").alias("days_seen"), F.max("day").alias("last_day"))
    )


def count_rolling_active_lines(
    readings: DataFrame, period: Period, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling distinct counts of lines with readings, per feed, brand and calendar day.

    ``window_sizes`` are in days. Each reading covers the interval until the line's next reading, so a line is counted
    at most once per day, through its latest reading, and the distinct counts reduce to sums.
    """
    group_keys = ["feed", "brand_ds"]
    line_days = readings.groupBy("line_code", *group_keys).agg(
        F.sort_array(F.collect_set("day")).alias("days")
    )
    days_until_next = F.datediff(F.get("days", F.col("position") + 1), "day")
    interval_counts = (
        line_days.select(
            *group_keys, "days", F.posexplode("days").alias("position", "day")
        )
        .groupBy(
            *group_keys,
            "day",
            F.least(days_until_next, F.lit(max(window_sizes))).alias("length"),
        )
        .count()
    )
    count_exprs = {
        f"lines_{size}d": total("count", F.col("age") < size) for size in window_sizes
    }
    daily_counts = (
        interval_counts.withColumn("age", F.explode(F.expr("sequence(0, length - 1)")))
        .groupBy(*group_keys, F.date_add("day", "age").alias("data_day"))
        .agg(
            F.struct(*(expr.alias(name) for name, expr in count_exprs.items())).alias(
                "counts"
            )
        )
    )
    return (
        daily_counts.groupBy(group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("data_day", "counts"))).alias(
                "by_day"
            )
        )
        .withColumn("data_day", F.explode(calendar_days(period)))
        .selectExpr(
            *group_keys,
            "data_day",
            *(
                f"coalesce(by_day[data_day].{name}, 0) as {name}"
                for name in count_exprs
            ),
        )
    )


def summarize_box_fleet(readings: DataFrame, period: Period) -> DataFrame:
    """Count customers per set-top box model and month: total, gained, dropped and those who also have another model."""
    model_key = ["feed", "brand_ds", "deco_model"]
    customer_key = ["customer_id", "feed", "brand_ds"]
    monthly_readings = readings.select(
        *customer_key, "deco_model", month_start("data_day_dt").alias("mes")
    )
    customer_models = monthly_readings.filter(
        all_not_null(monthly_readings.columns)
    ).distinct()
    is_retained = F.lag("mes").over(
        window_by_keys(*customer_key, "deco_model").orderBy("mes")
    ) == F.add_months("mes", -1)
    customer_counts = (
        customer_models.withColumn("held_before", is_retained)
        .groupBy(*model_key, "mes")
        .agg(F.count("*").alias("holders"), F.count_if("held_before").alias("kept"))
    )
    single_model_counts = (
        customer_models.groupBy(*customer_key, "mes")
        .agg(F.count("*").alias("models"), F.max("deco_model").alias("deco_model"))
        .filter("models = 1")
        .groupBy(*model_key, "mes")
        .agg(F.count("*").alias("sole"))
    )

    is_same_month = F.col("months_later") == 0
    is_previous_month = F.col("months_later") == 1
    return (
        customer_counts.unionByName(single_model_counts, allowMissingColumns=True)
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .withColumn("mes", F.add_months("mes", "months_later"))
        .filter(F.col("mes") <= period.current_month)
        .groupBy(*model_key, "mes")
        .agg(
            total("holders", is_same_month).alias("customers"),
            (total("holders", is_same_month) - total("kept", is_same_month)).alias(
                "gained"
            ),
            (total("holders", is_previous_month) - total("kept", is_same_month)).alias(
                "dropped"
            ),
            (total("holders", is_same_month) - total("sole", is_same_month)).alias(
                "with_other_model"
            ),
        )
    )
