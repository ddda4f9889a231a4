"""Service acquisition, retention, churn and brand migration reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibreledger.config import Period
from fibreledger.functions.dates import month_start
from fibreledger.functions.measures import sum_money
from fibreledger.functions.text import non_empty
from fibreledger.operators.joins import timeline_join
from fibreledger.operators.ranking import window_by_keys, top_n_per_key
from fibreledger.stages.services import filter_fixed_indicators


def compute_monthly_bridge(service_months_df: DataFrame, period: Period) -> DataFrame:
    """Reconcile each brand's opening and closing services and fees for every month after the first.

    Each input row is exploded into two: one for its own month's closing balance and one for the next month's opening.
    """
    service_window = window_by_keys("brand_ds", "pk").orderBy("mes")
    fee = F.coalesce("monthly_fee", F.lit(0))
    flagged_df = service_months_df.select(
        "brand_ds",
        "mes",
        fee.alias("fee"),
        (fee - F.lag(fee).over(service_window)).alias("fee_change"),
        F.lag("mes").over(service_window).isNull().alias("is_first"),
        F.lag("mes")
        .over(service_window)
        .eqNullSafe(F.add_months("mes", -1))
        .alias("was_there"),
        F.lead("mes")
        .over(service_window)
        .eqNullSafe(F.add_months("mes", 1))
        .alias("stays"),
    )
    is_closing = F.col("months_later") == 0
    is_opening = F.col("months_later") == 1
    is_gained = is_closing & ~F.col("was_there")
    is_lost = is_opening & ~F.col("stays")

    def sum_fees_if(condition: Column, amount_column: str = "fee") -> Column:
        return sum_money(F.when(condition, F.col(amount_column)))

    return (
        flagged_df.withColumn("months_later", F.explode(F.lit([0, 1])))
        .withColumn("mes", F.add_months("mes", "months_later"))
        .filter(
            (F.col("mes") > period.first_month) & (F.col("mes") <= period.current_month)
        )
        .groupBy("brand_ds", "mes")
        .agg(
            F.count_if(is_opening).alias("opening"),
            F.count_if(is_gained & F.col("is_first")).alias("added"),
            F.count_if(is_gained & ~F.col("is_first")).alias("returned"),
            F.count_if(is_lost).alias("lost"),
            F.count_if(is_closing).alias("closing"),
            sum_fees_if(is_opening).alias("opening_fee"),
            sum_fees_if(is_gained).alias("gained_fee"),
            sum_fees_if(is_lost).alias("lost_fee"),
            sum_fees_if(is_closing & F.col("was_there"), "fee_change").alias(
                "repriced_fee"
            ),
            sum_fees_if(is_closing).alias("closing_fee"),
        )
    )


def compute_cohort_retention(service_months_df: DataFrame, period: Period) -> DataFrame:
    """Count the active and continuously active services in each month, by brand and first-month cohort."""
    active_months_df = service_months_df.groupBy("pk", "brand_ds").agg(
        F.sort_array(F.collect_set("mes")).alias("months")
    )
    pattern_counts_df = (
        active_months_df.groupBy("brand_ds", "months")
        .count()
        .withColumn("cohort_month", F.array_min("months"))
    )
    month_sequence = F.sequence(
        "cohort_month", F.lit(period.current_month), F.expr("interval 1 month")
    )
    agg_exprs = {
        "cohort_size": "sum(count)",
        "present": "sum(if(array_contains(months, mes), count, 0))",
        "unbroken": "sum(if(get(months, age) = mes, count, 0))",
    }
    return (
        pattern_counts_df.select("*", F.posexplode(month_sequence).alias("age", "mes"))
        .groupBy("brand_ds", "cohort_month", "mes")
        .agg(*(F.expr(sql).alias(name) for name, sql in agg_exprs.items()))
        .withColumn("retention", F.expr("present / cohort_size"))
    )


def compute_churn_by_device(portfolio_df: DataFrame, period: Period) -> DataFrame:
    """Compute next-month churn by router model and set-top-box presence, with lift over the month's overall rate."""
    is_retained = (
        F.lead("mes")
        .over(window_by_keys("pk").orderBy("mes"))
        .eqNullSafe(F.add_months("mes", 1))
    )
    churn_df = (
        portfolio_df.withColumn("is_lost", ~is_retained)
        .filter(F.col("mes") < period.current_month)
        .groupBy("mes", "router_model_id", F.isnotnull("device_type2").alias("has_box"))
        .agg(F.count("*").alias("services"), F.count_if("is_lost").alias("lost"))
        .withColumn("loss_rate", F.expr("lost / services"))
    )
    month_window = Window.partitionBy("mes")
    overall_rate = F.sum("lost").over(month_window) / F.sum("services").over(
        month_window
    )
    return churn_df.withColumn("lift", F.try_divide("loss_rate", overall_rate))


def count_brand_migrations(
    indicators_df: DataFrame, within_days: int = 30
) -> DataFrame:
    """Count monthly churn events by source brand and the brand of the next activation at the same dwelling, if any."""

    def select_events(kpi: str) -> DataFrame:
        events_df = filter_fixed_indicators(indicators_df).filter(F.col("kpi") == kpi)
        dwelling = non_empty("fix_access.gescal37").alias("dwelling")
        return events_df.select(dwelling, "period", "brand_ds", "service_id").dropna()

    # A churn event excludes only its own service, so the top two per dwelling and day always include the successor.
    activations_df = (
        select_events("adds")
        .groupBy("dwelling", "period", "service_id")
        .agg(F.min("brand_ds").alias("brand_ds"))
    )
    candidates_df = top_n_per_key(
        activations_df, ["dwelling", "period"], ["brand_ds", "service_id"], 2, "place"
    )
    churn_df = timeline_join(
        select_events("churn").distinct(),
        candidates_df.select("dwelling", "period", "brand_ds", "service_id"),
        ["dwelling"],
    )

    def is_successor(activation: Column) -> Column:
        is_within_window = F.datediff(activation["period"], "period").between(
            0, within_days
        )
        return is_within_window & (activation["service_id"] != F.col("service_id"))

    return (
        churn_df.withColumn(
            "successor", F.array_min(F.filter("timeline", is_successor))
        )
        .groupBy(
            month_start("period").alias("mes"),
            F.col("brand_ds").alias("from_brand"),
            F.col("successor.brand_ds").alias("to_brand"),
        )
        .agg(
            F.count("*").alias("endings"),
            F.avg(F.datediff("successor.period", "period")).alias("mean_gap_days"),
        )
    )
