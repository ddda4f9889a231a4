"""Reports on the devices in the portfolio. All functions expect portfolio rows with a non-null key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibreledger.config import BrandGroup, Period
from fibreledger.functions.dates import is_compact_date_in_period
from fibreledger.functions.measures import first_matching_label, sum_money
from fibreledger.stages.brands import brand_group
from fibreledger.stages.snapshots import CUSTOMER_KEY


def compute_device_coverage(
    portfolio: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Count services with fibre access, a router and a set-top box per month, by brand, by group and in total."""
    count_exprs = {
        "with_access": F.count("provisioning_code"),
        "with_router": F.count("device_type"),
        "with_box": F.count("device_type2"),
        "with_both": F.count_if(
            F.isnotnull("device_type") & F.isnotnull("device_type2")
        ),
    }
    customer_counts = portfolio.groupBy("mes", *CUSTOMER_KEY).agg(
        F.count("*").alias("services"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    rollup_cols = ["mes", "brand_group", "brand_ds"]
    totals = (
        customer_counts.withColumn("brand_group", brand_group(groups))
        .groupingSets([rollup_cols[:1], rollup_cols[:2], rollup_cols], *rollup_cols)
        .agg(
            F.count("*").alias("customers"),
            *(F.sum(name).alias(name) for name in ("services", *count_exprs)),
        )
    )
    return totals.select(
        "mes",
        first_matching_label(
            {"total": F.isnull("brand_group"), "group": F.isnull("brand_ds")}, "brand"
        ).alias("level"),
        "brand_group",
        "brand_ds",
        "services",
        "customers",
        *count_exprs,
        F.expr("with_router / services").alias("router_share"),
    )


def compute_model_share(portfolio: DataFrame, period: Period) -> DataFrame:
    """Rank router models within each brand and month, with their share and month-over-month change in services."""
    grouped = portfolio.filter("router_model_id is not null").groupBy(
        "mes", "brand_ds", "router_model_id"
    )
    service_count = F.col("services")
    month_window = Window.partitionBy("mes", "brand_ds")
    model_window = Window.partitionBy("brand_ds", "router_model_id").orderBy("mes")
    previous_count = F.when(
        F.lag("mes").over(model_window) == F.add_months("mes", -1),
        F.lag(service_count).over(model_window),
    ).otherwise(0)
    return grouped.agg(F.count("*").alias("services")).withColumns(
        {
            "share": service_count / F.sum(service_count).over(month_window),
            "model_rank": F.rank().over(month_window.orderBy(service_count.desc())),
            "services_change": F.when(
                F.col("mes") > period.first_month, service_count - previous_count
            ),
        }
    )


def build_footprint_cube(portfolio: DataFrame) -> DataFrame:
    """Build a monthly cube of services, customers and fees over territory, network owner and Wi-Fi type.

    ``rolled_up`` is the grouping id bitmask, with bits 4, 2 and 1 set when the respective dimension is rolled up.
    It distinguishes subtotals from null dimension values.
    """
    dimensions = ["territoryowner", "footprint_owner", "router_model_wifi_type"]
    grouping_sets = [
        ["mes", *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    cube = portfolio.groupingSets(grouping_sets, "mes", *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("services"),
        F.count_distinct(*CUSTOMER_KEY).alias("customers"),
        sum_money("monthly_fee").alias("fee_total"),
    )
    return cube.select(
        "mes", "rolled_up", *dimensions, "services", "customers", "fee_total"
    )


def compute_device_pair_mix(
    current_portfolio: DataFrame, groups: Sequence[BrandGroup]
) -> DataFrame:
    """Count router and set-top box model pairs in one month's portfolio.

    A ``lift`` above 1 means the two models occur together more often than expected by chance.
    """
    pair_counts = (
        current_portfolio.filter(
            "router_model_id is not null and deco_model is not null"
        )
        .groupBy(
            brand_group(groups).alias("brand_group"), "router_model_id", "deco_model"
        )
        .agg(
            F.count("*").alias("services"),
            F.count_distinct(*CUSTOMER_KEY).alias("customers"),
        )
    )
    router_total, box_total, group_total = (
        F.sum("services").over(Window.partitionBy("brand_group", *model_cols))
        for model_cols in (["router_model_id"], ["deco_model"], [])
    )
    box_share = F.col("services") / router_total
    return pair_counts.withColumns(
        {"box_share": box_share, "lift": box_share / (box_total / group_total)}
    )


def summarize_customers(
    current_portfolio: DataFrame, boxes: DataFrame, snapshots: DataFrame, month: Period
) -> DataFrame:
    """Summarize the router models, set-top box models and mobile lines of each customer in one month's portfolio.

    Each source is aggregated to one row per customer before the joins. The model arrays contain no duplicates.
    """
    broadband_df = current_portfolio.groupBy(CUSTOMER_KEY).agg(
        F.count("*").alias("broadband_services"),
        sum_money("monthly_fee").alias("fee_total"),
        F.sort_array(F.collect_set("router_model_id")).alias("router_models"),
    )
    tv_df = boxes.groupBy(CUSTOMER_KEY).agg(
        F.sort_array(F.collect_set("deco_model")).alias("box_models")
    )
    mobile_df = (
        snapshots.filter(is_compact_date_in_period("fecha_datos", month))
        .filter("daily and service_type = 'MOBILE'")
        .groupBy(CUSTOMER_KEY)
        .agg(F.count_distinct("service_id").alias("mobile_services"))
    )
    summary_df = broadband_df.join(tv_df, CUSTOMER_KEY, "left").join(
        mobile_df, CUSTOMER_KEY, "left"
    )
    return summary_df.withColumn(
        "box_models", F.coalesce("box_models", F.array())
    ).fillna(0, ["mobile_services"])
