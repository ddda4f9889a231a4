"""Reports for planning the replacement of outdated routers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.functions.measures import all_not_null, sum_money
from fibreledger.operators.joins import lookup_join
from fibreledger.operators.ranking import top_n_per_key
from fibreledger.session import materialize

OUTDATED_WIFI = "WIFI4"
WIFI_GENERATIONS = {"WIFI4": 4, "WIFI5": 5, "WIFI6": 6, "WIFI7": 7}
BUILDING_CODE_LENGTH = 17


def build_model_catalog(router_feed_df: DataFrame) -> DataFrame:
    """Return one row per upper-cased router model, with its most frequent trade name and Wi-Fi type.

    ``router_feed_df`` must be a raw router feed that has both attributes. Ties resolve to the smallest value.
    """
    attribute_columns = ["model_alias", "wifi_type", "line_code"]
    value_counts_df = (
        _select_model_attributes(router_feed_df)
        .groupingSets(
            [["model", column] for column in attribute_columns],
            "model",
            *attribute_columns,
        )
        .agg(
            F.count("*").alias("count"),
            (F.grouping("wifi_type") == 0).alias("by_wifi_type"),
            F.min("data_day_dt").alias("first_day"),
            F.max("data_day_dt").alias("last_day"),
        )
    )
    return value_counts_df.groupBy("model").agg(
        _most_frequent_value("model_alias"),
        _most_frequent_value("wifi_type"),
        F.sum(F.when(F.col("by_wifi_type"), F.col("count"))).alias("readings"),
        F.count("line_code").alias("line_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def get_model_wifi_types(router_feed_df: DataFrame) -> DataFrame:
    """Return just the catalog's ``model`` and ``wifi_type``, which requires scanning only two feed columns."""
    return (
        _select_model_attributes(router_feed_df)
        .groupBy("model", "wifi_type")
        .count()
        .groupBy("model")
        .agg(_most_frequent_value("wifi_type"))
    )


def with_wifi_type(portfolio_df: DataFrame, wifi_types_df: DataFrame) -> DataFrame:
    """Add ``wifi_type`` and ``wifi_source``, using the row's own reading and falling back to the catalog."""
    joined_df = lookup_join(
        portfolio_df.withColumn("model", F.upper("router_model_id")),
        wifi_types_df,
        ["model"],
    )
    return joined_df.withColumns(
        {
            "wifi_type": F.coalesce(F.upper("router_model_wifi_type"), "wifi_type"),
            "wifi_source": F.when(
                F.isnotnull("router_model_wifi_type"), "reading"
            ).otherwise("catalog"),
        }
    ).drop("model")


def find_outdated_services(
    portfolio_df: DataFrame,
    wifi_types_df: DataFrame,
    outdated_wifi_type: str = OUTDATED_WIFI,
) -> DataFrame:
    """Return the services in a single month's portfolio whose router has the outdated Wi-Fi type."""
    outdated_df = with_wifi_type(portfolio_df, wifi_types_df).filter(
        _is_outdated(outdated_wifi_type)
    )
    return outdated_df.select(
        "pk",
        "brand_ds",
        "customer_id",
        "service_id",
        "territoryowner",
        "gescal37",
        "router_model_id",
        "wifi_source",
        "monthly_fee",
    )


def rank_priority_buildings(
    portfolio_df: DataFrame,
    wifi_types_df: DataFrame,
    top_n: int = 20,
    outdated_wifi_type: str = OUTDATED_WIFI,
) -> DataFrame:
    """Return each territory's top buildings by outdated router count, breaking ties by those services' total fees."""
    with_address_df = portfolio_df.filter(
        F.isnotnull("territoryowner") & (F.length("gescal37") >= BUILDING_CODE_LENGTH)
    )
    buildings_df = (
        with_wifi_type(with_address_df, wifi_types_df)
        .groupBy(
            "territoryowner",
            F.substring("gescal37", 1, BUILDING_CODE_LENGTH).alias("building"),
        )
        .agg(
            F.count("*").alias("services"),
            F.count_if(_is_outdated(outdated_wifi_type)).alias("outdated"),
            sum_money(
                F.when(_is_outdated(outdated_wifi_type), F.col("monthly_fee"))
            ).alias("outdated_fee"),
        )
        .filter("outdated > 0")
    )
    order_by = [F.desc("outdated"), F.desc("outdated_fee"), "building"]
    ranked_df = top_n_per_key(
        buildings_df, ["territoryowner"], order_by, top_n, "priority"
    )
    return ranked_df.select(
        "territoryowner", "priority", "building", "services", "outdated", "outdated_fee"
    )


def find_new_customer_gaps(
    portfolio_df: DataFrame, wifi_types_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Find services activated before ``cutoff_date`` with a higher fee or older router than those activated since.

    The baseline is the lower median of the positive fees and of the Wi-Fi generations among new services on the same
    brand and plan. The median buffers only a count per distinct value, regardless of how many services share a plan.
    """
    plan_keys = ["brand_ds", "plan_id"]
    is_new = F.col("activation_dt") >= cutoff_date
    generation = F.coalesce(
        *(
            F.when(F.col("wifi_type") == name, number)
            for name, number in WIFI_GENERATIONS.items()
        )
    )
    eligible_df = portfolio_df.filter(
        all_not_null(["plan_id", "activation_dt"])
    ).withColumn("model", F.upper("router_model_id"))
    service_columns = [
        "pk",
        "brand_ds",
        "customer_id",
        "plan_id",
        "activation_dt",
        "monthly_fee",
    ]
    enriched_df = lookup_join(eligible_df, wifi_types_df, ["model"])
    services_df = materialize(
        enriched_df.select(
            *service_columns, "router_model_id", generation.alias("generation")
        )
    )

    def lower_median(value_expr: str, source_column: str) -> Column:
        return F.expr(
            f"percentile_disc(0.5) within group (order by {value_expr})"
        ).cast(services_df.schema[source_column].dataType)

    new_services_by_plan = services_df.filter(is_new).groupBy(plan_keys)
    baselines_df = new_services_by_plan.agg(
        lower_median("if(monthly_fee > 0, monthly_fee, null)", "monthly_fee").alias(
            "newcomer_fee"
        ),
        lower_median("generation", "generation").alias("newcomer_generation"),
    )
    comparison_df = lookup_join(
        services_df.filter(~is_new), baselines_df, plan_keys, "inner"
    ).selectExpr(
        *service_columns,
        *("newcomer_fee", "router_model_id", "generation", "newcomer_generation"),
        "(monthly_fee > newcomer_fee) is true as pays_more",
        "(generation < newcomer_generation) is true as older_router",
    )
    return comparison_df.filter("pays_more or older_router")


def _select_model_attributes(router_feed_df: DataFrame) -> DataFrame:
    return router_feed_df.filter("router_model_id is not null").selectExpr(
        "upper(router_model_id) as model",
        "router_model_alias as model_alias",
        "upper(router_model_wifi_type) as wifi_type",
        "upper(provcode_id) as line_code",
        "data_day_dt",
    )


def _most_frequent_value(column: str) -> Column:
    """Return the most frequent non-null value. Expects pre-aggregated rows with their frequency in ``count``."""
    return F.min(F.when(F.isnotnull(column), F.struct(-F.col("count"), column)))[
        column
    ].alias(column)


def _is_outdated(outdated_wifi_type: str) -> Column:
    return F.isnotnull("router_model_id") & (F.col("wifi_type") == outdated_wifi_type)
