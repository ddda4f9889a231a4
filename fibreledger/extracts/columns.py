"""Raw columns from the feeds in ``data_dir``, alongside the columns that the load derives from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreledger.config import DEFAULT_SCOPE, GMM, KRTV, Scope
from fibreledger.functions.dates import month_start
from fibreledger.functions.measures import first_matching_label
from fibreledger.functions.text import parse_integer_id, concat_key, label_if_not_null
from fibreledger.operators.layout import add_missing_columns, select_as
from fibreledger.sources.feeds import INDICATORS_FEED, SNAPSHOTS_FEED, Feeds
from fibreledger.stages.devices import router_months
from fibreledger.stages.portfolio import ADDED_COLUMNS
from fibreledger.stages.services import SERVICE_COLUMNS, line_code
from fibreledger.stages.snapshots import (
    CUSTOMER_KEY,
    PK_COLUMNS,
    get_qualifying_snapshots,
    snapshot_day,
)


def renamed_router_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the krtv router readings with columns renamed to match the router staging schema."""
    return select_as(
        Feeds.in_folder(spark, data_dir)[KRTV.router_feed], KRTV.router_columns
    )


def router_stage_in_common_layout(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Align the staged krtv routers to the gmm schema, with krtv-only columns last. No gmm data is scanned."""
    feeds = Feeds.in_folder(spark, data_dir)
    gmm_df, krtv_df = (
        router_months(feeds[group.router_feed], group, scope.period)
        for group in (GMM, KRTV)
    )
    return gmm_df.filter(F.lit(False)).unionByName(krtv_df, allowMissingColumns=True)


def flattened_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the indicators' fibre access struct into columns, which are null if the struct is null."""
    return select_as(Feeds.in_folder(spark, data_dir)[INDICATORS_FEED], SERVICE_COLUMNS)


def snapshots_with_history_key(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return all columns of each qualifying snapshot, followed by the month and key used for deduplication."""
    return get_qualifying_snapshots(
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED], scope
    )


def unenriched_history_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the qualifying snapshots in the history schema, with typed nulls in the enrichment columns."""
    snapshots_df = Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED]
    return add_missing_columns(
        get_qualifying_snapshots(snapshots_df, scope), ADDED_COLUMNS
    ).select(snapshots_df["*"], *ADDED_COLUMNS)


def snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots per raw ``fecha_datos`` value and add the parsed date, which is null if the value is invalid."""
    counts_df = (
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED]
        .groupBy("fecha_datos")
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.withColumn("snapshot_day", snapshot_day())


def snapshot_days_by_window(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Classify each row of ``snapshot_days`` relative to the run's start date, current month and end date."""
    day, period = F.col("snapshot_day"), scope.period
    conditions_by_label = {
        "undated": day.isNull(),
        "before_start": day < period.start,
        "closed_month": day < period.current_month,
        "current_month": day <= period.end,
    }
    return snapshot_days(spark, data_dir).withColumn(
        "place", first_matching_label(conditions_by_label, "after_end")
    )


def router_reading_ages(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each gmm router reading's age in days as of the run date; negative for future-dated readings."""
    readings_df = Feeds.in_folder(spark, data_dir)[GMM.router_feed].select(
        "provcode_id", "data_day_dt"
    )
    run_date = F.lit(scope.period.end)
    return readings_df.withColumns(
        {"run_date": run_date, "age_days": F.datediff(run_date, "data_day_dt")}
    )


def router_reading_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gmm router reading's date and the month it is staged under."""
    readings_df = Feeds.in_folder(spark, data_dir)[GMM.router_feed]
    return readings_df.select(
        "provcode_id", "data_day_dt", month_start("data_day_dt").alias("mes")
    )


def footprint_ranks_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's footprint rank, cast to its type in the history schema."""
    rank = F.col(SERVICE_COLUMNS["footprint_rank"]).cast(
        ADDED_COLUMNS["footprint_rank"]
    )
    return Feeds.in_folder(spark, data_dir)[INDICATORS_FEED].select(
        "service_id", "period", rank.alias("footprint_rank")
    )


def integer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's raw service and account ids with the parsed integers (or nulls) stored in the history."""
    id_columns = ["service_id", "account_id"]
    indicators_df = Feeds.in_folder(spark, data_dir)[INDICATORS_FEED]
    return indicators_df.select(
        *id_columns,
        *(parse_integer_id(name).alias(f"{name}_semantic") for name in id_columns),
    )


def folded_provisioning_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's provisioning code with the upper-cased, untrimmed form used as the router join key."""
    indicators_df = Feeds.in_folder(spark, data_dir)[INDICATORS_FEED]
    return indicators_df.select(
        "service_id", "fix_access.provisioning_code", line_code()
    )


def service_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct services in the snapshots with their history key."""
    services_df = (
        Feeds.in_folder(spark, data_dir)[SNAPSHOTS_FEED].select(PK_COLUMNS).distinct()
    )
    return services_df.withColumn("pk", concat_key(*PK_COLUMNS))


def tagged_router_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gmm router reading with the ``device_type`` that the portfolio would derive from its model."""
    readings_df = Feeds.in_folder(spark, data_dir)[GMM.router_feed]
    return readings_df.select(
        *CUSTOMER_KEY,
        "router_model_id",
        label_if_not_null("router_model_id", "CPE").alias("device_type"),
    )
