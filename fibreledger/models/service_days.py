"""Point-in-time features and churn labels for each service and snapshot day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import Period, Scope
from fibreledger.functions.dates import is_date_in_period
from fibreledger.models.classifier import bucketise
from fibreledger.operators.joins import as_of_join, lookup_join, timeline_join
from fibreledger.operators.ranking import window_by_keys, max_row_per_key
from fibreledger.sources.feeds import INDICATORS_FEED, SNAPSHOTS_FEED, Feeds
from fibreledger.stages.brands import brand_group
from fibreledger.stages.devices import LINE_KEY, get_line_readings, tv_readings
from fibreledger.stages.services import filter_fixed_indicators, line_code
from fibreledger.stages.snapshots import CUSTOMER_KEY, get_keyed_snapshots, snapshot_day

# A service has churned if it has no snapshot within this range of day offsets (inclusive).
OUTCOME_WINDOW_DAYS = (28, 35)

# Include device readings from before the period, so that inactivity on its first day is comparable with later days.
LOOKBACK_WINDOW = timedelta(days=35)

TENURE_EDGES = [14, 30, 90, 180, 365, 545, 730, 1095, 1460, 1825]
FEE_EDGES = [0, 25, 30, 35, 40, 45, 50, 60, 70, 100]
INACTIVITY_EDGES = [4, 8, 14, 21, 28]


def get_outcome_days(day: date) -> list[date]:
    min_offset, max_offset = OUTCOME_WINDOW_DAYS
    return [
        day + timedelta(days=offset) for offset in range(min_offset, max_offset + 1)
    ]


def tenure_band(as_of_date: Column) -> Column:
    return bucketise(F.datediff(as_of_date, "activation_dt"), TENURE_EDGES).alias(
        "tenure_band"
    )


def fee_band() -> Column:
    return bucketise(F.col("monthly_fee"), FEE_EDGES).alias("fee_band")


def build_service_day_features(
    feeds: Feeds, scope: Scope, days: Sequence[date], with_boxes: bool = True
) -> DataFrame:
    """Build one feature row per ``pk`` and snapshot day in ``days``. TV feeds are opened only if ``with_boxes`` is set.

    Only the ``leaves`` label uses future data; it is valid once the outcome window has ended, provided the window
    contains a snapshot day. All other columns are derived from rows dated on or before the row's ``day``.
    """
    feeds.open(
        [
            SNAPSHOTS_FEED,
            INDICATORS_FEED,
            *(group.router_feed for group in scope.groups),
        ]
    )
    feature_scope = scope.during(
        Period(
            scope.period.start - LOOKBACK_WINDOW, max(days, default=scope.period.start)
        )
    )
    codes_df = filter_fixed_indicators(feeds[INDICATORS_FEED]).filter(
        F.col("period") <= feature_scope.period.end
    )
    codes_df = codes_df.select("service_id", "brand_ds", "period", line_code()).dropna()
    codes_df = max_row_per_key(
        codes_df, ["service_id", "brand_ds", "period"], ["line_code"]
    )
    readings_df = get_line_readings(feeds, feature_scope).filter(
        is_date_in_period("day", feature_scope.period)
    )
    readings_df = max_row_per_key(
        readings_df.selectExpr(*LINE_KEY, "day", "upper(model) as model"),
        [*LINE_KEY, "day"],
        ["model"],
    )

    df = as_of_join(
        _label_churn_outcomes(feeds[SNAPSHOTS_FEED], scope, days),
        codes_df,
        ["service_id", "brand_ds"],
        "day",
        "period",
    )
    box_features = []
    if with_boxes:
        boxes_df = (
            tv_readings(feeds, feature_scope)
            .groupBy("feed", *CUSTOMER_KEY)
            .agg(F.min("data_day_dt").alias("first_box_day"))
        )
        df = lookup_join(df, boxes_df, ["feed", *CUSTOMER_KEY])
        box_features = [F.expr("(first_box_day <= day) is true").alias("has_box")]
    df = timeline_join(df, readings_df, LINE_KEY)

    # Line codes are reused, so readings from before the activation date belong to a previous service.
    valid_readings_sql = "filter(timeline, reading -> reading.day <= day and (reading.day < activation_dt) is not true)"
    df = df.withColumn("seen", F.expr(valid_readings_sql))
    readings_with_model = F.expr("filter(seen, reading -> reading.model is not null)")
    inactivity_band = bucketise(
        F.datediff("day", F.array_max("seen.day")), INACTIVITY_EDGES
    )
    return df.select(
        "pk",
        "day",
        "leaves",
        "feed",
        "plan_id",
        fee_band(),
        tenure_band(F.col("day")),
        F.coalesce(inactivity_band, F.lit(-1)).alias("silence_band"),
        F.array_min(readings_with_model)["model"].alias("first_model"),
        F.array_max(readings_with_model)["model"].alias("model"),
        *box_features,
    )


def _label_churn_outcomes(
    snapshots_df: DataFrame, scope: Scope, days: Sequence[date]
) -> DataFrame:
    """Return one snapshot per service and day, labelled as churned if the service has none in the outcome window."""
    attribute_cols = [
        "brand_ds",
        "customer_id",
        "service_id",
        "plan_id",
        "monthly_fee",
        "activation_dt",
    ]
    required_days = sorted(
        {*days, *(outcome_day for day in days for outcome_day in get_outcome_days(day))}
    )
    df = get_keyed_snapshots(snapshots_df, scope).select(
        "pk", snapshot_day().alias("day"), *attribute_cols
    )
    outcome_window = (
        window_by_keys("pk")
        .orderBy(F.unix_date("day"))
        .rangeBetween(*OUTCOME_WINDOW_DAYS)
    )
    return (
        max_row_per_key(
            df.filter(F.col("day").isin(required_days)), ["pk", "day"], attribute_cols
        )
        .withColumns(
            {
                "leaves": F.count("*").over(outcome_window) == 0,
                "feed": brand_group(scope.groups),
            }
        )
        .filter(F.col("day").isin(list(days)))
    )
