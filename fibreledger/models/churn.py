"""Score churn risk per service and estimate the effect of router upgrades on churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.config import Scope
from fibreledger.functions.measures import total
from fibreledger.models.classifier import fit_classifier
from fibreledger.models.service_days import (
    OUTCOME_WINDOW_DAYS,
    get_outcome_days,
    build_service_day_features,
)
from fibreledger.operators.joins import lookup_join
from fibreledger.reports.upgrades import OUTDATED_WIFI
from fibreledger.session import materialize
from fibreledger.sources.feeds import SNAPSHOTS_FEED, Feeds
from fibreledger.stages.snapshots import get_keyed_snapshots, snapshot_day

RISK_FEATURES = [
    "plan_id",
    "fee_band",
    "tenure_band",
    "silence_band",
    "model",
    "has_box",
]
Z_95 = 1.96


def score_churn_risk(
    feeds: Feeds, scope: Scope, scoring_day: date, model_path: str
) -> DataFrame:
    """Train a churn model, save it to ``model_path``, then reload it and score the services on ``scoring_day``.

    ``model_path`` must not exist yet. Training uses only days whose outcome window had closed by the scoring day.
    ``did_leave`` is the actual outcome, as far as it is observable within the scope, and is for evaluation only.
    """
    training_days = _get_labelled_days(feeds[SNAPSHOTS_FEED], scope.until(scoring_day))
    features_df = materialize(
        build_service_day_features(feeds, scope, [*training_days, scoring_day])
    )
    train_df = features_df.filter(F.col("day") < scoring_day).withColumn(
        "label", F.col("leaves").cast("int")
    )
    fit_classifier(train_df, RISK_FEATURES, classes=2).save(model_path)

    scored = PipelineModel.load(model_path).transform(
        features_df.filter(F.col("day") == scoring_day)
    )
    # Round to hide coefficient noise caused by non-deterministic floating-point summation order.
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select("pk", score.alias("score"), F.col("leaves").alias("did_leave"))


def build_upgrade_cohort(
    feeds: Feeds,
    scope: Scope,
    wifi_types: DataFrame,
    outdated_type: str = OUTDATED_WIFI,
) -> DataFrame:
    """Return services that started with an outdated router, on each landmark day, with ``upgraded`` and ``leaves``.

    Upgrade status is fixed on the landmark day and the outcome is measured afterwards, which avoids immortal time
    bias. Landmarks are spaced far enough apart that no churn event is counted twice.
    """
    landmarks: list[date] = []
    for day in reversed(_get_labelled_days(feeds[SNAPSHOTS_FEED], scope)):
        if not landmarks or (landmarks[-1] - day).days >= OUTCOME_WINDOW_DAYS[1]:
            landmarks.append(day)
    features_df = build_service_day_features(feeds, scope, landmarks, with_boxes=False)
    outdated_models = wifi_types.filter(F.col("wifi_type") == outdated_type).select(
        F.col("model").alias("first_model")
    )
    eligible_df = lookup_join(
        features_df, outdated_models, ["first_model"], "left_semi"
    )
    cohort = lookup_join(eligible_df, wifi_types.dropna(), ["model"], "inner")
    return cohort.withColumn("upgraded", F.col("wifi_type") != outdated_type)


def estimate_upgrade_effect(cohort: DataFrame) -> DataFrame:
    """Estimate the change in churn probability among upgraded services, per feed and for ``all`` feeds.

    Each upgraded service is compared with non-upgraded controls in the same stratum (landmark day, feed, tenure band
    and silence band). ``effect`` is the observed minus the expected churn rate, so a negative value means that upgrades
    reduce churn. ``naive_effect`` is the unadjusted difference. Confounders missing from the feeds are not adjusted for.
    """
    upgraded = F.col("upgraded")
    churned = F.col("leaves")
    strata = cohort.groupBy("feed", "day", "tenure_band", "silence_band").agg(
        F.count_if(upgraded).alias("upgraded"),
        F.count_if(upgraded & churned).alias("upgraded_lost"),
        F.count_if(~upgraded).alias("kept"),
        F.count_if(~upgraded & churned).alias("kept_lost"),
    )
    arms = ("upgraded", "kept")
    has_both_arms = F.expr("upgraded > 0 and kept > 0")

    def mean_per_treated(sql_expr: str) -> Column:
        return F.try_divide(
            total(F.expr(sql_expr), has_both_arms), total("upgraded", has_both_arms)
        )

    def churn_rate(arm: str) -> Column:
        return F.try_divide(F.sum(f"{arm}_lost"), F.sum(arm))

    # Strata are too small to estimate their own variances, so the within-stratum variance is pooled and smoothed.
    sum_of_squares = sum(
        total(F.expr(f"{arm}_lost * (1 - try_divide({arm}_lost, {arm}))"))
        for arm in arms
    )
    degrees_of_freedom = sum(
        total(F.greatest(F.col(arm) - 1, F.lit(0))) for arm in arms
    )
    variance = (sum_of_squares + 0.25) / (degrees_of_freedom + 1)
    variance_factor = F.try_divide(
        mean_per_treated("upgraded * (1 + try_divide(upgraded, kept))"),
        total("upgraded", has_both_arms),
    )
    summary = (
        strata.withColumn("feed", F.explode(F.array("feed", F.lit("all"))))
        .groupBy("feed")
        .agg(
            total("upgraded").alias("upgraded"),
            total("upgraded", has_both_arms).alias("compared"),
            total("kept", has_both_arms).alias("controls"),
            mean_per_treated("upgraded_lost").alias("loss_rate"),
            mean_per_treated("upgraded * try_divide(kept_lost, kept)").alias(
                "expected_loss_rate"
            ),
            (churn_rate("upgraded") - churn_rate("kept")).alias("naive_effect"),
            F.sqrt(variance * variance_factor).alias("standard_error"),
        )
    )
    effect = F.expr("loss_rate - expected_loss_rate")
    margin = Z_95 * F.col("standard_error")
    return summary.withColumns(
        {
            "effect": effect,
            "effect_low": effect - margin,
            "effect_high": effect + margin,
        }
    )


def get_last_labelled_day(scope: Scope) -> date:
    """Return the last day whose outcome window closes within the scope."""
    return scope.period.end - timedelta(days=OUTCOME_WINDOW_DAYS[1])


def _get_labelled_days(snapshots: DataFrame, scope: Scope) -> list[date]:
    """Return the snapshot days whose outcome window closes within the scope and contains at least one snapshot."""
    dates_df = get_keyed_snapshots(snapshots, scope).select("fecha_datos").distinct()
    days = {row[0] for row in dates_df.select(snapshot_day()).collect()}
    return sorted(
        day
        for day in days
        if day <= get_last_labelled_day(scope)
        and days.intersection(get_outcome_days(day))
    )
