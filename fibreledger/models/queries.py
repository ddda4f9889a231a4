"""Entry points that fit the models to the feeds in ``data_dir``.

Model artifacts are written to the warehouse at ``output``, or to scratch space if none is given.
"""

from __future__ import annotations

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fibreledger.config import DEFAULT_SCOPE, GMM, Scope
from fibreledger.models import churn, lifetimes, wifi
from fibreledger.models.segments import SegmentationModel, build_customer_features
from fibreledger.reports.upgrades import get_model_wifi_types
from fibreledger.session import materialize
from fibreledger.sources.feeds import Feeds
from fibreledger.sources.files import Journal
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.devices import get_line_readings
from fibreledger.stages.portfolio import build_current_portfolio

log = logging.getLogger(__name__)


def router_survival(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate how long lines keep each router model before a swap, treating lines that never swap as censored."""
    return lifetimes.estimate_survival_curves(
        get_line_readings(Feeds.in_folder(spark, data_dir), scope)
    )


def router_fleet_projection(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Project each feed's router fleet twelve months ahead."""
    return lifetimes.project_fleet(
        get_line_readings(Feeds.in_folder(spark, data_dir), scope), scope.period
    )


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
    scoring_day: date | None = None,
) -> DataFrame:
    """Score each service's five-week churn probability. ``scoring_day`` defaults to the last labelled day."""
    day = scoring_day or churn.get_last_labelled_day(scope)
    model_path = f"{Warehouse.at_or_scratch(spark, output).path}/models/churn_risk/{day}-{uuid4().hex}"
    log.info("storing the churn model at %s", model_path)
    return churn.score_churn_risk(
        Feeds.in_folder(spark, data_dir), scope, day, model_path
    )


def router_upgrade_effect(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate the effect of replacing an outdated router on churn probability, with a 95% confidence interval."""
    feeds = Feeds.in_folder(spark, data_dir)
    return churn.estimate_upgrade_effect(
        churn.build_upgrade_cohort(
            feeds, scope, get_model_wifi_types(feeds[GMM.router_feed])
        )
    )


def wifi_type_imputation(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return each current gmm service's known and predicted Wi-Fi generation. Saves and logs the held-out accuracy."""
    warehouse = Warehouse.at_or_scratch(spark, output)
    portfolio = build_current_portfolio(
        Feeds.in_folder(spark, data_dir), scope.only("gmm"), with_boxes=False
    )
    predictions = (
        warehouse.table("wifi_type_predictions")
        .replace(wifi.impute_wifi_types(portfolio))
        .read()
    )
    accuracy = wifi.compute_held_out_accuracy(predictions).first().asDict()
    Journal(warehouse.root, "models/wifi_type_accuracy").append(accuracy)
    log.info("held-out accuracy of the Wi-Fi types: %s", accuracy)
    return predictions


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Return each current customer's features and one of five segments. Saves the scaling parameters and centroids."""
    portfolio = build_current_portfolio(Feeds.in_folder(spark, data_dir), scope)
    customers = materialize(build_customer_features(portfolio, scope.period.end))
    segmentation = SegmentationModel.fit(customers)
    segmentation.save(Warehouse.at_or_scratch(spark, output))
    return segmentation.assign(customers)
