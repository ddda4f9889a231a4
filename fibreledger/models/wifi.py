"""Impute the Wi-Fi generation of services whose router is unknown."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreledger.models.classifier import fit_classifier
from fibreledger.models.service_days import fee_band, tenure_band
from fibreledger.operators.layout import union_by_name
from fibreledger.session import materialize, run_concurrently
from fibreledger.stages.snapshots import snapshot_day

WIFI_TYPES = ["WIFI4", "WIFI5", "WIFI6", "WIFI7"]
FEATURES = [
    "plan_id",
    "fee_band",
    "tenure_band",
    "brand_ds",
    "territoryowner",
    "footprint_owner",
]


def impute_wifi_types(portfolio_df: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return ``known_type`` and ``predicted_type`` for each row of one month's portfolio.

    Rows are assigned to folds by key hash and predicted out-of-fold, and no router column is used as a feature.
    Comparing the two columns therefore gives a cross-validated accuracy.
    """
    reported_type = F.upper("router_model_wifi_type")
    features_df = portfolio_df.select("*", fee_band(), tenure_band(snapshot_day()))
    folds_df = materialize(
        features_df.select(
            "pk",
            *FEATURES,
            F.when(reported_type.isin(WIFI_TYPES), reported_type).alias("known_type"),
            F.pmod(F.xxhash64("pk"), F.lit(num_folds)).alias("fold"),
        )
    )
    label = F.array_position(F.lit(WIFI_TYPES), F.col("known_type")).cast("int") - 1
    labelled_df = folds_df.filter("known_type is not null").withColumn("label", label)

    def predict_fold(fold: int) -> DataFrame:
        model = fit_classifier(
            labelled_df.filter(F.col("fold") != fold), FEATURES, len(WIFI_TYPES)
        )
        predicted_type = F.get(
            F.lit(WIFI_TYPES), F.col("prediction").cast("int")
        ).alias("predicted_type")
        return model.transform(folds_df.filter(F.col("fold") == fold)).select(
            "pk", "known_type", predicted_type
        )

    return union_by_name(
        run_concurrently(
            portfolio_df.sparkSession,
            [partial(predict_fold, fold) for fold in range(num_folds)],
        )
    )


def compute_held_out_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the labelled row count, the accuracy and the majority-class baseline."""
    grouped_by_type = predictions_df.filter("known_type is not null").groupBy(
        "known_type"
    )
    counts_df = grouped_by_type.agg(
        F.count("*").alias("known"),
        F.expr("count_if(predicted_type = known_type)").alias("correct"),
    )
    return counts_df.selectExpr(
        "coalesce(sum(known), 0) as known_rows",
        "sum(correct) / sum(known) as accuracy",
        "max(known) / sum(known) as baseline",
    )
