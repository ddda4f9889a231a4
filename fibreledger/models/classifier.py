"""Logistic regression on categorical features, shared by the machine learning models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.session import materialize

NUM_HASHED_FEATURES = 2**13


def bucketise(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index of ``value`` (the number of edges at or below it), or null if the value is null."""
    return F.when(
        value.isNotNull(),
        F.size(F.filter(F.lit(list(edges)), lambda edge: edge <= value)),
    )


def fit_classifier(
    train_df: DataFrame, features: Sequence[str], classes: int, reg_param: float = 1e-3
) -> PipelineModel:
    """Fit a classifier for ``label`` (0 to ``classes - 1``), treating all features as categorical and nulls as missing.

    Identical examples are aggregated into one weighted row, so duplicates add no cost per iteration. One example with
    all-null features is added per class as a prior, which keeps the fit well defined if a class is never observed.
    """
    prior = train_df.sparkSession.range(classes, numPartitions=1).selectExpr(
        "int(id) as label"
    )
    grouped = (
        train_df.select(*features, "label")
        .unionByName(prior, allowMissingColumns=True)
        .groupBy(*features, "label")
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        numFeatures=NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(materialize(grouped.count()))
