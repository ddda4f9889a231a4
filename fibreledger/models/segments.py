"""Customer segmentation by size, tenure and equipment, used to plan device campaigns."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreledger.session import materialize, run_concurrently
from fibreledger.sources.files import Journal
from fibreledger.sources.warehouse import Warehouse
from fibreledger.stages.snapshots import CUSTOMER_KEY

FEATURES = ["log_services", "tenure_years", "router_share", "box_share"]
MODEL_PATH = "models/customer_segments"


def build_customer_features(portfolio_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute ``FEATURES`` for each customer in one month's portfolio, with tenure as of ``as_of_date``."""
    tenure_days = F.avg(F.datediff(F.lit(as_of_date), "activation_dt"))
    return portfolio_df.groupBy(CUSTOMER_KEY).agg(
        F.log(F.count("*")).alias("log_services"),
        F.coalesce(tenure_days / 365, F.lit(0.0)).alias("tenure_years"),
        F.expr("count(router_model_id) / count(*)").alias("router_share"),
        F.expr("count(deco_model) / count(*)").alias("box_share"),
    )


@dataclass(frozen=True)
class SegmentationModel:
    """A fitted k-means model: per-feature means and standard deviations, and centroids in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        num_segments: int = 5,
        num_runs: int = 4,
        seed: int = 0,
    ) -> SegmentationModel:
        """Run k-means with several seeds and return the model with the lowest training cost.

        Customers with identical features are aggregated into one weighted point.
        """
        stddev_cols = [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in FEATURES
        ]
        mean_cols = [F.coalesce(F.avg(name), F.lit(0.0)) for name in FEATURES]
        means, stddevs = features_df.agg(
            F.array(mean_cols), F.array(stddev_cols)
        ).first()

        weighted_df = features_df.groupBy(
            _standardise_features(means, stddevs).alias("point")
        ).count()
        points_df = materialize(weighted_df.sortWithinPartitions("point"))
        head_rows = points_df.head(num_segments + 1)
        if len(head_rows) <= num_segments:
            return cls(
                means,
                stddevs,
                sorted(row.point for row in head_rows) or [[0.0] * len(FEATURES)],
            )

        points_df = points_df.select(
            array_to_vector(F.col("point")).alias("features"), "count"
        )
        # Use one initialisation step per segment so that small datasets still yield enough distinct centroids.
        params = {
            "k": num_segments,
            "initSteps": num_segments,
            "weightCol": "count",
            "maxIter": 100,
            "tol": 1e-3,
        }
        estimators = [KMeans(seed=seed + i, **params) for i in range(num_runs)]
        models = run_concurrently(
            features_df.sparkSession,
            [partial(kmeans.fit, points_df) for kmeans in estimators],
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            means,
            stddevs,
            sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> SegmentationModel:
        """Load the most recently saved model, so that new customers can be assigned to the same segments."""
        _, record = Journal(warehouse.root, MODEL_PATH).latest()
        if record is None:
            raise LookupError(f"{warehouse.path} holds no segmentation")
        return cls(**record)

    def save(self, warehouse: Warehouse) -> None:
        Journal(warehouse.root, MODEL_PATH).append(asdict(self))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        point = _standardise_features(self.means, self.deviations)

        def squared_distance(centroid: Column) -> Column:
            squared_diffs = F.zip_with(point, centroid, lambda x, y: (x - y) ** 2)
            return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

        distances_df = features_df.withColumn(
            "_distances", F.transform(F.lit(self.centres), squared_distance)
        )
        nearest_index = F.array_position("_distances", F.array_min("_distances")) - 1
        return distances_df.withColumn("segment", nearest_index.cast("int")).drop(
            "_distances"
        )


def _standardise_features(means: list[float], stddevs: list[float]) -> Column:
    feature_stats = zip(FEATURES, means, stddevs)
    return F.array(
        [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in feature_stats
        ]
    )
