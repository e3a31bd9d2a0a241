"""Repeatable k-means."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize, materialize_with_metrics

POINTS_PER_TASK = 10_000


@dataclass(frozen=True)
class Clusters:
    """Fitted centres, one per row. There is no model if there was nothing to tell apart."""

    centres: np.ndarray
    model: KMeansModel | None

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster``, the number of the centre nearest to each point's ``features``."""
        return (
            self.model.transform(points)
            if self.model
            else points.withColumn("cluster", F.lit(0))
        )


def repartition_points(points: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` points in partitions of about :data:`POINTS_PER_TASK`, placed and ordered by ``key`` alone."""
    return materialize(
        points.repartition(
            math.ceil(count / POINTS_PER_TASK), key
        ).sortWithinPartitions(key)
    )


def fit_clusters(points: DataFrame, key: str, k: int, seed: int = 0) -> Clusters:
    """Fit ``k`` centres to the ``features`` of points with a unique ``key``, or one per point if there are fewer.

    MLlib draws its starting centres by position in the partitions. The distinct points are first laid out
    in a way that depends on them alone, so the same input gives the same centres on any cluster.
    """
    distinct, measured = materialize_with_metrics(
        points.groupBy("features").agg(
            F.count("*").alias("weight"), F.min(key).alias(key)
        ),
        rows=F.count("*"),
    )
    if measured["rows"] <= 1:
        return Clusters(
            np.array([point.features.toArray() for point in distinct.collect()]), None
        )

    kmeans = KMeans(
        seed=seed,
        initSteps=5,
        maxIter=30,
        tol=0.01,
        weightCol="weight",
        predictionCol="cluster",
    )
    model = kmeans.setK(min(k, measured["rows"])).fit(
        repartition_points(distinct, key, measured["rows"])
    )
    return Clusters(np.array(model.clusterCenters()), model)
