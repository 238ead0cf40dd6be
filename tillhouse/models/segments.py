"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.features import log_size, assemble_vector
from tillhouse.session import run_in_parallel
from tillhouse.storage import materialize

RFM_COLUMNS = ["purchases", "revenue", "recency_days"]

# Measured in standard deviations. Buyers in the same grid cell become one weighted training point.
GRID_CELL_WIDTH = 0.05


def _scaled_features(buyers: DataFrame) -> list[Column]:
    """Standardize log revenue, log purchases and recency to mean 0 and variance 1, dropping constant features."""
    features = [log_size("revenue"), log_size("purchases"), F.col("recency_days")]
    stat_exprs = [
        F.struct(F.avg(col), F.when(F.min(col) < F.max(col), F.stddev_pop(col)))
        for col in features
    ]
    stats = buyers.select(stat_exprs).first()
    return [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]


def _fit_best_kmeans(
    buyers: DataFrame, features: list[Column], num_segments: int, num_runs: int
) -> KMeansModel:
    """Fit on the grid cells and return the lowest-cost of ``num_runs`` models, to avoid poor local optima."""
    cells = buyers.groupBy(
        [F.floor(feature / GRID_CELL_WIDTH) for feature in features]
    ).agg(
        assemble_vector(map(F.avg, features)).alias("features"),
        F.count("*").alias("buyers"),
    )
    points = materialize(cells.select("features", "buyers"))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01, weightCol="buyers")
        for seed in range(num_runs)
    ]
    models = run_in_parallel(
        buyers.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def assign_segments(
    buyers: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a ``segment`` to the output of ``compute_buyer_metrics``, numbered from 0 for the lowest spend."""
    features = _scaled_features(buyers)
    if not features:
        return buyers.select("user_id", *RFM_COLUMNS, F.lit(0).alias("segment"))
    model = _fit_best_kmeans(buyers, features, num_segments, num_runs)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    clustered = model.transform(
        buyers.withColumn("features", assemble_vector(features))
    )
    return clustered.select(
        "user_id",
        *RFM_COLUMNS,
        segment_by_cluster[F.col("prediction")].alias("segment")
    )
