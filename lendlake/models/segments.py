"""Segment borrowers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.plans.borrowers import borrower_profiles
from lendlake.session import checkpoint

# Creation dates before the business began are placeholders.
MIN_VALID_DATE = date(2005, 1, 1)

# Stop restarting k-means once the unexplained fraction of the variance is at most this ratio.
_TARGET_COST_RATIO = 1 / 3
_MAX_KMEANS_RUNS = 4


def borrower_segments(
    contracts_df: DataFrame, run_date: date, num_segments: int = 5
) -> DataFrame:
    """Return borrower profiles with a k-means ``segment``, numbered by descending monetary value.

    Counts and amounts are log-transformed, and all features are standardized.
    """
    valid_df = contracts_df.filter(F.col("creationdate").cast("date") >= MIN_VALID_DATE)
    profiles_df = checkpoint(borrower_profiles(valid_df, run_date))
    features = [
        F.col("recency_days").cast("double"),
        F.log1p("frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))),
    ]
    row_count, means, stddevs = profiles_df.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if row_count == 0:
        return profiles_df.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_kmeans(
        features_df,
        num_segments,
        enough=_TARGET_COST_RATIO * row_count * len(scaled_features),
    )
    monetary_values = [center[-1] for center in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(monetary_values)), key=lambda cluster: -monetary_values[cluster]
    )
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles_df.columns, segment.cast("int").alias("segment")
    )


def _fit_kmeans(
    features_df: DataFrame, num_segments: int, enough: float
) -> KMeansModel:
    """Fit k-means up to ``_MAX_KMEANS_RUNS`` times and return the lowest-cost model.

    K-means can converge to a poor local optimum, so it restarts while the cost exceeds ``enough``.
    """
    models = []
    for seed in range(_MAX_KMEANS_RUNS):
        models.append(KMeans(k=num_segments, seed=seed, tol=0.01).fit(features_df))
        if models[-1].summary.trainingCost <= enough:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
