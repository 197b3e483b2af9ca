"""Cluster symbols by trading behaviour."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    median,
    stddev_pop,
    struct,
)

from candlelake.analytics.daily import with_returns
from candlelake.learning.forecasts import log_volume
from candlelake.session import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("liquidity", "typical_move")

# Refit with another seed if a cluster is empty or the fraction of unexplained variance exceeds this threshold.
MAX_UNEXPLAINED = 0.45
MAX_FITS = 10


def compute_symbol_features(daily_bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each symbol's mean log volume and median absolute return."""
    return (
        with_returns(daily_bars)
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            avg(log_volume()).alias("liquidity"),
            median(F.abs("daily_return")).alias("typical_move"),
        )
        .where(col("days") >= min_days)
        .drop("days")
    )


def assign_clusters(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` column by running k-means on the standardised features."""
    features = materialize(features)
    feature_stats = features.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURE_COLUMNS
        )
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, feature_stats)
        if has_variance
    ]
    if not standardised:
        return features.withColumn("cluster_id", lit(0))

    feature_vectors = features.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    effective_k = (
        features.select(*FEATURE_COLUMNS).distinct().limit(num_clusters).count()
    )
    fits = []
    for seed in range(MAX_FITS):
        model = KMeans(
            k=effective_k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
        ).fit(feature_vectors)
        cluster_sizes = model.summary.clusterSizes
        num_empty = effective_k - sum(size > 0 for size in cluster_sizes)
        unexplained_variance = model.summary.trainingCost / (
            sum(cluster_sizes) * len(standardised)
        )
        log.info(
            "Seed %d: clusters of %s leave %.3f of the spread",
            seed,
            cluster_sizes,
            unexplained_variance,
        )
        fits.append((num_empty, unexplained_variance, seed, model))
        if not num_empty and unexplained_variance <= MAX_UNEXPLAINED:
            break
    return min(fits)[-1].transform(feature_vectors).drop("features")
