"""Cluster clients by recency, frequency and volume."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.clients import summarize_client_activity
from tillwise.sources.scratch import materialize_sorted

_FEATURE_COLUMNS = ("recency_days", "purchase_days", "units")

logger = logging.getLogger(__name__)


def cluster_clients(tx: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Assign each purchasing client a ``cluster`` from 0 to ``k - 1`` using k-means.

    The features are heavy-tailed, so they are log-transformed and then standardized.
    """
    clients = materialize_sorted(
        summarize_client_activity(tx).select("client_id", *_FEATURE_COLUMNS),
        "client_id",
    )
    if clients.select(*_FEATURE_COLUMNS).distinct().limit(2).count() < 2:
        logger.warning("no two clients differ; all are put in cluster 0")
        return clients.withColumn("cluster", F.lit(0))
    log_features = clients.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, _FEATURE_COLUMNS)))
    )
    scaled_features = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(log_features)
        .transform(log_features)
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster").fit(
        scaled_features
    )
    return model.transform(scaled_features).select(*clients.columns, "cluster")
