"""Predict a client's segment from their purchase history, using only the core columns."""

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.draws import uniform
from tillwise.operators.sales import purchases
from tillwise.schema import DEFAULT_SEGMENT, SEGMENT_ORDER_RULES
from tillwise.sources.scratch import materialize_sorted

SEGMENTS = list(SEGMENT_ORDER_RULES)

logger = logging.getLogger(__name__)


def classify_segments(
    tx: DataFrame, profiles: DataFrame, held_out_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Return a ``predicted_segment`` for every purchasing client, along with the known segment, if any.

    A reproducible random sample of labeled clients is flagged ``held_out`` and excluded from
    training, so that accuracy can be evaluated from the result.
    """
    labels = profiles.filter(F.col("client_segment").isin(SEGMENTS)).select(
        "client_id",
        F.col("client_segment").alias("known_segment"),
        (uniform("client_id", seed, "held out") < held_out_share).alias("held_out"),
    )
    features_with_labels = (
        _build_client_features(tx)
        .join(labels, "client_id", "left")
        .fillna({"held_out": False})
    )
    clients = materialize_sorted(features_with_labels, "client_id")
    training_data = clients.filter(
        F.col("known_segment").isNotNull() & ~F.col("held_out")
    ).select(
        "features",
        (F.array_position(F.lit(SEGMENTS), F.col("known_segment")) - 1.0).alias(
            "label"
        ),
    )
    if training_data.isEmpty():
        logger.warning(
            "no client has a known segment to learn from; all are taken as %s",
            DEFAULT_SEGMENT,
        )
        predictions = clients.withColumn("predicted_segment", F.lit(DEFAULT_SEGMENT))
    else:
        model = DecisionTreeClassifier(
            maxDepth=5, minInstancesPerNode=5, seed=seed
        ).fit(training_data)
        segment = F.get(F.lit(SEGMENTS), F.col("prediction").cast("int"))
        predictions = model.transform(clients).withColumn("predicted_segment", segment)
    return predictions.select(
        "client_id", "known_segment", "held_out", "predicted_segment"
    )


def _build_client_features(tx: DataFrame) -> DataFrame:
    """Build per-client features, mainly from order sizes, plus purchase count, activity span and mean log price."""
    quantity = F.col("quantity")
    day = utc.epoch_day("date")
    upper_bounds = sorted(rules.max_quantity for rules in SEGMENT_ORDER_RULES.values())
    # Use the share of orders per size bucket rather than the maximum, so one data entry error cannot dominate.
    bucket_shares = (
        F.avg(quantity.between(low + 1, high).cast("int"))
        for low, high in zip([0, *upper_bounds], upper_bounds)
    )
    feature_exprs = (
        *bucket_shares,
        F.avg(F.log(quantity)),
        F.count("*"),
        F.max(day) - F.min(day),
        F.avg(F.log("price")),
    )
    features = F.array(
        *(F.coalesce(expr.cast("double"), F.lit(0.0)) for expr in feature_exprs)
    )
    return (
        purchases(tx, "client_id")
        .groupBy("client_id")
        .agg(array_to_vector(features).alias("features"))
    )
