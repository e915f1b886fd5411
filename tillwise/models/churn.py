"""Predict churn: the probability that a client makes no purchase within the prediction horizon.

The model is trained on a snapshot from one horizon earlier, where labels are known, and then applied
to the current features. No data from the prediction period leaks into training.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.operators.sales import purchases
from tillwise.sources.scratch import materialize

logger = logging.getLogger(__name__)


def churn_scores(
    tx: DataFrame, horizon_days: int = 90, hold_out: bool = False
) -> DataFrame:
    """Return a ``churn_score`` from 0 to 1 for each client with a purchase.

    With ``hold_out``, the last ``horizon_days`` are excluded from training and features, and
    ``churned`` holds the actual outcome for that period.
    """
    daily_activity = materialize(
        purchases(tx, "client_id", "date")
        .groupBy("client_id", utc.epoch_day("date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    as_of_day = (daily_activity.agg(F.max("day")).first()[0] or 0) - (
        horizon_days if hold_out else 0
    )
    training_snapshot = materialize(
        _build_labeled_snapshot(daily_activity, as_of_day - horizon_days, horizon_days)
    )
    current_snapshot = _build_labeled_snapshot(daily_activity, as_of_day, horizon_days)

    if training_snapshot.select("churned").distinct().count() < 2:
        logger.warning(
            "the history lacks churned or retained clients to learn from; scores go by silence alone"
        )
        scored = current_snapshot.withColumn(
            "churn_score", F.col("silence") / (F.col("silence") + horizon_days)
        )
    else:
        training_data = training_snapshot.select(
            "features", F.col("churned").cast("double").alias("label")
        )
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
            training_data
        )
        scored = model.transform(current_snapshot).withColumn(
            "churn_score", vector_to_array("probability")[1]
        )
    # Round the scores because the last digits of the fit depend on task completion order.
    scores = scored.select(
        "client_id", F.round("churn_score", 6).alias("churn_score"), "churned"
    )
    return scores if hold_out else scores.drop("churned")


def _build_labeled_snapshot(
    daily_activity: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build point-in-time features for clients seen by ``as_of_day``, labeled with churn over the next horizon."""
    days_ago = as_of_day - F.col("day")
    is_observed = days_ago >= 0

    def count_active_days(window_days: int) -> Column:
        return F.count_if(days_ago.between(0, window_days - 1))

    recency = F.min(F.when(is_observed, days_ago))
    tenure = F.max(days_ago)
    visits = F.count_if(is_observed)
    # Expected visits since the client's last purchase, based on their visit rate up to that purchase.
    missed_visits = recency * visits / (tenure - recency + horizon_days)
    units_per_visit = F.try_divide(F.sum(F.when(is_observed, F.col("units"))), visits)
    feature_exprs = (
        recency,
        tenure,
        visits,
        missed_visits,
        units_per_visit,
        *map(count_active_days, (30, 90, 180)),
    )
    return (
        daily_activity.groupBy("client_id")
        .agg(
            recency.alias("silence"),
            F.array(*map(F.log1p, feature_exprs)).alias("signals"),
            (F.count_if(days_ago.between(-horizon_days, -1)) == 0).alias("churned"),
        )
        .filter(F.col("silence").isNotNull())
        .select(
            "client_id",
            "silence",
            "churned",
            array_to_vector("signals").alias("features"),
        )
    )
