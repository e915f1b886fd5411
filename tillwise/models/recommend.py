"""Collaborative filtering recommendations using implicit-feedback matrix factorization (ALS).

The method is from Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets"
(2008). It trains on one row per client and product, so it uses every purchase without a self-join
over each client's products.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.operators.ranking import largest_first, top_k, with_position
from tillwise.operators.sales import purchases
from tillwise.session import get_fixed_partition_count
from tillwise.sources.scratch import broadcast_if_small, materialize, create_empty_df

FACTORS = 16
ITERATIONS = 8
REGULARIZATION = 0.4
# ALS alpha: the extra confidence in an observed purchase, per unit of log(1 + purchase count).
CONFIDENCE = 5.0
# Number of item factor vectors per broadcast (32 MB).
ITEMS_PER_BLOCK = 500_000


def recommend_products(
    tx: DataFrame, k: int = 10, held_out_days: int = 0, seed: int = 0
) -> DataFrame:
    """Return each client's top ``k`` unpurchased products, or all of them if there are fewer.

    The last ``held_out_days`` are excluded so that they can be used for evaluation.
    """
    purchase_tx = purchases(tx, "client_id", "date", "product").withColumn(
        "day", utc.epoch_day("date")
    )
    cutoff_day = (purchase_tx.agg(F.max("day")).first()[0] or 0) - held_out_days
    counts = materialize(
        purchase_tx.filter(F.col("day") <= cutoff_day)
        .groupBy("client_id", "product")
        .count()
    )
    if counts.isEmpty():
        return create_empty_df(
            tx.sparkSession,
            "client_id bigint, position int, product string, score double",
        )

    users = _assign_integer_ids(counts, "client_id", "user")
    items = _assign_integer_ids(counts, "product", "item")
    ratings = materialize(
        counts.join(users, "client_id")
        .join(items, "product")
        .select("user", "item", F.log1p("count").alias("rating"))
    )
    als = ALS(
        implicitPrefs=True,
        rank=FACTORS,
        maxIter=ITERATIONS,
        regParam=REGULARIZATION,
        alpha=CONFIDENCE,
    )
    model = (
        als.setSeed(seed)
        .setNumBlocks(get_fixed_partition_count(tx.sparkSession))
        .fit(ratings)
    )

    # Each collected list is bounded by the number of distinct products.
    purchased_items = ratings.groupBy("user").agg(F.collect_list("item").alias("owned"))
    user_profiles = model.userFactors.toDF("user", "features").join(
        purchased_items, "user"
    )
    item_blocks = (
        model.itemFactors.filter(
            F.col("id").between(first_id, first_id + ITEMS_PER_BLOCK - 1)
        )
        for first_id in range(1, items.count() + 1, ITEMS_PER_BLOCK)
    )
    candidates = reduce(
        DataFrame.union,
        (_top_unpurchased_items(user_profiles, block, k) for block in item_blocks),
    )
    recommendations = top_k(
        candidates, k, largest_first("score", "item"), group_by=["user"]
    )
    return (
        recommendations.join(users, "user")
        .join(items, "item")
        .select("client_id", "position", "product", "score")
    )


def _assign_integer_ids(counts: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Map distinct keys to consecutive integers starting at 1, since ALS requires 32-bit ids."""
    return broadcast_if_small(
        with_position(counts.select(key_col).distinct(), [key_col]).toDF(
            key_col, id_col
        )
    )


def _top_unpurchased_items(
    user_profiles: DataFrame, item_block: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unpurchased items within a block of consecutive item ids."""
    items = item_block.toArrow().sort_by("id")
    first_id = items["id"][0].as_py()
    n_items = len(items)
    item_factors = user_profiles.sparkSession.sparkContext.broadcast(
        np.stack(items["features"].to_numpy()).T
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 2**21 // n_items + 1
        n_top = min(k, n_items)
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            scores = (
                np.stack(chunk["features"].to_numpy(zero_copy_only=False)).astype(float)
                @ item_factors.value
            )
            user_indices = np.repeat(
                np.arange(len(chunk)), chunk["owned"].value_lengths()
            )
            purchased_indices = chunk["owned"].flatten().to_numpy() - first_id
            in_block = (purchased_indices >= 0) & (purchased_indices < n_items)
            scores[user_indices[in_block], purchased_indices[in_block]] = -np.inf
            top_indices = (
                np.repeat(np.arange(len(chunk)), n_top),
                np.argpartition(scores, -n_top)[:, -n_top:].ravel(),
            )
            candidates = {
                "user": chunk["user"].take(top_indices[0]),
                "item": top_indices[1] + first_id,
                "score": scores[top_indices],
            }
            yield pa.record_batch(candidates).filter(np.isfinite(candidates["score"]))

    return user_profiles.mapInArrow(
        score_batches, "user int, item bigint, score double"
    )
