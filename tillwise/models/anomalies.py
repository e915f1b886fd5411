"""Score transactions for price, quantity and discount anomalies.

All three scores are in units of standard deviations. The baselines use quartiles, log means
and relative frequencies, which are robust to the outliers being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.skew import join_profiles
from tillwise.sources.scratch import materialize, write_scratch_table

ANOMALY_SCORE_THRESHOLD = 3.5

# Lower bounds on the log-scale standard deviations: even a fixed price may vary by a few percent.
MIN_PRICE_SPREAD = 0.05
MIN_QUANTITY_SPREAD = 0.4
# Transaction count at which a client's or product's mean order size has the same weight as the segment prior.
CLIENT_PRIOR_ROWS = 5
PRODUCT_PRIOR_ROWS = 20
# Occurrences of a discount on a product attributed to chance. Only the excess is evidence of a promotion.
CHANCE_DISCOUNTS = 3

# Quartiles come from a price histogram with 1% bins, which stays small even for high-volume products.
_PRICE_STEP = 0.01
_IQR_PER_STDDEV = 1.349

_INPUT_COLUMNS = (
    "transaction_id",
    "client_id",
    "product",
    "price",
    "quantity",
    "discount_pct",
)


def score_anomalies(
    tx: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return one row per transaction with three scores, their maximum as ``anomaly_score``, and a ``reason``.

    * price: the distance from the product's median price.
    * quantity: how far a purchase or return exceeds both the client and product baselines.
    * discount: how rare the discount is in the client's segment and for the product. There is no
      per-client discount baseline, since it would mask repeated abuse.

    Null values score 0. Guests are compared with their segment.
    """
    deduplicated = write_scratch_table(
        tx.select(
            *_INPUT_COLUMNS, F.coalesce("client_segment", F.lit("")).alias("segment")
        ).distinct()
    )
    df = deduplicated.withColumns(
        {
            "log_price": F.when(
                F.col("price").isNotNull(), F.log(F.greatest("price", F.lit(0.01)))
            ),
            "log_size": F.log(F.abs(F.col("quantity").cast("double"))),
        }
    )
    scores = {
        "price": _price_score(),
        "quantity": _quantity_score(),
        "discount": _discount_score(),
    }
    max_score = F.col("anomaly_score")
    reason = F.coalesce(
        *(F.when(F.col(f"{name}_score") == max_score, name) for name in scores)
    )
    return (
        _with_baseline_stats(df)
        .select(
            *_INPUT_COLUMNS,
            *(
                F.coalesce(score, F.lit(0.0)).alias(f"{name}_score")
                for name, score in scores.items()
            ),
        )
        .withColumn("anomaly_score", F.greatest(*(f"{name}_score" for name in scores)))
        .withColumn("is_anomaly", max_score > threshold)
        .withColumn("reason", F.when(F.col("is_anomaly"), reason))
    )


def _with_baseline_stats(df: DataFrame) -> DataFrame:
    """Aggregate product, segment and client statistics in a single pass and join them to each row."""
    count = F.col("count")
    grouping_sets = (
        ["product", "level"],
        ["product", "segment", "discount_pct"],
        ["client_id"],
    )
    aggregates = materialize(
        df.withColumn("level", F.rint(F.col("log_price") / _PRICE_STEP) * _PRICE_STEP)
        .groupingSets(
            grouping_sets, "product", "level", "segment", "discount_pct", "client_id"
        )
        .agg(
            *(
                (F.grouping(group_cols[-1]) == 0).alias(f"by_{group_cols[-1]}")
                for group_cols in grouping_sets
            ),
            F.count("*").alias("count"),
            F.count("log_size").alias("sized"),
            F.sum("log_size").alias("sizes"),
            F.sum(F.pow("log_size", 2)).alias("squares"),
        )
    )
    product_stats = (
        aggregates.filter("by_level")
        .groupBy("product")
        .agg(
            F.sum(count).alias("product_rows"),
            F.sum("sizes").alias("product_sizes"),
            F.percentile("level", [0.25, 0.5, 0.75], count).alias("quartiles"),
        )
    )
    discount_stats = aggregates.filter("by_discount_pct")
    mean = F.try_divide(F.sum("sizes"), F.sum("sized"))
    variance = F.try_divide(
        F.abs(F.sum("squares") - mean * F.sum("sizes")), F.sum("sized") - 1
    )
    segment_stats = discount_stats.groupBy("segment").agg(
        F.sum(count).alias("segment_rows"),
        mean.alias("usual_size"),
        F.sqrt(variance).alias("spread"),
    )
    client_stats = aggregates.filter("by_client_id").selectExpr(
        "client_id", "count AS client_rows", "sizes AS client_sizes"
    )
    baselines = [
        (product_stats, ["product"], "product_rows"),
        (segment_stats, ["segment"], "segment_rows"),
    ]
    for dimension in ("product", "segment"):
        join_keys = [dimension, "discount_pct"]
        count_col = f"{dimension}_discounts"
        baselines.append(
            (
                discount_stats.groupBy(*join_keys).agg(F.sum(count).alias(count_col)),
                join_keys,
                count_col,
            )
        )
    for profiles, join_keys, count_col in [
        *baselines,
        (client_stats, ["client_id"], "client_rows"),
    ]:
        df = join_profiles(
            df, profiles, join_keys, count_col, spread_by="transaction_id"
        )
    return df


def _price_score() -> Column:
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    robust_stddev = (q3 - q1) / _IQR_PER_STDDEV
    return F.abs(F.col("log_price") - median) / F.greatest(
        robust_stddev, F.lit(MIN_PRICE_SPREAD)
    )


def _quantity_score() -> Column:
    log_size = F.col("log_size")
    segment_mean = F.col("usual_size")

    def smoothed_mean(dimension: str, prior_rows: int) -> Column:
        # Use a leave-one-out mean; otherwise a client's only order could never be anomalous.
        return (F.col(f"{dimension}_sizes") - log_size + prior_rows * segment_mean) / (
            F.col(f"{dimension}_rows") - 1 + prior_rows
        )

    baseline = F.greatest(
        F.coalesce(smoothed_mean("client", CLIENT_PRIOR_ROWS), segment_mean),
        smoothed_mean("product", PRODUCT_PRIOR_ROWS),
    )
    return F.greatest(
        (log_size - baseline) / F.greatest("spread", F.lit(MIN_QUANTITY_SPREAD)),
        F.lit(0.0),
    )


def _discount_score() -> Column:
    """Return the z-score at which the normal density, relative to its peak, equals the discount's frequency."""
    segment_frequency = F.col("segment_discounts") / F.col("segment_rows")
    product_frequency = (F.col("product_discounts") - CHANCE_DISCOUNTS) / F.col(
        "product_rows"
    )
    return F.sqrt(2 * F.log(1 / F.greatest(segment_frequency, product_frequency)))
