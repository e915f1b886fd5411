"""Adaptive spike thresholds for each product's units per minute, fitted to historical sales.

A fixed threshold suits neither high-volume products nor low-traffic periods. Instead, a product's
expected volume is its historical share of the feed's current volume. The threshold adds a margin for
variance, given the order sizes, plus one large order so that a single order never triggers an alert.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.operators.sales import purchases
from tillwise.sources.scratch import broadcast_if_small

RECENT_MINUTES = 10
HALF_LIFE_DAYS = 30
STDDEV_MULTIPLIER = 5
LARGE_ORDER_PERCENTILE = 0.995


@dataclass(frozen=True)
class SpikeLimits:
    # Each product's share of units sold, as (product, share) rows.
    shares: DataFrame
    # Default share for products with no sales history.
    new_product_share: float
    # Variance-to-mean ratio of units sold, assuming orders arrive independently.
    dispersion: float
    large_order: int

    @classmethod
    def fit(cls, history: DataFrame) -> "SpikeLimits":
        """Fit on all purchases, halving their weight every ``HALF_LIFE_DAYS`` to track changes in the product mix.

        Orders above the large-order size are progressively down-weighted, so a data entry error cannot inflate every threshold.
        """
        purchase_tx = purchases(history, "date", "product").withColumn(
            "day", utc.epoch_day("date")
        )
        quantity = F.col("quantity")
        last_day, large_order = purchase_tx.agg(
            F.max("day"), F.percentile_approx(quantity, LARGE_ORDER_PERCENTILE)
        ).first()
        recency_weight = F.pow(0.5, (F.lit(last_day) - F.col("day")) / HALF_LIFE_DAYS)
        weighted_units = (
            quantity
            * recency_weight
            * F.pow(F.least(F.lit(large_order) / quantity, F.lit(1.0)), 2)
        )
        total_units, sum_squares = purchase_tx.agg(
            F.sum(weighted_units), F.sum(weighted_units * quantity)
        ).first()
        total_units = total_units or 1
        shares = purchase_tx.groupBy("product").agg(
            (F.sum(weighted_units) / total_units).alias("share")
        )
        return cls(
            broadcast_if_small(shares),
            1 / total_units,
            (sum_squares or 1) / total_units,
            large_order or 1,
        )

    def alerts(self, minute_sales: DataFrame) -> DataFrame:
        """Return alerts for the ``(minute_start, product, units, largest_order)`` rows that exceed their ``unit_limit``.

        The baseline rate is the feed's median volume over recent minutes with sales, which is robust to bursts.
        If the other products' current sales imply a higher rate, that rate is used instead, so that
        a feed-wide surge is not flagged as a product spike.
        """
        lag = F.col("lag")
        feed_rates = (
            minute_sales.groupBy("minute_start")
            .agg(F.sum("units").alias("units"))
            .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(RECENT_MINUTES))))
            .groupBy(
                F.timestamp_seconds(
                    F.unix_seconds("minute_start") + lag * utc.SECONDS_PER_MINUTE
                ).alias("minute_start")
            )
            .agg(
                F.median(F.when(lag > 0, F.col("units"))).alias("recent_pace"),
                sum_or_zero(F.when(lag == 0, F.col("units"))).alias("current_pace"),
            )
        )
        share = F.coalesce("share", F.lit(self.new_product_share))
        implied_feed_rate = F.try_divide(
            F.col("current_pace") - F.col("units"), 1 - share
        )
        expected = share * F.greatest("recent_pace", implied_feed_rate)
        margin = STDDEV_MULTIPLIER * F.sqrt(self.dispersion * (expected + 1))
        threshold = (
            expected + margin + F.greatest("largest_order", F.lit(self.large_order))
        )
        return (
            minute_sales.filter(F.col("units") > self.large_order)
            .join(feed_rates, "minute_start")
            .join(self.shares, "product", "left")
            .select(
                "minute_start",
                "product",
                "units",
                expected.alias("expected_units"),
                threshold.alias("unit_limit"),
            )
            .filter(F.col("units") > F.col("unit_limit"))
        )
