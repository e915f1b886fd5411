"""Approximate aggregations using sketches whose size is bounded regardless of the number of rows or clients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.operators.ranking import with_position
from tillwise.operators.sales import purchases
from tillwise.sources.scratch import broadcast_if_small

# 2**14 buckets give a standard error of 0.8%, so a 5% error is six standard deviations out.
HLL_PRECISION = 14


def build_client_sketches(tx: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of client IDs, at most 16 kB, for each month and country."""
    return (
        tx.filter(
            F.col("client_id").isNotNull()
            & F.col("date").isNotNull()
            & F.col("country").isNotNull()
        )
        .groupBy(utc.month_start("date").alias("month"), "country")
        .agg(
            F.hll_sketch_agg("client_id", HLL_PRECISION).alias("sketch"),
            F.count("*").alias("transactions"),
        )
        .withColumn("month", utc.format_month("month"))
    )


def roll_up_client_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per month and country, per month, per country and overall. Rolled-up keys are null."""
    client_count = F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)
    ).alias("clients")
    aggregates = (client_count, sum_or_zero("transactions").alias("transactions"))
    subtotals = sketches.groupingSets(
        [["month", "country"], ["month"], ["country"]], "month", "country"
    ).agg(*aggregates)
    # Unlike a cube, a separate aggregation returns the grand total row even for empty input.
    return subtotals.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def estimate_amount_quantiles(
    tx: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate ``total_amount`` percentiles per category and segment. Values are observed, not interpolated."""
    quantiles = F.percentile_approx(
        "total_amount",
        [percent / 100 for percent in percentiles],
        round(1 / rank_error),
    )
    return (
        tx.filter(F.col("total_amount").isNotNull())
        .groupBy("category", "client_segment")
        .agg(quantiles.alias("amount"), F.count("*").alias("transactions"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "category",
            "client_segment",
            F.inline(F.arrays_zip("percentile", "amount")),
            "transactions",
        )
    )


def estimate_category_overlap(tx: DataFrame) -> DataFrame:
    """Estimate, for each pair of categories, how many clients buy from either and from both.

    Purchases are aggregated into one theta sketch per category. Only the sketches are joined, one
    pair per output row, which avoids a self-join of clients or purchases.
    """
    sketches = (
        purchases(tx, "client_id", "category")
        .groupBy("category")
        .agg(F.theta_sketch_agg("client_id", HLL_PRECISION).alias("sketch"))
    )
    indexed_sketches = with_position(sketches, ["category"])
    sketches_a = indexed_sketches.toDF("category_a", "sketch_a", "position")
    sketches_b = (
        indexed_sketches.filter(F.col("position") > 1)
        .repartition(tx.sparkSession.sparkContext.defaultParallelism, "position")
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.col("position") - 1)))
        .toDF("category_b", "sketch_b", "position")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", HLL_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        sketches_b.join(broadcast_if_small(sketches_a), "position")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_clients"),
            intersection_size.alias("shared_clients"),
        )
        .withColumn("shared_clients", F.least("shared_clients", "either_clients"))
    )
