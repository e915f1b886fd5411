"""Deterministic synthetic transaction tables of any size, for load tests.

Every random value is derived from a hash of the seed and the transaction ID, so the output does not
depend on partitioning or task retries.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import seeded_random_int, uniform
from tillwise.operators.ordered import OrderedScan, running_count, running_sum
from tillwise.operators.sales import with_net_amount
from tillwise.schema import EXTENDED_COLUMNS, SEGMENT_ORDER_RULES
from tillwise.sources.scratch import broadcast_if_small

START_EPOCH_SECONDS = int(datetime(2025, 1, 1, tzinfo=UTC).timestamp())
END_EPOCH_SECONDS = int(datetime(2027, 1, 1, tzinfo=UTC).timestamp())
PRICE_SPREAD = 0.05

_ROWS_PER_TASK = 1_000_000


def synthesize_transactions(
    catalog: DataFrame, profiles: DataFrame, num_rows: int, seed: int = 0
) -> DataFrame:
    """Generate transactions with IDs 1 to ``num_rows``.

    Clients are sampled uniformly and products by popularity. Quantities and discounts follow the segment rules.
    """
    spark = catalog.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_TASK)
    )
    ids = spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(
        "transaction_id"
    )

    def random_int(upper_bound: int, salt: str) -> Column:
        if num_rows and not upper_bound:
            raise ValueError(f"there is no {salt} to draw from")
        return seeded_random_int(upper_bound or 1, "transaction_id", seed, salt)

    clients = _index_clients(profiles)
    total_weight, bucket_size, product_index = _build_weighted_sampling_index(catalog)
    weight_offset = F.col("ticket")
    sampled = (
        ids.withColumn("client_no", random_int(clients.count(), "client") + 1)
        .join(broadcast_if_small(clients), "client_no")
        .withColumn("ticket", random_int(total_weight, "product"))
        .withColumn("block", F.floor(weight_offset / bucket_size))
        .join(broadcast_if_small(product_index), "block")
        .filter(weight_offset.between(F.col("first_ticket"), F.col("last_ticket")))
    )

    quantity_exprs, discount_exprs = [], []
    for segment, rules in SEGMENT_ORDER_RULES.items():
        in_segment = F.col("client_segment") == segment
        discount_index = random_int(len(rules.discounts), "discount").cast("int")
        quantity_exprs.append(
            F.when(in_segment, random_int(rules.max_quantity, "quantity") + 1)
        )
        discount_exprs.append(
            F.when(in_segment, F.get(F.lit(list(rules.discounts)), discount_index))
        )
    price_factor = 1 + PRICE_SPREAD * (2 * uniform("transaction_id", seed, "price") - 1)
    sales = sampled.withColumns(
        {
            "date": F.timestamp_seconds(
                START_EPOCH_SECONDS
                + random_int(END_EPOCH_SECONDS - START_EPOCH_SECONDS, "date")
            ),
            "price": F.rint(F.col("base_price") * price_factor * 100) / 100,
            "quantity": F.coalesce(*quantity_exprs).cast("int"),
            "discount_pct": F.coalesce(*discount_exprs).cast("double"),
        }
    )
    return with_net_amount(sales).select(*EXTENDED_COLUMNS)


def _index_clients(profiles: DataFrame) -> DataFrame:
    eligible = profiles.filter(F.col("client_segment").isin(*SEGMENT_ORDER_RULES))
    clients = eligible.select("client_id", "client_segment", "city", "country")
    return OrderedScan.of(clients, ["client_id"]).add(client_no=running_count()).rows()


def _build_weighted_sampling_index(catalog: DataFrame) -> tuple[int, int, DataFrame]:
    """Assign each product a cumulative weight range sized by its popularity, and bucket the ranges.

    The bucket size is the mean popularity, so the index averages at most two rows per product and
    the range lookup becomes an equi-join. Returns the total weight, the bucket size and the index.
    """
    eligible = catalog.filter((F.col("popularity") > 0) & (F.col("base_price") > 0))
    total_weight, mean_weight = eligible.agg(
        F.sum("popularity"), F.avg("popularity")
    ).first()
    bucket_size = math.ceil(mean_weight or 1)
    buckets = F.sequence(
        F.floor(F.col("first_ticket") / bucket_size),
        F.floor(F.col("last_ticket") / bucket_size),
    )
    index = (
        OrderedScan.of(
            eligible.select("product", "category", "base_price", "popularity"),
            ["product"],
        )
        .add(issued=running_sum("popularity"))
        .rows()
        .withColumns(
            {
                "first_ticket": F.col("issued") - F.col("popularity"),
                "last_ticket": F.col("issued") - 1,
            }
        )
        .withColumn("block", F.explode(buckets))
    )
    return total_weight or 0, bucket_size, index
