"""Sales cube: dashboard measures aggregated over every combination of four dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import cents_to_euros, gross_cents, net_cents
from tillwise.session import get_shuffle_partitions

# Maps each dimension to the grouping ID bit that marks it as rolled up.
DIMENSION_BITS = {"month": 8, "category": 4, "client_segment": 2, "country": 1}
GRAND_TOTAL_GROUPING_ID = sum(DIMENSION_BITS.values())

_ADDITIVE_MEASURES = ("revenue", "net_sales", "units", "transactions")


def build_sales_cube(tx: DataFrame) -> DataFrame:
    """Compute sums and exact distinct client counts for all 16 grouping sets of month, category, segment and country.

    ``rolled_up`` distinguishes subtotals from null values. A plain ``cube`` with a distinct count would
    shuffle every client 16 times. Instead, rows are pre-aggregated per client and cube cell and
    partitioned by client, so the 16-way explode and aggregation run within each partition.
    """
    client_totals = (
        tx.withColumn("month", utc.month_start("date"))
        .groupBy("client_id", *DIMENSION_BITS)
        .agg(
            F.sum(gross_cents()).alias("revenue"),
            F.sum(net_cents()).alias("net_sales"),
            F.sum("quantity").alias("units"),
            F.count("*").alias("transactions"),
        )
        .repartition(get_shuffle_partitions(tx.sparkSession), "client_id")
    )
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in DIMENSION_BITS.items()
    }
    client_subtotals = (
        client_totals.withColumn(
            "rolled_up", F.explode(F.lit(list(range(GRAND_TOTAL_GROUPING_ID + 1))))
        )
        .withColumns(masked_dimensions)
        .groupBy("client_id", "rolled_up", *DIMENSION_BITS)
        .agg(*(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES))
    )
    grand_total_placeholder = tx.sparkSession.range(1, numPartitions=1).select(
        F.lit(GRAND_TOTAL_GROUPING_ID).alias("rolled_up")
    )
    return (
        client_subtotals.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("rolled_up", *DIMENSION_BITS)
        .agg(
            *(sum_or_zero(name).alias(name) for name in _ADDITIVE_MEASURES),
            F.count("client_id").alias("clients")
        )
        .withColumns(
            {
                "month": utc.format_month("month"),
                "revenue": cents_to_euros("revenue"),
                "net_sales": cents_to_euros("net_sales"),
            }
        )
    )
