"""Streaming alerts for sudden surges in the sales of individual products.

Units per minute and product are stored in a time-partitioned table. After each batch, alerts are
recomputed for the affected partitions, so late-arriving rows can create, update or retract alerts.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import utc
from tillwise.models.spike_limits import RECENT_MINUTES, SpikeLimits
from tillwise.operators.sales import purchases
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.runner import SinkConfig
from tillwise.streaming.sinks import (
    PARTITION_SECONDS,
    make_additive_merge,
    merge_batch,
    overwrite_partitions,
    open_time_partitioned_table,
)


def minute_units(sales_df: DataFrame) -> DataFrame:
    """Aggregate total units purchased and the largest order quantity per minute and product."""
    return (
        purchases(sales_df, "date", "product")
        .groupBy(utc.minute_start("date").alias("minute_start"), "product")
        .agg(F.sum("quantity").alias("units"), F.max("quantity").alias("largest_order"))
    )


def product_surges(
    minutes: DataFrame, factor: int = 5, min_units: int = 20
) -> DataFrame:
    """Return minutes where a product's units reach ``min_units`` and exceed ``factor`` times its prior ten-minute mean."""
    product_window = Window.partitionBy("product").orderBy(
        utc.epoch_period("minute_start", utc.SECONDS_PER_MINUTE)
    )
    units = F.col("units")
    prior_units = F.col("earlier")
    return (
        minutes.withColumn(
            "earlier",
            F.coalesce(
                F.sum(units).over(product_window.rangeBetween(-RECENT_MINUTES, -1)),
                F.lit(0),
            ),
        )
        .filter((units >= min_units) & (units * RECENT_MINUTES > factor * prior_units))
        .select(
            "minute_start",
            "product",
            units,
            (prior_units / RECENT_MINUTES).alias("baseline"),
        )
    )


def start_product_surges(feed: DataFrame, to: SinkConfig) -> list[StreamingQuery]:
    """Start a query that maintains ``surges`` with products selling far above their prior ten-minute mean."""
    return _start_alerts(feed, to, product_surges)


def start_learned_spikes(
    feed: DataFrame, to: SinkConfig, history: DataFrame
) -> list[StreamingQuery]:
    """Start a query that maintains ``surges`` using thresholds learned from ``history`` and the feed's sales rate."""
    return _start_alerts(feed, to, SpikeLimits.fit(history).alerts)


def read_surges(spark: SparkSession, output: str) -> DataFrame:
    return VersionedTable(spark, f"{output}/surges").read()


def _start_alerts(
    feed: DataFrame, to: SinkConfig, detect_alerts: Callable[[DataFrame], DataFrame]
) -> list[StreamingQuery]:
    units_table = open_time_partitioned_table(
        minute_units(feed), to.path("minute_units"), "minute_start"
    )
    alerts_table = open_time_partitioned_table(
        detect_alerts(units_table.read(parts=[])), to.path("surges"), "minute_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn = make_additive_merge(
            ["minute_start", "product"], {"largest_order": F.max}
        )
        updated_partitions = merge_batch(
            units_table, minute_units(batch_df), batch_id, merge_fn
        )
        # Each minute's baseline uses a lookback window that may extend into earlier partitions.
        offsets = range(
            math.ceil(RECENT_MINUTES * utc.SECONDS_PER_MINUTE / PARTITION_SECONDS) + 1
        )
        affected_partitions = {
            partition + offset for partition in updated_partitions for offset in offsets
        }
        input_partitions = {
            partition - offset
            for partition in affected_partitions
            for offset in offsets
        }
        alerts_df = detect_alerts(units_table.read(input_partitions)).filter(
            utc.epoch_period("minute_start", PARTITION_SECONDS).isin(
                affected_partitions
            )
        )
        overwrite_partitions(alerts_table, alerts_df, affected_partitions, batch_id)

    return [
        to.start("surges", feed.select("date", "product", "quantity"), process_batch)
    ]
