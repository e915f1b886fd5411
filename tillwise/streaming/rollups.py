"""Time-based rollups that include every row, however late it arrives.

Without a watermark, Spark's state store would grow without bound. These jobs store their aggregates
in time-partitioned tables instead: each batch is aggregated separately and merged into the affected
partitions, so its cost does not depend on how long the feed has been running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import utc
from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import cents_to_euros, gross_cents
from tillwise.operators.ranking import largest_first, top_k
from tillwise.operators.sketches import HLL_PRECISION
from tillwise.schema import DEFAULT_LOCATION, DEFAULT_SEGMENT
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.feed import filter_valid_event_time
from tillwise.streaming.runner import SinkConfig
from tillwise.streaming.sinks import (
    MergeFunction,
    make_additive_merge,
    merge_batch,
    overwrite_partitions,
    open_time_partitioned_table,
)
from tillwise.streaming.windows import (
    ALLOWED_DELAY_SECONDS,
    sale_window,
    with_window_bounds,
)


def start_sales_by_market(
    feed: DataFrame, to: SinkConfig, profiles: DataFrame
) -> list[StreamingQuery]:
    """Maintain ``market_sales`` per minute, country and segment.

    Country and segment are looked up in ``profiles`` as of job start.
    """
    client_id = (
        F.col("client_id")
        .try_cast(profiles.schema["client_id"].dataType)
        .alias("client_id")
    )

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        # Pre-aggregate before the join to reduce skewed keys (resellers and guests) to one row per minute.
        client_totals = sales.groupBy(
            utc.minute_start("date").alias("minute_start"), client_id
        ).agg(
            F.count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            F.sum(gross_cents()).alias("gross"),
        )
        # An outer join would shuffle all profiles for every batch. A semi join with a small batch filters them first.
        matched_profiles = profiles.join(client_totals, "client_id", "left_semi")
        return (
            client_totals.join(matched_profiles, "client_id", "left")
            .fillna({"country": DEFAULT_LOCATION, "client_segment": DEFAULT_SEGMENT})
            .groupBy("minute_start", "country", "client_segment")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("transactions", "units", "gross")
                )
            )
        )

    sales = filter_valid_event_time(feed).select(
        "date", "client_id", "price", "quantity"
    )
    return _start_rollup(
        "market_sales",
        sales,
        to,
        aggregate_sales,
        make_additive_merge(["minute_start", "country", "client_segment"]),
    )


def read_sales_by_market(spark: SparkSession, output: str) -> DataFrame:
    return (
        VersionedTable(spark, f"{output}/market_sales")
        .read()
        .withColumn("revenue", cents_to_euros("gross"))
        .drop("gross")
    )


def start_feed_delays(
    feed: DataFrame, to: SinkConfig, limit: int = ALLOWED_DELAY_SECONDS
) -> list[StreamingQuery]:
    """Maintain ``feed_delays``: counts per arrival minute of rows that are undated or over ``limit`` seconds late."""
    delay_seconds = F.unix_seconds("arrived_at") - F.unix_seconds("date")

    def aggregate_delays(sales: DataFrame) -> DataFrame:
        return sales.groupBy(
            utc.minute_start("arrived_at").alias("arrival_minute")
        ).agg(
            F.count("*").alias("transactions"),
            F.count_if(F.col("date").isNull()).alias("undated"),
            F.count_if(delay_seconds > limit).alias("late"),
            sum_or_zero(F.when(delay_seconds > limit, F.col("quantity"))).alias(
                "late_units"
            ),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )

    merge_fn = make_additive_merge(["arrival_minute"], {"max_delay_seconds": F.max})
    return _start_rollup(
        "feed_delays",
        feed.select("arrived_at", "date", "quantity"),
        to,
        aggregate_delays,
        merge_fn,
    )


def read_feed_delays(spark: SparkSession, output: str) -> DataFrame:
    return VersionedTable(spark, f"{output}/feed_delays").read()


def start_active_clients(feed: DataFrame, to: SinkConfig) -> list[StreamingQuery]:
    """Maintain ``active_clients``: a HyperLogLog sketch of client ids (at most 16 kB) per sliding window."""

    def aggregate_clients(sales: DataFrame) -> DataFrame:
        sketch = F.hll_sketch_agg("client_id", HLL_PRECISION).alias("sketch")
        return with_window_bounds(
            sales.groupBy(sale_window()).agg(F.count("*").alias("transactions"), sketch)
        )

    sales = (
        filter_valid_event_time(feed)
        .filter(F.col("client_id").isNotNull())
        .select("date", "client_id")
    )
    merge_fn = make_additive_merge(
        ["window_start", "window_end"], {"sketch": F.hll_union_agg}
    )
    return _start_rollup("active_clients", sales, to, aggregate_clients, merge_fn)


def read_active_clients(spark: SparkSession, output: str) -> DataFrame:
    windows = VersionedTable(spark, f"{output}/active_clients").read()
    return windows.withColumn("clients", F.hll_sketch_estimate("sketch")).drop("sketch")


def start_leaderboards(
    feed: DataFrame, to: SinkConfig, k: int = 5
) -> list[StreamingQuery]:
    """Maintain ``leaderboards``: the top ``k`` products by units in each sliding window.

    A return or a late row can move any product into the top ``k``, so units are stored for all products.
    """

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        totals = sales.groupBy(sale_window(), "product").agg(
            F.sum("quantity").alias("total_qty")
        )
        return with_window_bounds(totals).drop("window_end")

    def get_top_products(totals: DataFrame) -> DataFrame:
        top_products = top_k(
            totals, k, largest_first("total_qty", "product"), group_by=["window_start"]
        )
        return top_products.select("window_start", "position", "product", "total_qty")

    sales = feed.select("date", "product", "quantity").dropna()
    units_table = open_time_partitioned_table(
        aggregate_sales(sales), to.path("window_units"), "window_start"
    )
    leaderboard_table = open_time_partitioned_table(
        get_top_products(units_table.read(parts=[])),
        to.path("leaderboards"),
        "window_start",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = merge_batch(
            units_table,
            aggregate_sales(batch_df),
            batch_id,
            make_additive_merge(["window_start", "product"]),
        )
        overwrite_partitions(
            leaderboard_table,
            get_top_products(units_table.read(partitions)),
            partitions,
            batch_id,
        )

    return [to.start("leaderboards", sales, process_batch)]


def read_leaderboards(spark: SparkSession, output: str) -> DataFrame:
    return VersionedTable(spark, f"{output}/leaderboards").read()


def _start_rollup(
    name: str,
    sales: DataFrame,
    to: SinkConfig,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: MergeFunction,
) -> list[StreamingQuery]:
    """Merge each batch's aggregates into a table that is time-partitioned on their first column."""
    schema_df = aggregate_fn(sales)
    table = open_time_partitioned_table(schema_df, to.path(name), schema_df.columns[0])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(table, aggregate_fn(batch_df), batch_id, merge_fn)

    return [to.start(name, sales, process_batch)]
