"""Archive the feed's many small files into tables for batch reporting."""

from datetime import date
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import utc
from tillwise.schema import CORE_COLUMNS, CORE_SCHEMA
from tillwise.sources.scratch import materialize
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.runner import SinkConfig
from tillwise.streaming.sinks import is_batch_committed

UNDATED = "undated"
# Undated sales get a synthetic timestamp, hashed from their dedup keys into a range of this many days before all real dates.
UNDATED_DAYS = 16
_FIRST_UNDATED_DAY = -1_000_000
_LEVELS_PER_DAY = 100

# Rows that match on all of these columns are duplicates of the same sale.
_SALE_DEDUP_KEYS = (
    "transaction_id",
    "date_text",
    "product",
    "category",
    "price",
    "quantity",
    "client_id",
)


def start_raw_archive(feed: DataFrame, to: SinkConfig) -> list[StreamingQuery]:
    """Append every row of the feed to ``sales``, along with its source file name."""
    return [
        to.start(
            "sales",
            feed.select("file_name", *CORE_COLUMNS),
            "parquet",
            path=to.path("sales"),
        )
    ]


def read_raw_archive(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(f"file_name string, {CORE_SCHEMA.toDDL()}").parquet(
        f"{output}/sales"
    )


def start_deduplicated_archive(feed: DataFrame, to: SinkConfig) -> list[StreamingQuery]:
    """Append deduplicated sales to ``archive``, partitioned by sale day with separate partitions for undated rows.

    Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state. The archive
    serves as the state instead. A duplicate has the same epoch second as its original, so each micro-batch is
    checked only against the archived days, and the time ranges within them, that it covers.

    A day's partitions are compacted in levels, like carries in a binary counter. After n batches, a day has
    at most log2(n) + 1 partitions, and no row has been rewritten more than that many times.
    """

    def prepare_sales(df: DataFrame) -> DataFrame:
        deduplicated_df = df.groupBy("date", *_SALE_DEDUP_KEYS).agg(
            F.min("file_no").alias("file_no")
        )
        return deduplicated_df.withColumn(
            "second", _archive_epoch_seconds()
        ).withColumn("day", F.floor(F.col("second") / utc.SECONDS_PER_DAY))

    table = VersionedTable(feed.sparkSession, to.path("archive"), part=F.col("part"))
    table.create_if_missing(prepare_sales(feed).withColumn("part", F.col("day")).schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = materialize(prepare_sales(batch_df))
        ranges_by_day = {
            day: bounds
            for day, *bounds in sales_df.groupBy("day")
            .agg(F.min("second"), F.max("second"))
            .collect()
        }
        if not ranges_by_day or is_batch_committed(table, batch_id):
            return
        existing_partitions = {
            partition
            for partition in table.latest().parts
            if partition // _LEVELS_PER_DAY in ranges_by_day
        }
        new_sales_df = _exclude_archived(
            sales_df,
            table.read(existing_partitions).filter(_build_range_filter(ranges_by_day)),
        )

        target_partitions = {
            day: next(
                partition
                for partition in count(day * _LEVELS_PER_DAY)
                if partition not in existing_partitions
            )
            for day in ranges_by_day
        }
        partitions_to_compact = [
            partition
            for day in ranges_by_day
            for partition in range(day * _LEVELS_PER_DAY, target_partitions[day])
        ]
        partition_map = F.map_from_arrays(
            F.lit(list(target_partitions)), F.lit(list(target_partitions.values()))
        ).cast("map<bigint, bigint>")
        merged_df = new_sales_df.unionByName(
            table.read(partitions_to_compact).drop("part")
        ).withColumn("part", partition_map[F.col("day")])
        sorted_df = table.gathered(merged_df).sortWithinPartitions("part", "second")
        table.commit(
            sorted_df,
            [*partitions_to_compact, *target_partitions.values()],
            batch_id=batch_id,
        )

    return [
        to.start(
            "archive", feed.select("file_no", "date", *_SALE_DEDUP_KEYS), append_batch
        )
    ]


def read_deduplicated_archive(
    spark: SparkSession, output: str, day: date | None = None
) -> DataFrame:
    """Read archived sales with a ``sale_day`` column, optionally for a single ``day``."""
    table = VersionedTable(spark, f"{output}/archive")
    first_partition = day and (day - date(1970, 1, 1)).days * _LEVELS_PER_DAY
    sales_df = table.read(
        day and range(first_partition, first_partition + _LEVELS_PER_DAY)
    )
    sale_day = F.coalesce(utc.day("date").cast("string"), F.lit(UNDATED))
    return sales_df.select("file_no", *CORE_COLUMNS, sale_day.alias("sale_day"))


def _archive_epoch_seconds() -> Column:
    synthetic_seconds = (
        F.pmod(F.xxhash64(*_SALE_DEDUP_KEYS), UNDATED_DAYS * utc.SECONDS_PER_DAY)
        + _FIRST_UNDATED_DAY * utc.SECONDS_PER_DAY
    )
    return F.coalesce(F.unix_seconds("date"), synthetic_seconds)


def _build_range_filter(ranges_by_day: dict[int, list[int]]) -> Column:
    """Build a predicate for row group pruning. All dated sales share one range to keep the predicate small."""
    undated_ranges = [
        bounds
        for day, bounds in ranges_by_day.items()
        if day < _FIRST_UNDATED_DAY + UNDATED_DAYS
    ]
    dated_bounds = [
        second
        for bounds in ranges_by_day.values()
        if bounds not in undated_ranges
        for second in bounds
    ]
    return reduce(
        or_,
        (
            F.col("second").between(min(bounds), max(bounds))
            for bounds in [*undated_ranges, dated_bounds]
            if bounds
        ),
    )


def _exclude_archived(sales_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*_SALE_DEDUP_KEYS).alias("sale")
    # An anti join alone would shuffle the archive for every batch. A semi join with a small batch filters it first.
    duplicates_df = archived_df.select(join_key).join(
        sales_df.select(join_key), "sale", "left_semi"
    )
    return (
        sales_df.select("*", join_key)
        .join(duplicates_df, "sale", "left_anti")
        .drop("sale")
    )
