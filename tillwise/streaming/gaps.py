"""Detect gaps in the feed's transaction id sequence, which may indicate missing sales.

The state stores the gaps rather than the seen ids. Each gap holds its bounding ids, ``below`` and
``above``, and their first arrival times. The initial state is a single gap spanning the whole id range.
New ids can only split, shrink or close gaps, so a batch rewrites only the affected partitions.
"""

from bisect import bisect_left
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.parsing import to_int64
from tillwise.operators.ordered import OrderedScan, running_max, running_sum
from tillwise.sources.scratch import materialize
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.runner import SinkConfig
from tillwise.streaming.sinks import overwrite_partitions

IDS_PER_PART = 10_000_000

# Ids are stored as decimals to allow sentinel bounds outside the 64-bit range.
_ID_TYPE = "decimal(20, 0)"
_OUT_OF_RANGE = Decimal(10**19)


def start_missing_sales(feed: DataFrame, to: SinkConfig) -> list[StreamingQuery]:
    """Maintain ``missing_sales``: the ranges of transaction ids missing between seen ids."""
    table = VersionedTable(feed.sparkSession, to.path("missing_sales"), part=_part())
    if not table.exists():
        null_timestamp = F.lit(None).cast("timestamp")
        initial_gap = (
            F.lit(-_OUT_OF_RANGE),
            null_timestamp,
            F.lit(_OUT_OF_RANGE),
            null_timestamp,
        )
        table.commit(
            feed.sparkSession.range(1)
            .select(*initial_gap)
            .toDF("below", "below_at", "above", "above_at")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = materialize(
            batch_df.groupBy("id").agg(F.min("arrived_at").alias("arrived_at"))
        )
        stored_partitions = table.latest().parts
        batch_partitions = table.parts_of(seen_ids.withColumnRenamed("id", "below"))
        # The last gap in the preceding stored partition may span any number of empty partitions.
        partitions = {
            *batch_partitions,
            *(
                stored_partitions[bisect_left(stored_partitions, p) - 1]
                for p in batch_partitions
            ),
        }
        overwrite_partitions(
            table,
            split_gaps_by_seen_ids(table.read(partitions), seen_ids),
            partitions,
            batch_id,
        )

    ids = feed.select(
        to_int64(F.col("transaction_id").cast("string")).cast(_ID_TYPE).alias("id"),
        "arrived_at",
    )
    return [
        to.start("missing_sales", ids.filter(F.col("id").isNotNull()), process_batch)
    ]


def read_missing_sales(spark: SparkSession, output: str) -> DataFrame:
    """Return each gap's first and last missing id, and ``open_since``: the later arrival time of its bounding ids."""
    gaps = VersionedTable(spark, f"{output}/missing_sales").read()
    return gaps.filter(
        (F.col("below") > -_OUT_OF_RANGE) & (F.col("above") < _OUT_OF_RANGE)
    ).select(
        (F.col("below") + 1).cast("bigint").alias("first_missing_id"),
        (F.col("above") - 1).cast("bigint").alias("last_missing_id"),
        F.greatest("below_at", "above_at").alias("open_since"),
    )


def split_gaps_by_seen_ids(gaps: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Split ``gaps`` at each seen ``id`` and return the ranges that are still missing."""
    boundaries = (
        seen_ids.withColumn("opens", F.lit(0))
        .union(gaps.select("below", "below_at", F.lit(1)))
        .union(gaps.select("above", "above_at", F.lit(-1)))
        .groupBy("id")
        .agg(F.min("arrived_at").alias("arrived_at"), F.sum("opens").alias("opens"))
    )
    scan = OrderedScan.of(boundaries, ["id"]).add(
        previous=running_max(F.struct("id", "arrived_at")).before_current_row(),
        open_gaps=running_sum("opens").before_current_row(),
    )
    is_gap_end = (F.col("open_gaps") > 0) & (F.col("id") - F.col("previous.id") > 1)
    return (
        scan.rows()
        .filter(is_gap_end)
        .select("previous.*", "id", "arrived_at")
        .toDF(*gaps.columns)
    )


def _part() -> Column:
    return F.floor(F.col("below") / IDS_PER_PART).cast("bigint")
