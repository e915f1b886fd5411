"""Aggregate product sales in sliding windows that close as event time advances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.functions.money import cents_to_euros, gross_cents
from tillwise.operators.ordered import OrderedScan, running_max
from tillwise.sources.scratch import broadcast_if_small, materialize
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.feed import filter_valid_event_time
from tillwise.streaming.runner import BatchHandler, SinkConfig
from tillwise.streaming.sinks import (
    make_additive_merge,
    is_batch_committed,
    read_log,
    make_upsert_merge,
    write_log,
)

WINDOW_SIZE = "1 minute"
WINDOW_SLIDE = "30 seconds"
ALLOWED_DELAY_SECONDS = 120
CUTOFF_COLUMNS = ("file_no", "file_name", "date", "product", "price", "quantity")

_KEYS = ("window_start", "window_end", "product")
_TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, product string, total_qty bigint, gross double"


def sale_window(size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> Column:
    """Assign each sale to its event-time windows, which are tumbling if ``slide`` equals ``size``."""
    return F.window("date", size, slide)


def with_window_bounds(rows: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``window_start`` (inclusive) and ``window_end`` (exclusive)."""
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return rows.select(*bounds, *(name for name in rows.columns if name != "window"))


def with_event_time(
    feed: DataFrame, delay: str = f"{ALLOWED_DELAY_SECONDS} seconds"
) -> DataFrame:
    """Set a watermark ``delay`` behind the latest valid event time, so Spark closes windows and drops late rows."""
    return filter_valid_event_time(feed).withWatermark("date", delay)


def aggregate_sliding_product_sales(
    sales_df: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """Aggregate units and revenue per window and product for a streaming or batch DataFrame."""
    return _with_revenue_in_euros(
        _aggregate_window_totals(
            sales_df.withColumn("window", sale_window(size, slide))
        )
    )


def start_sliding_sales(feed: DataFrame, to: SinkConfig) -> list[StreamingQuery]:
    """Start a query that upserts totals per window and product. Spark's watermark closes windows between batches."""
    store = _WindowStore(feed.sparkSession, to)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        prev_max_window_start = store.newest_second()
        max_window_start = updates_df.agg(
            F.greatest(F.max(F.unix_seconds("window_start")), prev_max_window_start)
        ).first()[0]
        if max_window_start is not None and not is_batch_committed(
            store.open, batch_id
        ):
            # Spark drops late rows using the previous batch's watermark, so only that watermark can finalize a window.
            watermark = prev_max_window_start - ALLOWED_DELAY_SECONDS
            store.advance(
                make_upsert_merge(_KEYS)(store.open.read(), updates_df),
                watermark,
                max_window_start,
                batch_id,
            )

    totals = _aggregate_window_totals(
        with_event_time(feed).withColumn("window", sale_window())
    )
    return [to.start("windows", totals, upsert_batch, mode="update")]


def start_cutoff_windows(
    feed: DataFrame, to: SinkConfig, delay: int = ALLOWED_DELAY_SECONDS
) -> list[StreamingQuery]:
    """Start a query that closes sliding windows using per-file cutoffs, regardless of how files are batched."""
    process_batch = make_cutoff_windows_sink(feed.sparkSession, to, delay)
    return [
        to.start(
            "windows",
            feed.select(*CUTOFF_COLUMNS),
            lambda batch_df, batch_id: process_batch(materialize(batch_df), batch_id),
        )
    ]


def make_cutoff_windows_sink(
    spark: SparkSession, to: SinkConfig, delay: int = ALLOWED_DELAY_SECONDS
) -> BatchHandler:
    """Return a sink that merges materialized batches of the feed's ``CUTOFF_COLUMNS`` into the stored windows.

    Spark's watermark advances only between batches, so which late rows it drops depends on batch
    boundaries. This sink uses a per-file cutoff instead: the maximum event time of all preceding files
    minus ``delay`` seconds. Files are ordered by number, then by name.
    """
    store = _WindowStore(spark, to)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(store.open, batch_id):
            return
        batch_df = filter_valid_event_time(batch_df)
        prev_max_event_time = store.newest_second()
        event_time_seconds = F.unix_seconds("date")
        time_range_exprs = (
            F.min(event_time_seconds).alias("oldest"),
            F.max(event_time_seconds).alias("newest"),
        )
        file_stats_df = batch_df.groupBy("file_no", "file_name").agg(*time_range_exprs)
        file_scan = OrderedScan.of(file_stats_df, ["file_no", "file_name"])
        max_event_time = (
            file_scan.rows()
            .agg(F.greatest(F.max("newest"), prev_max_event_time))
            .first()[0]
        )
        if max_event_time is None:
            return
        running_max_df = file_scan.add(
            newest_before=running_max("newest").before_current_row()
        ).rows()
        cutoff = F.col("cutoff")
        # A window ends after its events, so the cutoff only affects files with an event time before it.
        late_files_df = (
            running_max_df.withColumn(
                "cutoff", F.greatest("newest_before", prev_max_event_time) - delay
            )
            .filter(F.col("oldest") < cutoff)
            .select("file_name", "cutoff")
        )
        on_time_df = (
            batch_df.filter(F.col("file_name").isNotNull())
            .join(broadcast_if_small(late_files_df), "file_name", "left")
            .withColumn("window", sale_window())
            .filter(cutoff.isNull() | (F.unix_seconds("window.end") > cutoff))
        )
        windows_df = make_additive_merge(_KEYS)(
            store.open.read(), _aggregate_window_totals(on_time_df)
        )
        store.advance(
            windows_df, F.lit(max_event_time - delay), max_event_time, batch_id
        )

    return process_batch


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read both closed and open windows as of the last committed batch."""
    open_table = VersionedTable(spark, f"{output}/open_windows")
    commit = open_table.latest()
    closed_df = read_log(spark, f"{output}/closed_windows", _TOTALS_SCHEMA)
    closed_df = closed_df.filter(
        F.col("batch_id") <= commit.notes.get("batch_id", -1)
    ).drop("batch_id")
    return _with_revenue_in_euros(closed_df.unionByName(open_table.read(as_of=commit)))


class _WindowStore:
    """Stores closed windows in an append-only log, so each batch rewrites only open windows, however long the job runs."""

    def __init__(self, spark: SparkSession, to: SinkConfig):
        self.open = VersionedTable(spark, to.path("open_windows")).create_if_missing(
            StructType.fromDDL(_TOTALS_SCHEMA)
        )
        self._closed = to.path("closed_windows")

    def newest_second(self) -> Column:
        return F.lit(self.open.latest().notes.get("newest_second")).cast("bigint")

    def advance(
        self,
        windows_df: DataFrame,
        watermark: Column,
        newest_second: int,
        batch_id: int,
    ) -> None:
        """Close windows ending at or before ``watermark`` and commit the rest with ``newest_second`` as metadata."""
        windows_df = materialize(windows_df)
        is_closed = (F.unix_seconds("window_end") <= watermark).eqNullSafe(True)
        write_log(windows_df.filter(is_closed), self._closed, batch_id)
        self.open.commit(
            windows_df.filter(~is_closed),
            batch_id=batch_id,
            newest_second=newest_second,
        )


def _aggregate_window_totals(windowed_sales_df: DataFrame) -> DataFrame:
    agg_exprs = (
        F.sum("quantity").alias("total_qty"),
        F.sum(gross_cents()).alias("gross"),
    )
    return with_window_bounds(
        windowed_sales_df.groupBy("window", "product").agg(*agg_exprs)
    )


def _with_revenue_in_euros(totals: DataFrame) -> DataFrame:
    return totals.withColumn("total_revenue", cents_to_euros("gross")).drop("gross")
