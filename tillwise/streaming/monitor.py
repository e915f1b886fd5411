"""Live feed monitoring: per-file product rankings, spike alerts and running totals."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import utc
from tillwise.functions.columns import empty_as_null, sum_or_zero
from tillwise.functions.money import cents_to_euros, gross_cents
from tillwise.operators.ranking import largest_first
from tillwise.sources.scratch import materialize, working_tables
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.runner import SinkConfig, run_csv_stream_job
from tillwise.streaming.sinks import (
    make_additive_merge,
    is_batch_committed,
    merge_batch,
    read_log,
    read_logged_batch,
    overwrite_partitions,
    open_time_partitioned_table,
    write_log,
)
from tillwise.streaming.windows import CUTOFF_COLUMNS, make_cutoff_windows_sink

SPIKE_UNITS = 100
BATCH_SECONDS = 5
# Maximum log lines per message type, as a backlog can deliver thousands of files at once. All results are still stored.
SHOWN_LINES = 200

logger = logging.getLogger(__name__)

_RANKING_SCHEMA = "file_name string, position int, product string, qty bigint, revenue double, total_qty bigint, is_spike boolean"
_SPIKE_SCHEMA = (
    "file_name string, transactions bigint, total_qty bigint, is_spike boolean"
)


def rank_products_per_batch(
    sales: DataFrame, batch_col: str = "file_name", threshold: int = SPIKE_UNITS
) -> DataFrame:
    """Rank products by units within each batch, adding the batch's total units and spike flag.

    ``batch_col`` is the column that identifies a batch. Grouping by file rather than by Spark's
    micro-batch gives the same result when a backlog of files is read at once.
    """
    batch_window = Window.partitionBy(batch_col)
    return (
        sales.groupBy(batch_col, "product")
        .agg(
            F.sum("quantity").alias("qty"),
            cents_to_euros(F.sum(gross_cents())).alias("revenue"),
        )
        .select(
            batch_col,
            F.row_number()
            .over(batch_window.orderBy(*largest_first("qty", "product")))
            .alias("position"),
            "product",
            "qty",
            "revenue",
            F.coalesce(F.sum("qty").over(batch_window), F.lit(0)).alias("total_qty"),
        )
        .withColumn("is_spike", _is_spike(threshold))
    )


def detect_sales_spikes(
    sales: DataFrame, *batch_cols: str, threshold: int = SPIKE_UNITS
) -> DataFrame:
    """Count transactions and units per ``batch_cols``, or overall, and flag units strictly above the threshold."""
    totals = sales.groupBy(*batch_cols).agg(
        F.count("*").alias("transactions"), sum_or_zero("quantity").alias("total_qty")
    )
    return totals.withColumn("is_spike", _is_spike(threshold))


def compute_running_product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue per product. On a stream, the state is one row per product."""
    return sales.groupBy("product").agg(
        F.sum("quantity").alias("total_qty"),
        cents_to_euros(F.sum(gross_cents())).alias("total_revenue"),
    )


def run_sales_monitor(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    once: bool = False,
    files_per_batch: int | None = 1,
    threshold: int = SPIKE_UNITS,
) -> None:
    """Stream a directory of CSV files: maintain sliding windows, rank each file's products and alert on spikes."""
    job = partial(start_sales_monitor, threshold=threshold)
    run_csv_stream_job(
        spark, job, input_path, SinkConfig(output, checkpoint, once), files_per_batch
    )


def start_sales_monitor(
    feed: DataFrame, to: SinkConfig, threshold: int = SPIKE_UNITS
) -> list[StreamingQuery]:
    """Maintain sliding windows, and write and log per-file product ``rankings`` and spike ``alerts``."""
    update_windows = make_cutoff_windows_sink(feed.sparkSession, to)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(batch_df.sparkSession) as materialize_temp:
            sales = materialize_temp(batch_df)
            # Small files yield nearly as many ranking rows as sales, so rankings are materialized only in the log.
            rankings = rank_products_per_batch(sales, threshold=threshold)
            is_new_batch = write_log(
                rankings, to.path("rankings"), batch_id, source=sales
            )
            logged_rankings = read_logged_batch(
                batch_df.sparkSession, to.path("rankings"), rankings.schema, batch_id
            )
            if is_new_batch:
                log_rankings(logged_rankings)
            write_log(_get_file_alerts(logged_rankings), to.path("alerts"), batch_id)
            update_windows(sales, batch_id)

    return [to.start("monitor", feed.select(*CUTOFF_COLUMNS), process_batch)]


def log_rankings(rankings: DataFrame) -> None:
    """Log the output of ``rank_products_per_batch``, followed by an alert for each file flagged as a spike."""
    _log_rows(
        "%s: %s. %s, %s units",
        rankings.select("file_name", "position", "product", "qty"),
    )
    _log_rows("sales spike in %s: %s units", _get_file_alerts(rankings))


def read_rankings(spark: SparkSession, output: str) -> DataFrame:
    return read_log(spark, f"{output}/rankings", _RANKING_SCHEMA)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read a monitor's spike alerts. Batch-level alerts have a null ``file_name``."""
    return read_log(spark, f"{output}/alerts", "file_name string, total_qty bigint")


def start_spike_log(
    feed: DataFrame, to: SinkConfig, threshold: int = SPIKE_UNITS
) -> list[StreamingQuery]:
    """Write one row per file to ``batch_log``, with its total units and spike flag."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_log(
            materialize(
                detect_sales_spikes(batch_df, "file_name", threshold=threshold)
            ),
            to.path("batch_log"),
            batch_id,
        )

    return [to.start("batch_log", feed.select("file_name", "quantity"), process_batch)]


def read_spike_log(spark: SparkSession, output: str) -> DataFrame:
    return read_log(spark, f"{output}/batch_log", _SPIKE_SCHEMA)


def run_running_totals(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    once: bool = False,
    threshold: int = SPIKE_UNITS,
) -> None:
    """Stream a CSV directory, reading all new files per batch, to publish product totals and alert on spikes."""
    job = partial(start_running_totals, threshold=threshold)
    run_csv_stream_job(
        spark,
        job,
        input_path,
        SinkConfig(output, checkpoint, once),
        files_per_batch=None,
    )


def start_running_totals(
    feed: DataFrame, to: SinkConfig, threshold: int = SPIKE_UNITS
) -> list[StreamingQuery]:
    """Publish all products' ``totals`` after each batch, and log ``alerts`` for batches above the threshold."""

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        spikes = materialize(
            detect_sales_spikes(batch_df, threshold=threshold)
            .filter("is_spike")
            .select("total_qty")
        )
        if write_log(spikes, to.path("alerts"), batch_id):
            _log_rows(
                "sales spike in batch %s: %s units",
                spikes.select(F.lit(batch_id), "total_qty"),
            )

    return [
        _start_totals_query(feed, to),
        to.start("alerts", feed.select("quantity"), write_alerts),
    ]


def start_batch_alerts(
    feed: DataFrame, to: SinkConfig, threshold: int = SPIKE_UNITS
) -> list[StreamingQuery]:
    """Publish all products' ``totals``, and maintain ``batch_alerts`` over 5-second tumbling windows.

    Windows are based on file arrival time, so alerts do not depend on micro-batch boundaries. A file
    that is read after the rest of its window can create, update or retract that window's alert.
    """

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        batch_start = F.timestamp_seconds(
            utc.epoch_period("arrived_at", BATCH_SECONDS) * BATCH_SECONDS
        )
        return sales.groupBy(
            batch_start.alias("batch_start"), "file_name", "product"
        ).agg(F.sum("quantity").alias("qty"))

    def find_spikes(units: DataFrame) -> DataFrame:
        agg_exprs = (
            F.count_distinct("file_name").alias("files"),
            F.sum("qty").alias("total_qty"),
        )
        return units.groupBy("batch_start").agg(*agg_exprs).filter(_is_spike(threshold))

    units_table = open_time_partitioned_table(
        aggregate_sales(feed), to.path("batch_units"), "batch_start"
    )
    alerts_table = open_time_partitioned_table(
        find_spikes(units_table.read(parts=[])), to.path("batch_alerts"), "batch_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(aggregate_sales(batch_df))
        partitions = merge_batch(
            units_table,
            batch_totals,
            batch_id,
            make_additive_merge(["batch_start", "file_name", "product"]),
        )
        overwrite_partitions(
            alerts_table,
            find_spikes(units_table.read(partitions)),
            partitions,
            batch_id,
        )

        affected_units = units_table.read(partitions).join(
            batch_totals, "batch_start", "left_semi"
        )
        batch_label = utc.format_timestamp("batch_start")
        position = F.row_number().over(
            Window.partitionBy("batch_start").orderBy(*largest_first("qty", "product"))
        )
        product_totals = affected_units.groupBy("batch_start", "product").agg(
            F.sum("qty").alias("qty")
        )
        _log_rows(
            "%s: %s. %s, %s units",
            product_totals.select(batch_label, position, "product", "qty"),
        )
        _log_rows(
            "sales spike at %s: %s units",
            find_spikes(affected_units).select(batch_label, "total_qty"),
        )

    sales = feed.select("arrived_at", "file_name", "product", "quantity")
    return [
        _start_totals_query(feed, to),
        to.start("batch_alerts", sales, process_batch),
    ]


def read_batch_alerts(spark: SparkSession, output: str) -> DataFrame:
    return VersionedTable(spark, f"{output}/batch_alerts").read()


def read_running_totals(spark: SparkSession, output: str) -> DataFrame:
    return VersionedTable(spark, f"{output}/totals").read()


def start_lifetime_totals(
    feed: DataFrame, to: SinkConfig, history: DataFrame
) -> list[StreamingQuery]:
    """Maintain ``lifetime_totals`` per product from the feed, seeded from ``history`` on the first start only."""
    table = VersionedTable(feed.sparkSession, to.path("lifetime_totals"))
    if not table.exists():
        table.commit(_aggregate_side_totals(history, "history", other="live"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            totals = make_additive_merge(["product"])(
                table.read(), _aggregate_side_totals(batch_df, "live", other="history")
            )
            table.commit(totals, batch_id=batch_id)

    return [
        to.start(
            "lifetime_totals",
            feed.select("product", "price", "quantity"),
            process_batch,
        )
    ]


def read_lifetime_totals(spark: SparkSession, output: str) -> DataFrame:
    totals = VersionedTable(spark, f"{output}/lifetime_totals").read()
    return totals.select(
        "product",
        "history_units",
        "live_units",
        (F.col("history_units") + F.col("live_units")).alias("total_units"),
        cents_to_euros("history_gross").alias("history_revenue"),
        cents_to_euros("live_gross").alias("live_revenue"),
        cents_to_euros(F.col("history_gross") + F.col("live_gross")).alias(
            "total_revenue"
        ),
    )


def _start_totals_query(feed: DataFrame, to: SinkConfig) -> StreamingQuery:
    totals = compute_running_product_totals(feed)
    table = VersionedTable(feed.sparkSession, to.path("totals")).create_if_missing(
        totals.schema
    )

    def commit_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        table.commit(snapshot, batch_id=batch_id)

    return to.start("totals", totals, commit_snapshot, mode="complete")


def _get_file_alerts(rankings: DataFrame) -> DataFrame:
    return rankings.filter(F.col("is_spike") & (F.col("position") == 1)).select(
        "file_name", "total_qty"
    )


def _log_rows(line: str, rows: DataFrame) -> None:
    """Log up to ``SHOWN_LINES`` rows, sorted by the first two columns. Runs no Spark job if INFO is disabled."""
    if logger.isEnabledFor(logging.INFO):
        first_rows = rows.orderBy(1, 2).take(SHOWN_LINES + 1)
        for row in first_rows[:SHOWN_LINES]:
            logger.info(line, *row)
        if len(first_rows) > SHOWN_LINES:
            logger.info("... and more in the stored output")


def _is_spike(threshold: int) -> Column:
    return F.col("total_qty") > threshold


def _aggregate_side_totals(sales: DataFrame, side: str, other: str) -> DataFrame:
    return sales.groupBy(empty_as_null("product").alias("product")).agg(
        sum_or_zero("quantity").alias(f"{side}_units"),
        sum_or_zero(gross_cents()).alias(f"{side}_gross"),
        F.lit(0).cast("bigint").alias(f"{other}_units"),
        F.lit(0.0).alias(f"{other}_gross"),
    )
