"""Streaming jobs run against the recorded feed. Each returns its final persisted output.

A replay delivers the recording in incremental loads and restarts the job from its checkpoint for each load.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.parsing import to_time
from tillwise.plans.sql_parts import (
    CSV_CELLS,
    FEED_CTE,
    GROSS,
    REVENUE,
    UNITS,
    integer,
    money,
    number,
    time,
)
from tillwise.sources.tables import read_history, read_table
from tillwise.streaming import (
    archive,
    gaps,
    monitor,
    rollups,
    sessions,
    surges,
    windows,
)
from tillwise.streaming.feed import (
    extract_file_number,
    read_recorded_stream,
    recording_to_feed,
)
from tillwise.streaming.replay import Replay
from tillwise.streaming.runner import FeedJob, run_csv_stream_job, run_queries


def live_sales_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's files, maintain sliding windows and spike alerts, and return per-file product rankings."""
    replay = Replay(spark).stage_csv_files(_read_recorded_feed(spark, data_dir))
    output_dir = replay.run(
        lambda input_dir, sink: monitor.run_sales_monitor(
            spark,
            input_dir,
            sink.output,
            sink.checkpoint,
            once=True,
            files_per_batch=None,
        )
    )
    return _with_file_number(monitor.read_rankings(spark, output_dir))


LIVE_SALES_MONITOR_SQL = f"""
WITH {FEED_CTE}
SELECT file_no, row_number() OVER (PARTITION BY file_no ORDER BY qty DESC, product)::INTEGER AS position,
       product, qty, revenue, coalesce(sum(qty) OVER (PARTITION BY file_no), 0)::BIGINT AS total_qty,
       total_qty > 100 AS is_spike
FROM (SELECT file_no, product, {UNITS} AS qty, {REVENUE} AS revenue FROM feed GROUP BY ALL)"""


def live_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative units and revenue per product since the start of the feed."""
    replay = Replay(spark).stage_csv_loads(_read_recorded_feed(spark, data_dir))
    output_dir = replay.run(
        lambda input_dir, sink: monitor.run_running_totals(
            spark, input_dir, sink.output, sink.checkpoint, once=True
        )
    )
    return monitor.read_running_totals(spark, output_dir)


LIVE_RUNNING_TOTALS_SQL = f"""
WITH {FEED_CTE} SELECT product, {UNITS} AS total_qty, {REVENUE} AS total_revenue FROM feed GROUP BY product"""


def live_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spike alerts that accompany the running totals, batching files by five-second arrival window."""
    replay = Replay(spark).stage_csv_files(_read_recorded_feed(spark, data_dir))
    return monitor.read_batch_alerts(
        spark, _run_csv_replay(spark, replay, monitor.start_batch_alerts)
    )


LIVE_BATCH_ALERTS_SQL = f"""
WITH {FEED_CTE}
SELECT time_bucket(INTERVAL 5 SECOND, landed) AS batch_start, count(*) AS files, sum(units)::BIGINT AS total_qty
FROM (SELECT min(arrived_at) AS landed, {UNITS} AS units FROM feed GROUP BY file_no)
GROUP BY 1 HAVING total_qty > 100"""


def live_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spike log after three runs sharing a checkpoint: initial files, remaining files and no new input."""
    replay = Replay(spark).stage_csv_files(_read_recorded_feed(spark, data_dir))
    _run_csv_replay(spark, replay, monitor.start_spike_log)
    return _with_file_number(
        monitor.read_spike_log(
            spark, _run_csv_replay(spark, replay, monitor.start_spike_log)
        )
    )


LIVE_MONITOR_RESTART_SQL = f"""
SELECT file_no, count(*) AS transactions, coalesce({UNITS}, 0) AS total_qty, total_qty > 100 AS is_spike
FROM tx_live GROUP BY file_no"""


def history_plus_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product totals across the transaction history and the live feed."""
    job = partial(monitor.start_lifetime_totals, history=read_history(spark, data_dir))
    return monitor.read_lifetime_totals(
        spark, _run_parquet_replay(spark, data_dir, job)
    )


HISTORY_PLUS_LIVE_TOTALS_SQL = f"""
SELECT nullif(product, '') AS product,
       coalesce(sum(quantity) FILTER (NOT live), 0)::BIGINT AS history_units,
       coalesce(sum(quantity) FILTER (live), 0)::BIGINT AS live_units, coalesce({UNITS}, 0) AS total_units,
       coalesce({money(f"sum({GROSS}) FILTER (NOT live)")}, 0) AS history_revenue,
       coalesce({money(f"sum({GROSS}) FILTER (live)")}, 0) AS live_revenue, coalesce({REVENUE}, 0) AS total_revenue
FROM (
    SELECT product, price, quantity, false AS live FROM tx_history
    UNION ALL SELECT product, price, quantity, true FROM tx_live)
GROUP BY 1"""


def stream_read_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming CSV exports to a typed table, converting malformed values to null."""
    replay = Replay(spark).stage_text_files(
        read_table(spark, data_dir, "tx_export_lines"), headed=True
    )
    return archive.read_raw_archive(
        spark, _run_csv_replay(spark, replay, archive.start_raw_archive)
    )


STREAM_READ_CSV_DROPS_SQL = f"""
SELECT file_name, c[1] AS transaction_id, {time("trim(c[2], ' ' || chr(9))")} AS date, c[3] AS product,
       c[4] AS category, {number("trim(c[5], ' ' || chr(9))")} AS price, {integer("c[6]")} AS quantity,
       c[7] AS client_id
FROM (
    SELECT *, [nullif(cell, '') FOR cell IN {CSV_CELLS}] AS c
    FROM tx_export_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))
WHERE trim(line, ' ') <> ''"""


def stream_sliding_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue per product over sliding windows, replaying the feed in event-time order."""
    output_dir = _run_parquet_replay(
        spark,
        data_dir,
        windows.start_sliding_sales,
        order=F.unix_seconds(to_time("date")),
    )
    return windows.read_windows(spark, output_dir)


STREAM_SLIDING_PRODUCT_SALES_SQL = f"""
WITH {FEED_CTE}
SELECT window_start, window_end, product, {UNITS} AS total_qty, {REVENUE} AS total_revenue FROM windowed GROUP BY ALL"""


def sliding_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window product sales as a batch over the recorded feed, to backfill without a replay."""
    return windows.aggregate_sliding_product_sales(
        recording_to_feed(_read_recorded_feed(spark, data_dir))
    )


SLIDING_PRODUCT_SALES_SQL = STREAM_SLIDING_PRODUCT_SALES_SQL


def stream_windows_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sliding-window product sales in arrival order, excluding late rows from closed windows."""
    return windows.read_windows(
        spark, _run_parquet_replay(spark, data_dir, windows.start_cutoff_windows)
    )


STREAM_WINDOWS_LATE_CUTOFF_SQL = f"""
WITH {FEED_CTE}, cutoffs AS (
    SELECT file_no, max(max(date)) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 2 MINUTE AS cutoff
    FROM feed GROUP BY file_no
)
SELECT window_start, window_end, product, {UNITS} AS total_qty, {REVENUE} AS total_revenue
FROM windowed JOIN cutoffs USING (file_no) WHERE cutoff IS NULL OR window_end > cutoff GROUP BY ALL"""


def stream_window_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold in each sliding window."""
    return rollups.read_leaderboards(
        spark, _run_parquet_replay(spark, data_dir, rollups.start_leaderboards)
    )


STREAM_WINDOW_TOP_PRODUCTS_SQL = f"""
WITH {FEED_CTE}
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY total_qty DESC, product)::INTEGER AS position,
       product, total_qty
FROM (
    SELECT window_start, product, {UNITS} AS total_qty
    FROM windowed WHERE quantity IS NOT NULL AND product IS NOT NULL GROUP BY ALL)
QUALIFY position <= 5"""


def stream_product_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for products whose units per minute far exceed their trailing ten-minute average."""
    return surges.read_surges(
        spark, _run_parquet_replay(spark, data_dir, surges.start_product_surges)
    )


STREAM_PRODUCT_SURGES_SQL = f"""
WITH {FEED_CTE}, minutes AS (
    SELECT date_trunc('minute', date) AS minute_start, product, {UNITS} AS units
    FROM feed WHERE date IS NOT NULL AND quantity > 0 AND product IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(sum(e.units), 0) / 10 AS baseline
FROM minutes m
LEFT JOIN minutes e ON e.product = m.product
    AND e.minute_start BETWEEN m.minute_start - INTERVAL 10 MINUTE AND m.minute_start - INTERVAL 1 MINUTE
WHERE m.units >= 20
GROUP BY m.minute_start, m.product, m.units HAVING 10 * m.units > 5 * coalesce(sum(e.units), 0)"""


def stream_learned_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for products selling above a threshold learned from their historical share and feed volume."""
    job = partial(surges.start_learned_spikes, history=read_history(spark, data_dir))
    return surges.read_surges(spark, _run_parquet_replay(spark, data_dir, job))


def stream_sales_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live sales with client profiles and aggregate by minute, country and segment."""
    job = partial(
        rollups.start_sales_by_market,
        profiles=read_table(spark, data_dir, "client_profiles"),
    )
    return rollups.read_sales_by_market(
        spark, _run_parquet_replay(spark, data_dir, job)
    )


STREAM_SALES_BY_MARKET_SQL = f"""
WITH {FEED_CTE}
SELECT date_trunc('minute', date) AS minute_start, coalesce(country, 'Unknown') AS country,
       coalesce(client_segment, 'standard') AS client_segment, count(*) AS transactions, {UNITS} AS units,
       {REVENUE} AS revenue
FROM feed LEFT JOIN client_profiles USING (client_id) WHERE date IS NOT NULL GROUP BY 1, 2, 3"""


def stream_deduplicated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed by day, deduplicating redelivered sales."""
    output_dir = _run_parquet_replay(
        spark, data_dir, archive.start_deduplicated_archive
    )
    return archive.read_deduplicated_archive(spark, output_dir).drop("sale_day")


STREAM_DEDUPLICATED_ARCHIVE_SQL = f"""
WITH {FEED_CTE}
SELECT min(file_no) AS file_no, transaction_id, date, product, category, price, quantity, client_id
FROM feed GROUP BY transaction_id, date, date_text, product, category, price, quantity, client_id"""


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's live purchases into shopping sessions."""
    return sessions.read_client_sessions(
        spark, _run_parquet_replay(spark, data_dir, sessions.start_client_sessions)
    )


STREAM_CLIENT_SESSIONS_SQL = f"""
WITH {FEED_CTE}, marked AS (
    SELECT *, date > lag(date) OVER (PARTITION BY client_id ORDER BY date) + INTERVAL 30 MINUTE AS follows_pause
    FROM feed WHERE date IS NOT NULL AND client_id IS NOT NULL
)
SELECT client_id, min(date) AS session_start, max(date) AS session_end, count(*) AS transactions,
       {UNITS} AS units, {REVENUE} AS revenue
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY client_id ORDER BY date) AS session FROM marked)
GROUP BY client_id, session"""


def stream_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per arrival minute that have no event time or exceed the windows' allowed lateness."""
    return rollups.read_feed_delays(
        spark, _run_parquet_replay(spark, data_dir, rollups.start_feed_delays)
    )


STREAM_FEED_DELAYS_SQL = f"""
WITH {FEED_CTE}
SELECT date_trunc('minute', arrived_at) AS arrival_minute, count(*) AS transactions,
       count(*) FILTER (date IS NULL) AS undated, count(*) FILTER (delay > 120) AS late,
       coalesce(sum(quantity) FILTER (delay > 120), 0)::BIGINT AS late_units, max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('second', date, date_trunc('second', arrived_at)) AS delay FROM feed) GROUP BY 1"""


def stream_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the feed's transaction ID sequence to identify potentially missing sales."""
    return gaps.read_missing_sales(
        spark, _run_parquet_replay(spark, data_dir, gaps.start_missing_sales)
    )


STREAM_MISSING_SALES_SQL = f"""
WITH {FEED_CTE}, neighbours AS (
    SELECT lag(transaction_id) OVER ids AS below, transaction_id AS above,
           greatest(lag(min(arrived_at)) OVER ids, min(arrived_at)) AS open_since
    FROM feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id WINDOW ids AS (ORDER BY transaction_id)
)
SELECT below + 1 AS first_missing_id, above - 1 AS last_missing_id, open_since
FROM neighbours WHERE below + 1 < above"""


def stream_approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active clients in each sliding window."""
    return rollups.read_active_clients(
        spark, _run_parquet_replay(spark, data_dir, rollups.start_active_clients)
    )


def _read_recorded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_live")


def _run_parquet_replay(
    spark: SparkSession, data_dir: str, job: FeedJob, order: Column | None = None
) -> str:
    """Replay the feed from Parquet, in arrival order unless ``order`` is given."""
    replay = Replay(spark).stage_recording(
        _read_recorded_feed(spark, data_dir),
        F.col("file_no") if order is None else order,
    )
    return replay.run(
        lambda input_dir, sink: run_queries(
            spark, lambda: job(read_recorded_stream(spark, input_dir), sink)
        )
    )


def _run_csv_replay(spark: SparkSession, replay: Replay, job: FeedJob) -> str:
    """Replay staged CSV files. They form a backlog, so each micro-batch reads all available files."""
    return replay.run(
        lambda input_dir, sink: run_csv_stream_job(
            spark, job, input_dir, sink, files_per_batch=None
        )
    )


def _with_file_number(log_df: DataFrame) -> DataFrame:
    """Replace ``file_name`` and ``batch_id`` with ``file_no``, which a replay encodes in each file name."""
    return log_df.select(extract_file_number("file_name").alias("file_no"), "*").drop(
        "file_name", "batch_id"
    )
