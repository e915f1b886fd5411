"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.streaming import (
    archive,
    gaps,
    monitor,
    rollups,
    sessions,
    surges,
    windows,
)


class StreamingJobSpec(NamedTuple):
    # Called with the feed, a sink config and, if ``table`` is set, that static table.
    start: Callable[..., list[StreamingQuery]]
    # Called with the SparkSession and the job's output directory.
    read: Callable[[SparkSession, str], DataFrame]
    table: str | None = None
    # Maximum files per micro-batch; None processes all new files.
    files_per_batch: int | None = None


STREAMING_JOBS = {
    "monitor": StreamingJobSpec(
        monitor.start_sales_monitor, monitor.read_rankings, files_per_batch=1
    ),
    "spike-log": StreamingJobSpec(monitor.start_spike_log, monitor.read_spike_log),
    "running-totals": StreamingJobSpec(
        monitor.start_running_totals, monitor.read_running_totals
    ),
    "batch-alerts": StreamingJobSpec(
        monitor.start_batch_alerts, monitor.read_batch_alerts
    ),
    "lifetime-totals": StreamingJobSpec(
        monitor.start_lifetime_totals, monitor.read_lifetime_totals, table="tx_history"
    ),
    "sliding-windows": StreamingJobSpec(
        windows.start_sliding_sales, windows.read_windows
    ),
    "cutoff-windows": StreamingJobSpec(
        windows.start_cutoff_windows, windows.read_windows
    ),
    "leaderboards": StreamingJobSpec(
        rollups.start_leaderboards, rollups.read_leaderboards
    ),
    "market-sales": StreamingJobSpec(
        rollups.start_sales_by_market,
        rollups.read_sales_by_market,
        table="client_profiles",
    ),
    "feed-delays": StreamingJobSpec(
        rollups.start_feed_delays, rollups.read_feed_delays
    ),
    "missing-sales": StreamingJobSpec(
        gaps.start_missing_sales, gaps.read_missing_sales
    ),
    "active-clients": StreamingJobSpec(
        rollups.start_active_clients, rollups.read_active_clients
    ),
    "surges": StreamingJobSpec(surges.start_product_surges, surges.read_surges),
    "learned-spikes": StreamingJobSpec(
        surges.start_learned_spikes, surges.read_surges, table="tx_history"
    ),
    "sessions": StreamingJobSpec(
        sessions.start_client_sessions, sessions.read_client_sessions
    ),
    "raw-archive": StreamingJobSpec(
        archive.start_raw_archive, archive.read_raw_archive, files_per_batch=1
    ),
    "archive": StreamingJobSpec(
        archive.start_deduplicated_archive, archive.read_deduplicated_archive
    ),
}
