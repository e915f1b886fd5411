"""Sessionize each client's purchases by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import utc
from tillwise.functions.money import cents_to_euros, gross_cents
from tillwise.sources.scratch import materialize
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.feed import filter_valid_event_time
from tillwise.streaming.runner import SinkConfig
from tillwise.streaming.sinks import is_batch_committed, open_time_partitioned_table

SESSION_GAP_SECONDS = 30 * utc.SECONDS_PER_MINUTE

_SUM_COLUMNS = ("transactions", "units", "gross")


def build_session_fragments(
    sales: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate each client's sales per tumbling window of ``gap`` seconds; sales in one window share a session.

    This is a plain aggregation, so even the most active client is reduced to a few rows per hour.
    """
    return (
        sales.groupBy("client_id", utc.epoch_period("date", gap).alias("slot"))
        .agg(
            F.min("date").alias("session_start"),
            F.max("date").alias("session_end"),
            F.count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            F.sum(gross_cents()).alias("gross"),
        )
        .drop("slot")
    )


def merge_sessions(fragments: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge a client's fragments or sessions that overlap or are at most ``gap`` seconds apart."""
    client_window = Window.partitionBy("client_id").orderBy("session_start")
    previous_expiry = (
        F.max(F.unix_seconds("session_end")).over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + gap
    )
    return (
        fragments.withColumn(
            "follows_pause", F.unix_seconds("session_start") > previous_expiry
        )
        .withColumn("session", F.count_if("follows_pause").over(client_window))
        .groupBy("client_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        .drop("session")
    )


def start_client_sessions(
    feed: DataFrame, to: SinkConfig, gap: int = SESSION_GAP_SECONDS
) -> list[StreamingQuery]:
    """Maintain ``sessions``, including open ones. Arbitrarily late rows can still extend or merge sessions.

    The table is partitioned by session end hour. A batch recomputes only the sessions close in time to
    a client's new sales, and rewrites only the partitions that lose or gain a session.
    """
    sales = (
        filter_valid_event_time(feed)
        .filter(F.col("client_id").isNotNull())
        .select("client_id", "date", "price", "quantity")
    )
    table = open_time_partitioned_table(
        build_session_fragments(sales, gap),
        to.path("sessions"),
        "session_end",
        utc.SECONDS_PER_HOUR,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            _merge_fragments(
                table,
                materialize(build_session_fragments(batch_df, gap)),
                gap,
                batch_id,
            )

    return [to.start("sessions", sales, process_batch)]


def read_client_sessions(spark: SparkSession, output: str) -> DataFrame:
    return (
        VersionedTable(spark, f"{output}/sessions")
        .read()
        .withColumn("revenue", cents_to_euros("gross"))
        .drop("gross")
    )


def _merge_fragments(
    table: VersionedTable, fragments: DataFrame, gap: int, batch_id: int
) -> None:
    start = F.unix_seconds("session_start")
    end = F.unix_seconds("session_end")
    lower_bound = fragments.agg(F.min(start) - gap).first()[0]
    if lower_bound is None:
        return
    client_bounds = fragments.groupBy(F.col("client_id").alias("buyer")).agg(
        (F.min(start) - gap).alias("reach_start"), (F.max(end) + gap).alias("reach_end")
    )
    overlaps_bounds = (
        (F.col("client_id") == F.col("buyer"))
        & (end >= F.col("reach_start"))
        & (start <= F.col("reach_end"))
    )

    recent_sessions = table.read(
        hour
        for hour in table.latest().parts
        if hour >= lower_bound // utc.SECONDS_PER_HOUR
    )
    candidates = materialize(
        recent_sessions.join(client_bounds, overlaps_bounds, "left_semi").unionByName(
            fragments
        )
    )
    # A merged session has the end time of one of its inputs, so it falls into one of their partitions.
    partitions = table.parts_of(candidates)
    sessions = (
        table.read(partitions)
        .join(client_bounds, overlaps_bounds, "left_anti")
        .unionByName(merge_sessions(candidates, gap))
    )
    table.commit(table.gathered(sessions), partitions, batch_id=batch_id)
