"""Test replaying a feed that originally arrived as many small files."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import assert_rows, parse_utc, table
from tillwise.schema import CORE_COLUMNS
from tillwise.session import temporary_settings
from tillwise.sources.csv import CSV_OPTIONS
from tillwise.sources.tables import TABLE_SCHEMAS
from tillwise.streaming import monitor
from tillwise.streaming.replay import Replay
from tillwise.streaming.runner import run_csv_stream_job

START_TIME = parse_utc("2025-01-01 10:00:00")


def create_recording_df(spark, quantities_by_file):
    """Build a recorded feed with one file arriving per second and one sale per listed quantity."""
    rows = [
        (
            i,
            START_TIME + timedelta(seconds=i),
            i,
            "soon",
            ' Tea, 12" ',
            None,
            2.5,
            quantity,
            None,
        )
        for i, quantities in enumerate(quantities_by_file)
        for quantity in quantities
    ]
    return table(spark, TABLE_SCHEMAS["tx_live"], rows)


def run(spark, replay, job):
    """Run a job on the remaining replay data and return the input directory and destination."""
    runs = []

    def process_available_files(input_dir, destination):
        runs.append((input_dir, destination))
        run_csv_stream_job(spark, job, input_dir, destination, files_per_batch=None)

    replay.run(process_available_files)
    return runs[-1]


def test_small_files_are_compacted_with_headers_and_preserve_arrival_times(spark):
    recording_df = create_recording_df(spark, [[10, 10]] * 100 + [[21]] * 5)
    input_dir, destination = run(
        spark, Replay(spark).stage_csv_files(recording_df), monitor.start_batch_alerts
    )
    assert_rows(
        monitor.read_batch_alerts(spark, destination.output),
        [(START_TIME + timedelta(seconds=100), 5, 105)],
    )

    sales_df = recording_df.select(*CORE_COLUMNS)
    reader = spark.read.options(
        **CSV_OPTIONS, comment="#", enforceSchema=False, recursiveFileLookup=True
    )
    replayed_df = reader.csv(input_dir, sales_df.schema)
    assert_rows(replayed_df, map(tuple, sales_df.collect()))
    assert len(replayed_df.inputFiles()) == 2


def test_restarts_log_each_file_once_and_checkpoint_only_compacted_files(
    spark, monkeypatch
):
    monkeypatch.setattr("tillwise.streaming.replay.ROWS_PER_PART", 50)
    replay = Replay(spark).stage_csv_files(
        create_recording_df(spark, [[1] * 120] + [[None]] * 70)
    )
    run(spark, replay, monitor.start_spike_log)
    _, destination = run(spark, replay, monitor.start_spike_log)

    names = [f"arrived{int(START_TIME.timestamp()) + i}_{i}.csv" for i in range(71)]
    expected = [
        (names[0], 120, 120, True, 0),
        *((names[i], 1, 0, False, int(i >= 35)) for i in range(1, 71)),
    ]
    assert_rows(monitor.read_spike_log(spark, destination.output), expected)
    source_log_df = spark.read.text(
        f"{destination.checkpoint}/batch_log/sources/0"
    ).filter("value LIKE '%path%'")
    assert 2 < source_log_df.count() <= 8


def test_long_recording_is_staged_by_many_small_tasks(spark, monkeypatch):
    monkeypatch.setattr("tillwise.streaming.replay.ROWS_PER_PART", 50)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        replay = Replay(spark).stage_csv_files(
            create_recording_df(spark, [[1, 1]] * 200)
        )
    input_dir, destination = run(spark, replay, monitor.start_spike_log)
    assert_rows(
        monitor.read_spike_log(spark, destination.output).select(
            "transactions", "total_qty"
        ),
        [(2, 2)] * 200,
    )

    sales_df = spark.read.text(input_dir, recursiveFileLookup=True).filter(
        F.col("value").contains("Tea")
    )
    rows_per_task = sales_df.groupBy(
        F.substring_index("_metadata.file_name", "-", 2)
    ).count()
    assert rows_per_task.agg(F.max("count")).first()[0] <= 2 * 50
