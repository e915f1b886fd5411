"""Tests for streaming jobs on handwritten input files: late data, restarts and batch replay."""

import gzip
import logging
import os
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import CORE_HEADER
from tests.support import (
    assert_rows,
    parse_utc,
    get_file_mtimes,
    history,
    collect_rows,
    table,
    write_file,
)
from tillwise.session import temporary_settings
from tillwise.sources.tables import TABLE_SCHEMAS
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming import archive, gaps, monitor, windows
from tillwise.streaming.catalog import STREAMING_JOBS
from tillwise.streaming.feed import extract_file_number, read_transaction_stream
from tillwise.streaming.refresh import (
    read_loaded_files,
    read_monthly_totals,
    refresh_monthly_totals,
)
from tillwise.streaming.runner import (
    SinkConfig,
    run_csv_stream_job,
    run_queries,
    start_sink,
)

DAY = "2025-01-01"


class SalesStreamSource:
    """A streaming source directory for test files of ``(time, product, units)`` sales at 2 euros per unit."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.checkpoint = base_dir / "checkpoint"
        self.files = 0

    @property
    def destination(self) -> SinkConfig:
        return SinkConfig(str(self.output), str(self.checkpoint), available_now=True)

    def drop(self, *sales: tuple[str, str, int], day: str = DAY) -> None:
        self.drop_lines(
            *(
                f"1,{day} {time},{product},Misc,2,{units},7"
                for time, product, units in sales
            )
        )

    def drop_lines(self, *lines: str) -> None:
        staging_path = write_file(self.inbox / ".draft", [CORE_HEADER, *lines])
        arrival_time = parse_utc(f"{DAY} 10:03:00").timestamp() + self.files
        os.utime(staging_path, (arrival_time, arrival_time))
        os.rename(staging_path, self.inbox / f"sales_{self.files}.csv")
        self.files += 1

    def run(self, job: str, files_per_batch: int | None = 1):
        spec = STREAMING_JOBS[job]
        tables = {
            "tx_history": history(
                self.spark,
                [
                    {
                        "product": "Book",
                        "price": 1.0,
                        "quantity": 5,
                        "date": parse_utc(DAY),
                    }
                ],
            ),
            "client_profiles": table(
                self.spark,
                TABLE_SCHEMAS["client_profiles"],
                [(7, "premium", None, None)],
            ),
        }

        def start(stream_df, sink):
            return (
                spec.start(stream_df, sink, tables[spec.table])
                if spec.table
                else spec.start(stream_df, sink)
            )

        run_csv_stream_job(
            self.spark, start, str(self.inbox), self.destination, files_per_batch
        )
        return spec.read(self.spark, str(self.output))

    def lose_last_commits(self) -> None:
        """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
        for commits_dir in self.checkpoint.glob("*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)


@pytest.fixture
def shop(spark, tmp_path):
    return SalesStreamSource(spark, tmp_path)


def parse_time_of_day(time: str):
    return parse_utc(f"{DAY} {time}")


def write_morning_files(source: SalesStreamSource) -> None:
    """Write four files: exactly 100 units, 101 units advancing event time to 10:05, no rows, and late rows."""
    source.drop(("10:00:10", "Phone", 60), ("10:00:40", "Book", 40))
    source.drop(("10:00:45", "Phone", 1), ("10:05:00", "Book", 100))
    source.drop()
    source.drop(("10:00:20", "Phone", 7), ("10:02:45", "Phone", 2))


# The first late row is dropped from both of its windows; the second is dropped from only one.
MORNING_WINDOWS = [
    (
        parse_time_of_day(start),
        parse_time_of_day(start) + timedelta(minutes=1),
        product,
        units,
        2 * units,
    )
    for start, product, units in [
        ("09:59:30", "Phone", 60),
        ("10:00:00", "Phone", 61),
        ("10:00:00", "Book", 40),
        ("10:00:30", "Phone", 1),
        ("10:00:30", "Book", 40),
        ("10:02:30", "Phone", 2),
        ("10:04:30", "Book", 100),
        ("10:05:00", "Book", 100),
    ]
]


def test_monitor_writes_rankings_alerts_and_windows(spark, shop, caplog):
    caplog.set_level(logging.INFO, "tillwise")
    write_morning_files(shop)
    assert_rows(
        shop.run("monitor"),
        [
            ("sales_0.csv", 1, "Phone", 60, 120, 100, False, 0),
            ("sales_0.csv", 2, "Book", 40, 80, 100, False, 0),
            ("sales_1.csv", 1, "Book", 100, 200, 101, True, 1),
            ("sales_1.csv", 2, "Phone", 1, 2, 101, True, 1),
            ("sales_3.csv", 1, "Phone", 9, 18, 9, False, 3),
        ],
    )
    assert collect_rows(monitor.read_alerts(spark, str(shop.output))) == [
        ("sales_1.csv", 101, 1)
    ]
    assert_rows(windows.read_windows(spark, str(shop.output)), MORNING_WINDOWS)
    assert not (shop.output / "rankings" / "batch_id=2").exists()
    assert caplog.messages[2:5] == [
        "sales_1.csv: 1. Book, 100 units",
        "sales_1.csv: 2. Phone, 1 units",
        "sales spike in sales_1.csv: 101 units",
    ]


def test_bundled_files_have_separate_rankings_alerts_and_cutoffs(spark, shop, tmp_path):
    upstream = SalesStreamSource(spark, tmp_path / "till")
    write_morning_files(upstream)
    files = sorted(upstream.inbox.iterdir(), reverse=True)
    bundle = (
        CORE_HEADER
        + "\n"
        + "".join(
            file.read_text().replace(CORE_HEADER, f"# {file.name}") for file in files
        )
    )
    (shop.inbox / "bundle=morning").mkdir(parents=True)
    (shop.inbox / "bundle=morning" / "sales.csv.gz").write_bytes(
        gzip.compress(bundle.encode())
    )
    # The malformed line is synthetic test data. Outside a bundle it is parsed as a row, not a file marker.
    write_file(shop.inbox / "sales_4.csv", [CORE_HEADER, "# sales_5.csv"])

    small_chunk_conf = {
        "spark.sql.files.maxPartitionBytes": 50,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    }
    with temporary_settings(spark, small_chunk_conf):
        rankings_df = shop.run("monitor", files_per_batch=None)
    assert_rows(
        rankings_df.select("file_name", "position", "product", "qty"),
        [
            ("sales_0.csv", 1, "Phone", 60),
            ("sales_0.csv", 2, "Book", 40),
            ("sales_1.csv", 1, "Book", 100),
            ("sales_1.csv", 2, "Phone", 1),
            ("sales_3.csv", 1, "Phone", 9),
            ("sales_4.csv", 1, None, None),
        ],
    )
    assert collect_rows(monitor.read_alerts(spark, str(shop.output))) == [
        ("sales_1.csv", 101, 0)
    ]
    assert_rows(windows.read_windows(spark, str(shop.output)), MORNING_WINDOWS)


def test_cutoff_join_includes_only_files_with_late_rows(spark, shop, monkeypatch):
    joined_files = []

    def broadcast_spy(df):
        joined_files.extend(collect_rows(df.select("file_name")))
        return df

    monkeypatch.setattr(windows, "broadcast_if_small", broadcast_spy)
    write_morning_files(shop)
    shop.run("monitor", files_per_batch=None)
    assert joined_files == [("sales_3.csv",)]
    assert_rows(windows.read_windows(spark, str(shop.output)), MORNING_WINDOWS)


def test_failed_alert_write_is_retried_on_restart(spark, shop, monkeypatch):
    original_write_log = monitor.write_log

    def fail_on_alerts(df, path, *args, **kwargs):
        if path.endswith("alerts"):
            raise OSError("disk full")
        return original_write_log(df, path, *args, **kwargs)

    write_morning_files(shop)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(monitor, "write_log", fail_on_alerts)
        shop.run("monitor", files_per_batch=None)
    assert shop.run("monitor", files_per_batch=None).count() == 5
    assert collect_rows(monitor.read_alerts(spark, str(shop.output))) == [
        ("sales_1.csv", 101, 0)
    ]
    assert_rows(windows.read_windows(spark, str(shop.output)), MORNING_WINDOWS)


def test_watermark_windows_match_cutoff_windows_with_one_file_per_batch(shop):
    write_morning_files(shop)
    assert_rows(shop.run("sliding-windows"), MORNING_WINDOWS)


@pytest.mark.parametrize("job", ["sliding-windows", "cutoff-windows"])
def test_rows_written_per_batch_are_bounded(spark, shop, job):
    for minute in range(0, 30, 5):
        shop.drop(*((f"10:{minute:02d}:00", product, 1) for product in "abc"))
    assert shop.run(job).count() == 36
    written_df = spark.read.parquet(
        str(shop.output / "open_windows" / "data"), recursiveFileLookup=True
    )
    assert written_df.count() <= 6 * 12
    assert (
        spark.read.parquet(str(shop.output / "closed_windows"))
        .groupBy("batch_id")
        .count()
        .first()["count"]
        == 6
    )


def test_window_still_accepted_by_watermark_is_not_duplicated(shop):
    for time in ("10:00:00", "10:30:00", "10:00:00", "10:00:00"):
        shop.drop((time, "Tea", 1))
    assert shop.run("sliding-windows").count() == 4


def test_spike_alerts_aggregate_files_by_arrival_window(shop, caplog):
    caplog.set_level(logging.INFO, "tillwise")
    # One file arrives per second, so each five-second arrival window holds five files.
    for units in [20] * 5 + [20, 20, 20, 20, 21] + [150]:
        shop.drop(("soon", "Tea", units))
    assert_rows(
        shop.run("batch-alerts", 7),
        [
            (parse_time_of_day("10:03:05"), 5, 101),
            (parse_time_of_day("10:03:10"), 1, 150),
        ],
    )
    assert {
        f"{DAY} 10:03:00: 1. Tea, 100 units",
        f"sales spike at {DAY} 10:03:05: 101 units",
    } <= set(caplog.messages)
    shop.drop(("10:00:00", "", -50))
    assert_rows(shop.run("batch-alerts"), [(parse_time_of_day("10:03:05"), 5, 101)])


def test_late_ids_split_shorten_and_close_gaps(shop, monkeypatch):
    monkeypatch.setattr(gaps, "IDS_PER_PART", 10)
    shop.drop_lines("1", "3", "50", "51", "60", "guest", ",")
    assert_rows(
        shop.run("missing-sales").drop("open_since"), [(2, 2), (4, 49), (52, 59)]
    )
    shop.drop_lines("2", "3", "4", "25", "51", "60", str(2**63 - 1), str(-(2**63)))
    first = parse_time_of_day("10:03:00")
    second = parse_time_of_day("10:03:01")
    expected = [
        (1 - 2**63, 0, second),
        (5, 24, second),
        (26, 49, second),
        (52, 59, first),
        (61, 2**63 - 2, second),
    ]
    assert_rows(shop.run("missing-sales"), expected)


def test_running_totals_include_late_rows_and_alert_per_batch(spark, shop):
    write_morning_files(shop)
    assert_rows(
        shop.run("running-totals", files_per_batch=None),
        [("Book", 140, 280), ("Phone", 70, 140)],
    )
    assert collect_rows(monitor.read_alerts(spark, str(shop.output))) == [
        (None, 210, 0)
    ]


@pytest.mark.parametrize("files_per_batch", [1, 3, None])
def test_cutoffs_are_independent_of_batch_size_and_evict_closed_windows(
    spark, shop, files_per_batch
):
    write_morning_files(shop)
    shop.run("monitor", files_per_batch)
    assert_rows(windows.read_windows(spark, str(shop.output)), MORNING_WINDOWS)
    state_df = VersionedTable(spark, str(shop.output / "open_windows")).read()
    assert_rows(
        state_df.select("window_start"),
        [
            (parse_time_of_day("10:02:30"),),
            (parse_time_of_day("10:04:30"),),
            (parse_time_of_day("10:05:00"),),
        ],
    )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_batch_replay_is_idempotent_and_idle_restart_writes_nothing(shop, job):
    shop.drop(("10:00:10", "Phone", 60), ("10:00:40", "Book", 1))
    shop.drop_lines(f"1,{DAY} 10:00:15,Phone,Misc,2,150,7", "3,soon,Book,Misc,2,2,7")
    expected = collect_rows(shop.run(job))
    assert expected

    shop.lose_last_commits()
    assert_rows(shop.run(job), expected)

    mtimes_before = get_file_mtimes(shop.output)
    shop.run(job)
    assert get_file_mtimes(shop.output) == mtimes_before


@pytest.mark.parametrize("job", ["feed-delays", "spike-log", "raw-archive"])
def test_rejects_new_checkpoint_for_existing_output(shop, tmp_path, job):
    shop.drop(("10:00:10", "Phone", 1))
    shop.run(job)
    shop.checkpoint = tmp_path / "another checkpoint"
    with pytest.raises(ValueError, match="do not match"):
        shop.run(job)


def test_rejects_stale_checkpoint_restored_from_backup(shop, tmp_path):
    shop.run("feed-delays")
    backup = shutil.copytree(shop.checkpoint, tmp_path / "backup")
    shop.drop(("10:00:10", "Phone", 1))
    shop.drop(("10:00:10", "Phone", 1))
    shop.run("feed-delays")
    shop.checkpoint = backup
    with pytest.raises(StreamingQueryException, match="do not match"):
        shop.run("feed-delays")


def test_running_query_picks_up_new_files(spark, shop):
    stream_df = read_transaction_stream(spark, str(shop.inbox))
    (query,) = monitor.start_spike_log(
        stream_df, SinkConfig(str(shop.output), str(shop.checkpoint))
    )
    try:
        for units in (100, 101):
            shop.drop(("10:00:10", "Phone", units))
            # The first call may return early if a directory listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    log_df = monitor.read_spike_log(spark, str(shop.output))
    assert_rows(
        log_df.drop("batch_id"),
        [("sales_0.csv", 1, 100, False), ("sales_1.csv", 1, 101, True)],
    )


def test_one_failing_query_stops_the_others(spark, shop):
    def fail(batch_df, batch_id):
        raise OSError("disk full")

    shop.drop(("10:00:10", "Phone", 1))
    stream_df = read_transaction_stream(spark, str(shop.inbox))
    healthy_query = start_sink(
        stream_df, "noop", "append", str(shop.checkpoint / "healthy")
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_queries(
            spark,
            lambda: [
                healthy_query,
                start_sink(stream_df, fail, "append", str(shop.checkpoint / "failing")),
            ],
        )
    assert not healthy_query.isActive


def test_startup_failure_leaves_no_active_queries(spark, shop):
    def start_with_invalid_mode(stream_df, sink):
        return [
            sink.start("healthy", stream_df, "noop"),
            sink.start("broken", stream_df, "noop", mode="complete"),
        ]

    with pytest.raises(AnalysisException):
        run_csv_stream_job(
            spark,
            start_with_invalid_mode,
            str(shop.inbox),
            SinkConfig(str(shop.output), str(shop.checkpoint)),
        )
    assert spark.streams.active == []


def test_skips_only_first_lines_and_empty_or_space_only_lines(spark, shop):
    # The malformed lines are synthetic test data.
    shop.drop_lines(
        "\t",
        " \t ",
        "   ",
        "",
        CORE_HEADER,
        "wide" + ",x" * 60_000,
        *map(str, range(900)),
    )
    write_file(shop.inbox / "other.csv", ["a first line of any kind", "last"])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 3_000}):
        ids_df = shop.run("raw-archive", files_per_batch=None).select("transaction_id")
    assert_rows(
        ids_df,
        [
            (str(value),)
            for value in ["\t", " \t ", "transaction_id", "wide", *range(900), "last"]
        ],
    )


def test_extract_file_number_preserves_sign(spark):
    cases = {
        "sales_12.csv": 12,
        "-3.csv": -3,
        "arrived5_-4.csv": -4,
        "2025-01-07.csv": 7,
        "sales.csv": None,
    }
    assert_rows(
        table(spark, "name string", zip(cases)).select(
            "name", extract_file_number("name")
        ),
        cases.items(),
    )


def test_extract_file_number_uses_last_digit_sequence(spark):
    cases = {
        "9" * 5_000 + "_7.csv": 7,
        "a_--5": 5,
        "5_-.csv": 5,
        "_-": None,
        "1-2": 2,
        "007": 7,
        "9" * 20: None,
    }
    assert_rows(
        table(spark, "name string", zip(cases)).select(
            "name", extract_file_number("name")
        ),
        cases.items(),
    )


def test_malformed_values_become_null(shop):
    # The malformed lines are synthetic test data.
    shop.drop_lines(
        f'007, {DAY} 10:00:00\t," Pen, 12"" ",, 1e1 ,+2,guest,extra',
        "  ",
        "2,soon,Tea,Food,NaN, 2",
        "3",
    )
    assert_rows(
        shop.run("raw-archive"),
        [
            (
                "sales_0.csv",
                "007",
                parse_time_of_day("10:00:00"),
                ' Pen, 12" ',
                None,
                10,
                2,
                "guest",
            ),
            ("sales_0.csv", "2", None, "Tea", "Food", None, None, None),
            ("sales_0.csv", "3", None, None, None, None, None, None),
        ],
    )


def test_late_row_merges_sessions_across_midnight(shop):
    shop.drop(("22:00:00", "Tea", 1), ("23:30:00", "Tea", 1))
    shop.drop(("00:30:00", "Tea", 1), day="2025-01-02")
    assert shop.run("sessions").count() == 3
    shop.drop(("00:00:00", "Tea", 1), ("01:00:01", "Tea", 1), day="2025-01-02")
    assert_rows(
        shop.run("sessions").drop("client_id"),
        [
            (parse_time_of_day("22:00:00"), parse_time_of_day("22:00:00"), 1, 1, 2),
            (parse_time_of_day("23:30:00"), parse_utc("2025-01-02 00:30:00"), 3, 3, 6),
            (
                parse_utc("2025-01-02 01:00:01"),
                parse_utc("2025-01-02 01:00:01"),
                1,
                1,
                2,
            ),
        ],
    )


def test_very_late_row_rewrites_only_affected_session_partition(spark, shop):
    shop.drop(("08:00:00", "Tea", 1), ("12:00:00", "Tea", 1), ("20:00:00", "Tea", 1))
    shop.drop(("08:10:00", "Tea", 1))
    assert shop.run("sessions").count() == 3
    commit = VersionedTable(spark, str(shop.output / "sessions")).latest()
    assert [int(commit.folders[str(hour)][:12]) for hour in commit.parts] == [2, 1, 1]


def test_late_rows_from_previous_hour_update_and_retract_alert(shop):
    shop.drop(("11:02:00", "Tea", 20))
    assert collect_rows(shop.run("surges")) == [
        (parse_time_of_day("11:02:00"), "Tea", 20, 0)
    ]
    shop.drop(("10:52:00", "Tea", 19), ("10:53:00", "Tea", 19), ("10:51:59", "Tea", 19))
    assert collect_rows(shop.run("surges")) == [
        (parse_time_of_day("11:02:00"), "Tea", 20, 3.8)
    ]
    shop.drop(("10:59:59", "Tea", 2))
    assert collect_rows(shop.run("surges")) == []


def test_return_promotes_sixth_product_to_leaderboard(shop):
    shop.drop(
        *(("10:00:00", product, units) for units, product in enumerate("abcdef", 1))
    )
    shop.drop(("10:00:00", "f", -6))
    leaderboard_df = (
        shop.run("leaderboards")
        .filter(F.col("window_start") == parse_time_of_day("10:00:00"))
        .orderBy("position")
    )
    assert [row.product for row in leaderboard_df.collect()] == list("edcba")


def test_archive_deduplicates_regardless_of_lateness(shop):
    shop.drop(("10:00:00", "Tea", 1), ("10:00:00", "Tea", 1), ("soon", "Tea", 1))
    shop.drop(("10:00:00", "Tea", 1), day="2025-06-01")
    shop.drop(
        ("10:00:00", "Tea", 1),
        ("10:00:00", "Tea", 2),
        ("soon", "Tea", 1),
        ("later", "Tea", 1),
    )
    assert_rows(
        shop.run("archive").select("file_no", "sale_day", "quantity"),
        [
            (0, DAY, 1),
            (0, "undated", 1),
            (1, "2025-06-01", 1),
            (2, DAY, 2),
            (2, "undated", 1),
        ],
    )


def test_archive_compacts_batches_from_same_day(spark, shop):
    for units in range(6):
        shop.drop(("10:00:00", "Tea", units))
    shop.drop(("10:00:00", "Tea", 9), day="2025-01-02")
    assert shop.run("archive").count() == 7
    assert len(VersionedTable(spark, str(shop.output / "archive")).latest().parts) == 3
    first_day_df = archive.read_deduplicated_archive(
        spark, str(shop.output), date.fromisoformat(DAY)
    )
    assert_rows(first_day_df.select("quantity"), zip(range(6)))


def test_monthly_totals_load_each_file_once_regardless_of_age(spark, shop):
    def refresh():
        refresh_monthly_totals(spark, str(shop.inbox), shop.destination)
        return read_monthly_totals(spark, str(shop.output))

    shop.drop(("10:00:00", "Tea", 1))
    (shop.inbox / "sales_0.csv").touch()
    refresh()
    (shop.inbox / "sales_0.csv").touch()
    shop.drop(("10:00:00", "Tea", 2), ("soon", "Tea", 4))
    shop.drop_lines("no valid line")
    for name in ("sales_0.csv", "sales_1.csv"):
        write_file(
            shop.inbox / "offered again" / name,
            (shop.inbox / name).read_text().splitlines(),
        )
    refresh()
    shop.lose_last_commits()
    assert_rows(refresh(), [("2025-01", "Tea", 6, 3, 2), (None, "Tea", 8, 4, 1)])
    loaded_files_df = read_loaded_files(spark, str(shop.output))
    assert_rows(
        loaded_files_df,
        [("sales_0.csv", 1, 0), ("sales_1.csv", 2, 1), ("sales_2.csv", 0, 1)],
    )


def test_window_aggregation_supports_tumbling_windows_on_batch_input(spark):
    sales_df = history(
        spark,
        [
            {"date": parse_time_of_day(time), "quantity": 1}
            for time in ("10:00:00", "10:04:59", "10:05:00")
        ],
    )
    result_df = windows.aggregate_sliding_product_sales(
        sales_df, size="5 minutes", slide="5 minutes"
    )
    assert_rows(
        result_df.select("window_start", "total_qty"),
        [(parse_time_of_day("10:00:00"), 2), (parse_time_of_day("10:05:00"), 1)],
    )
