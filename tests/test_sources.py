"""Tests for file and table I/O: exact round trips, malformed input and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.samples import CLEAN_EXPORT, CORE_HEADER
from tests.support import (
    assert_rows,
    parse_utc,
    get_bytes_read,
    get_file_mtimes,
    history,
    create_export_lines_df,
    collect_rows,
    read_output_lines,
    table,
    write_file,
)
from tillwise.plans.inputs import (
    stage_csv_files,
    stage_text_files,
    round_trip_named_files,
)
from tillwise.schema import EXTENDED_SCHEMA
from tillwise.session import temporary_settings
from tillwise.sources import scratch, versioned
from tillwise.sources.csv import read_raw_csv, read_transactions, write_transactions
from tillwise.sources.results import (
    read_result_tsv,
    read_result_verbatim,
    write_result_tsv,
)
from tillwise.sources.text import read_first_lines, read_lines, read_numbered_lines
from tillwise.sources.versioned import VersionedTable


class TestText:
    def test_lines_are_numbered_across_input_splits(self, spark, tmp_path):
        files = {
            "big +1%.txt": [f"line {i}" if i % 7 else "" for i in range(3000)],
            "small.txt": ["only"],
        }
        for name, lines in files.items():
            write_file(tmp_path / "nested" / name, lines)
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
            assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 10
            expected = [
                (name, i, line)
                for name, lines in files.items()
                for i, line in enumerate(lines, 1)
            ]
            assert_rows(read_numbered_lines(spark, str(tmp_path)), expected)

    def test_staging_preserves_leading_byte_order_mark(self, spark, as_if_large):
        df = create_export_lines_df(
            spark,
            {name: ["\ufeffword"] * 20 + ["plain"] for name in ("a.txt", "b.txt")},
        )
        assert_rows(
            read_lines(spark, stage_text_files(df.repartition(3))),
            collect_rows(df.select("line")),
        )
        assert_rows(round_trip_named_files(df), collect_rows(df))

    def test_read_first_lines_spans_multiple_files(self, spark, tmp_path):
        for name, lines in {
            "c.txt": ["4"],
            "a [1].txt": ["1"],
            "aa.txt": [],
            "b.txt": ["2", "3"],
        }.items():
            write_file(tmp_path / name, lines)
        assert read_first_lines(spark, str(tmp_path), 2) == ["1", "2"]
        assert read_first_lines(spark, str(tmp_path), 9) == ["1", "2", "3", "4"]


class TestCsv:
    @settings(max_examples=8, deadline=None, database=None)
    @given(
        st.lists(
            st.text(st.sampled_from(" \t,\"'\\#a\xa0é🌿"), max_size=6), min_size=30
        )
    )
    def test_round_trip_preserves_text(self, spark, texts):
        tx = history(spark, [{"product": text, "country": text} for text in texts])
        restored_df = read_transactions(spark, stage_csv_files(tx), tx.schema)
        expected = [(i, text or None, text or None) for i, text in enumerate(texts, 1)]
        assert_rows(
            restored_df.select("transaction_id", "product", "country"), expected
        )

    def test_write_formats_rows_and_overwrites_previous_output(self, spark, tmp_path):
        write_file(tmp_path / "out" / "part-old.csv", ["old"])
        sale = {
            "date": parse_utc("2025-01-31 23:59:59.9"),
            "product": 'Pan 12", red',
            "category": "",
            "price": 2.5,
        }
        tx = history(spark, [sale])
        write_transactions(
            tx.select(*reversed(tx.columns)).coalesce(1), str(tmp_path / "out")
        )
        assert read_output_lines(tmp_path / "out") == [
            CLEAN_EXPORT[0],
            '1,2025-01-31 23:59:59,"Pan 12"", red",,2.5,,,,,,,',
        ]

    def test_write_refuses_to_overwrite_unrelated_files(self, spark, tmp_path):
        unrelated_file = write_file(tmp_path / "thesis.txt", ["five years of work"])
        for path in (str(tmp_path), unrelated_file):
            with pytest.raises(FileExistsError, match="thesis.txt"):
                write_transactions(history(spark, [{}]), path)
        assert list(get_file_mtimes(tmp_path)) == [Path(unrelated_file)]

    def test_inferred_schema_matches_explicit_schema(self, spark, tmp_path):
        path = write_file(tmp_path / "clean.csv", CLEAN_EXPORT)
        inferred_df = read_transactions(spark, path)
        explicit_df = read_transactions(spark, path, EXTENDED_SCHEMA)
        assert inferred_df.schema == explicit_df.schema
        assert collect_rows(inferred_df) == collect_rows(explicit_df)

    def test_malformed_value_does_not_widen_column_to_string(self, spark, tmp_path):
        lines = [
            CORE_HEADER,
            "1,2025-01-01 00:00:00,Tea,Food,3,2,7",
            "2,soon,Tea,Food,n/a,2.0,8",
        ]
        tx = read_transactions(spark, write_file(tmp_path / "bad.csv", lines))
        assert_rows(
            tx.select("date", "price", "quantity"),
            [(parse_utc("2025-01-01"), 3.0, 2), (None, None, None)],
        )

    def test_files_with_different_headers_are_merged_by_column_name(
        self, spark, tmp_path
    ):
        write_file(tmp_path / "a.csv", ["city,country", "Lyon,France"])
        write_file(tmp_path / "b.csv", ["country,city", "France,Lyon"])
        assert_rows(read_raw_csv(spark, str(tmp_path)), [("Lyon", "France")] * 2)

    @pytest.mark.parametrize(
        "schema", [None, "discount_pct double, total_amount double, `till.no` int"]
    )
    def test_typed_columns_are_resolved_by_file_header(self, spark, tmp_path, schema):
        write_file(
            tmp_path / "a.csv", ["discount_pct,total_amount", "10,9.5" + ",x" * 60_000]
        )
        write_file(tmp_path / "b.csv", ["total_amount,till.no,discount_pct", "5.7,3,5"])
        tx = read_transactions(spark, str(tmp_path), schema)
        assert tx.dtypes == [
            ("discount_pct", "double"),
            ("total_amount", "double"),
            ("till.no", "int"),
        ]
        assert_rows(tx, [(10, 9.5, None), (5, 5.7, 3)])

    def test_header_detection_avoids_full_scan_of_large_files(self, spark, tmp_path):
        write_file(
            tmp_path / "a.csv", ["", " ", "city,country", *["Lyon,France"] * 300_000]
        )
        write_file(tmp_path / "b.csv", ["country,city", *["France,Lyon"] * 300_000])
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
            bytes_before = get_bytes_read(spark)
            raw_df = read_raw_csv(spark, str(tmp_path))
            assert (
                0
                < get_bytes_read(spark) - bytes_before
                < (tmp_path / "a.csv").stat().st_size / 4
            )
            assert_rows(
                raw_df.groupBy("city", "country").count(), [("Lyon", "France", 600_000)]
            )

    @pytest.mark.parametrize("tasks", [1, 2, 100])
    @pytest.mark.parametrize("rowless", [[], [" "], ["city,country"]])
    def test_only_first_non_blank_line_of_each_file_is_header(
        self, spark, tmp_path, tasks, rowless
    ):
        # The blank, truncated and duplicate lines are synthetic test data.
        write_file(
            tmp_path / "a.csv",
            [" ", "city,country", "city,country", ",", "", "\t", *["Lyon,France"] * 20],
        )
        write_file(tmp_path / "b.csv", ["country,city", "Tunisia"])
        write_file(tmp_path / "c.csv", rowless)
        expected = [
            ("city", "country"),
            (None, None),
            ("\t", None),
            (None, "Tunisia"),
            *[("Lyon", "France")] * 20,
        ]
        partition_conf = {
            "spark.sql.files.maxPartitionBytes": 100,
            "spark.sql.files.maxPartitionNum": tasks,
        }
        with temporary_settings(spark, partition_conf):
            assert_rows(read_raw_csv(spark, str(tmp_path)), expected)


class TestStoredReports:
    def test_lines_are_sorted_and_round_trip_verbatim(
        self, spark, tmp_path, as_if_large
    ):
        rows = [("b", 12345678.5), ("", 1.0), ("a\t1", -0.25), ("B", 0.0)]
        write_result_tsv(
            table(spark, "key string, value double", rows), str(tmp_path / "out")
        )
        assert read_output_lines(tmp_path / "out") == [
            "\t1.00",
            "B\t0.00",
            "a\t1\t-0.25",
            "b\t12345678.50",
        ]
        assert_rows(read_result_verbatim(spark, str(tmp_path / "out"), "double"), rows)
        assert_rows(
            read_result_tsv(spark, str(tmp_path / "out"), "double"),
            [("B", 0.0), ("b", 12345678.5)],
        )

    def test_existing_directory_is_overwritten_only_with_replace(self, spark, tmp_path):
        write_file(tmp_path / "part-old", ["old\t1"])
        report_df = table(spark, "key string, value bigint", [("new", 2**40)])
        with pytest.raises(AnalysisException, match="already exists"):
            write_result_tsv(report_df, str(tmp_path))
        assert read_output_lines(tmp_path) == ["old\t1"]
        write_result_tsv(report_df, str(tmp_path), replace=True)
        assert read_output_lines(tmp_path) == [f"new\t{2**40}"]

    def test_read_skips_malformed_lines_and_non_part_files(self, spark, tmp_path):
        # The malformed lines are synthetic test data.
        write_file(
            tmp_path / "part-r-00000",
            ["Book\t60.0", "", "no-tab", "Tea\tabc", " Pen \t 2 "],
        )
        write_file(tmp_path / "part-r-00001", ["Laptop\t1.23456785E7"])
        write_file(tmp_path / "notes.txt", ["Note\t1"])
        assert_rows(
            read_result_tsv(spark, str(tmp_path), "double"),
            [("Book", 60), ("Pen", 2), ("Laptop", 12345678.5)],
        )
        assert_rows(read_result_tsv(spark, str(tmp_path), "bigint"), [("Pen", 2)])
        assert_rows(read_result_tsv(spark, str(tmp_path / "absent"), "double"), [])


class TestVersionedTable:
    @pytest.fixture
    def numbers(self, spark, tmp_path):
        numbers = VersionedTable(spark, str(tmp_path), part=F.floor(F.col("id") / 10))
        numbers.commit(spark.range(-10, 20))
        return numbers

    def test_commit_overwrites_only_specified_partitions(
        self, spark, tmp_path, numbers
    ):
        mtimes_before = get_file_mtimes(tmp_path)
        numbers.commit(spark.range(3, 5), parts=[0, 1], batch_id=7)
        assert_rows(
            VersionedTable(spark, str(tmp_path)).read(),
            [(i,) for i in [*range(-10, 0), 3, 4]],
        )
        assert_rows(numbers.read(parts=[0, 5]), [(3,), (4,)])
        assert numbers.latest().notes == {"batch_id": 7}
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    def test_failed_commit_leaves_table_unchanged(self, spark, numbers):
        with pytest.raises(Exception, match="lost executor"):
            numbers.commit(
                spark.range(100).filter(
                    F.assert_true(F.col("id") < 99, "lost executor").isNull()
                )
            )
        assert numbers.read().count() == 30

    def test_commit_refuses_to_overwrite_unspecified_partition(self, spark, numbers):
        with pytest.raises(ValueError, match="not being replaced"):
            numbers.commit(spark.range(15, 16), parts=[0])
        assert numbers.read().count() == 30

    def test_retention_deletes_only_data_from_current_run(
        self, spark, tmp_path, numbers, monkeypatch
    ):
        monkeypatch.setattr(versioned, "RETAINED_COMMITS", 1)
        reopened_table = VersionedTable(spark, str(tmp_path))
        for count in range(1, 5):
            reopened_table.commit(spark.range(count))
        assert sorted(
            int(directory.name[:12]) for directory in (tmp_path / "data").iterdir()
        ) == [0, 3, 4]
        assert reopened_table.read().count() == 4
        assert [
            int(Path(directory).name[:12])
            for directory in reopened_table.unused_folders()
        ] == [0, 3]
        assert sorted(
            int(path.stem[-12:]) for path in (tmp_path / "commits").glob("version-*")
        ) == [0, 1, 4]
        with pytest.raises(FileExistsError):
            numbers.commit(spark.range(1))


class TestScratch:
    def test_scratch_paths_are_under_checkpoint_dir(self, spark):
        assert scratch.new_scratch_path(spark, "x").startswith(
            scratch.get_checkpoint_dir(spark)
        )

    def test_materialize_uses_reliable_checkpoint(self, spark):
        df = scratch.materialize(spark.range(5))
        assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
        assert df.count() == 5

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

    def test_local_session_creates_default_checkpoint_dir(self):
        dirs = []
        context = SimpleNamespace(
            master="local[2]",
            getCheckpointDir=lambda: None,
            setCheckpointDir=dirs.append,
        )
        assert [
            scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
        ] == dirs
        assert Path(dirs[0]).is_dir()

    def test_broadcast_check_uses_size_in_bytes(self, spark, monkeypatch):
        monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 10_000)
        assert scratch.fits_broadcast(spark.range(10))
        assert not scratch.fits_broadcast(spark.range(1000))
        assert not scratch.fits_broadcast(
            spark.range(10).select(F.repeat(F.lit("x"), 2000).alias("text"))
        )
        assert not scratch.fits_broadcast(
            spark.range(10).select(F.array_repeat("id", 2000).alias("ids"))
        )

    def test_temporary_settings_are_reverted_on_error(self, spark):
        overrides = {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.files.maxRecordsPerFile": 5,
        }
        with pytest.raises(KeyError), temporary_settings(spark, overrides):
            raise KeyError
        assert [spark.conf.get(name) for name in overrides] == ["8", "0"]
