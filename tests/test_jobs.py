"""Test the files written by batch jobs and how the jobs handle existing output."""

import json
from collections import Counter
from functools import partial

import pytest

from tests.samples import CLEAN_EXPORT, CORE_HEADER, MALFORMED_EXPORT
from tests.support import (
    assert_rows,
    parse_utc,
    get_file_mtimes,
    history,
    collect_rows,
    count_shuffled_rows,
    read_output_lines,
    table,
    write_file,
)
from tillwise.jobs import documents, reports
from tillwise.jobs.history import (
    create_ledger,
    ledger,
    merge_into_ledger,
    read_partitioned_history,
    store_by_month,
)
from tillwise.operators.dashboard import build_sales_report
from tillwise.operators.documents import SectionFormat, to_document
from tillwise.operators.reports import compute_result_kpis
from tillwise.session import temporary_settings
from tillwise.sources.filesystem import Location
from tillwise.sources.tables import TABLE_SCHEMAS
from tillwise.sources.versioned import VersionedTable


def read_json_document(directory):
    (path,) = directory.glob("[!.]*")
    return json.loads(path.read_text("utf-8"))


def to_key_value_pairs(entries):
    return [(entry["key"], entry["value"]) for entry in entries]


class TestBatchReport:
    def test_writes_four_sorted_reports(self, spark, tmp_path):
        reports.run_batch_report(
            spark,
            write_file(tmp_path / "in.csv", MALFORMED_EXPORT),
            str(tmp_path / "out"),
        )
        assert {
            report_dir.name: read_output_lines(report_dir)
            for report_dir in (tmp_path / "out").iterdir()
        } == {
            "global-revenue": ["TOTAL_REVENUE\t2362.00"],
            "revenue-by-product": [
                "Electronics Guide\t10.00",
                "Jeans\t-60.00",
                "Phone\t2400.00",
                "Tea\t12.00",
            ],
            "sales-by-category": [
                "Clothing\t-1",
                "Education\t1",
                "Electronics\t3",
                "Food\t1",
            ],
            "top-products": ["Electronics Guide\t1", "Jeans\t-1", "Phone\t3", "Tea\t1"],
        }

    def test_existing_output_raises_unless_replace_is_set(self, spark, tmp_path):
        source = write_file(tmp_path / "in.csv", [CORE_HEADER])
        output = tmp_path / "out"
        write_file(output / "top-products" / "part-old", ["Old\t1"])
        original_mtimes = get_file_mtimes(output)
        with pytest.raises(FileExistsError):
            reports.run_batch_report(spark, source, str(output))
        assert get_file_mtimes(output) == original_mtimes
        reports.run_batch_report(spark, source, str(output), replace=True)
        assert collect_rows(reports.read_reports(spark, str(output))) == [
            ("global-revenue", "TOTAL_REVENUE", 0)
        ]


class TestDocuments:
    def test_publish_dashboard_writes_expected_json(self, spark, tmp_path):
        write_file(tmp_path / "out" / documents.DOCUMENT_NAME, ["{}"])
        documents.publish_dashboard(
            spark, write_file(tmp_path / "in.csv", CLEAN_EXPORT), str(tmp_path / "out")
        )
        dashboard = read_json_document(tmp_path / "out")
        expected_types = [float] * 2 + [int] * 5 + [float] + [list] * 6 + [dict] * 3
        best_sellers = [
            ("Pen Set", 20),
            ("Laptop", 10),
            ("Jeans", 5),
            ("Book", 3),
            ("Phone", 3),
        ]
        monthly_sales = [
            ("2025-01", 1927),
            ("2025-02", 9600),
            ("2026-02", 780.5),
            ("2026-12", 85),
        ]
        assert [type(field) for field in dashboard.values()] == expected_types
        assert list(dashboard.values())[:8] == [
            14840.5,
            12392.5,
            6,
            4,
            5,
            3,
            41,
            2065.42,
        ]
        assert to_key_value_pairs(dashboard["top_products"]) == best_sellers
        assert to_key_value_pairs(dashboard["sales_by_month"]) == monthly_sales
        assert dashboard["clients_by_segment"] == {
            "standard": 2,
            "business": 1,
            "premium": 1,
        }
        assert list(dashboard["discount_revenue"].items()) == [
            ("5", 57),
            ("10", 270),
            ("15", 85),
            ("20", 9600),
        ]

    def test_failed_run_preserves_existing_dashboard(self, spark, tmp_path):
        write_file(tmp_path / "out" / documents.DOCUMENT_NAME, ["{}"])
        source = write_file(tmp_path / "in.csv", MALFORMED_EXPORT)
        with pytest.raises(Exception, match="unreadable price"):
            documents.publish_dashboard(
                spark, source, str(tmp_path / "out"), strict=True
            )
        assert read_json_document(tmp_path / "out") == {}

    def test_handles_missing_reports_and_special_characters_in_keys(
        self, spark, tmp_path
    ):
        write_file(
            tmp_path / "in" / "top-products" / "part-0", ['Pan 12"\t2', "星灯\\\t3"]
        )
        write_file(tmp_path / "in" / "top-products" / "part-1", ['Pan 12"\t5'])
        documents.publish_results(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert read_json_document(tmp_path / "out") == {
            "global_revenue": 0,
            "revenue_by_product": {},
            "sales_by_category": {},
            "top_products": {'Pan 12"': 7, "星灯\\": 3},
        }
        assert collect_rows(
            compute_result_kpis(reports.read_reports(spark, str(tmp_path / "in")))
        ) == [(0, 0, 0, 10)]

    def test_multi_partition_document_round_trips_as_valid_json(
        self, spark, tmp_path, as_if_large
    ):
        layout = {
            "none": SectionFormat("list", "bigint"),
            "all": SectionFormat("list", "double"),
            "total": SectionFormat("number", "bigint"),
        }
        expected = [(f' ,"\n{i}', 1.5 * i) for i in range(2000, 0, -1)]
        entries_df = table(
            spark,
            "section string, key string, value double",
            [("all", *pair) for pair in expected],
        )
        document = to_document(entries_df, layout)
        documents.write_document(document, str(tmp_path), layout)
        stored = read_json_document(tmp_path)
        assert (stored["none"], to_key_value_pairs(stored["all"]), stored["total"]) == (
            [],
            expected,
            0,
        )
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
            assert_rows(
                documents.read_document(spark, str(tmp_path), layout),
                collect_rows(document),
            )

    def test_columns_and_defaults_are_resolved_per_file_header(self, spark, tmp_path):
        sale = "1,2025-01-01 00:00:00,Tea,Food,3,2,7"
        write_file(
            tmp_path / "in" / "a.csv",
            [f"{CORE_HEADER},total_amount,city", f"{sale},5.7,Lyon", f"{sale},1,"],
        )
        write_file(
            tmp_path / "in" / "b.csv",
            [f"{CORE_HEADER},city,total_amount", f"{sale},Lyon,2" + "," * 60_000],
        )
        write_file(tmp_path / "in" / "c.csv", [CORE_HEADER, sale])
        documents.publish_dashboard(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert to_key_value_pairs(
            read_json_document(tmp_path / "out")["sales_by_city"]
        ) == [("Lyon", 7.7), ("Unknown", 6), ("", 1)]

        write_file(
            tmp_path / "in" / "d.csv", [CORE_HEADER.replace("price", "cost"), sale]
        )
        with pytest.raises(ValueError, match="absent: price"):
            documents.publish_dashboard(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )

    def test_distinct_counts_match_section_lengths(self, spark):
        sales = [
            {"product": "Tea", "category": "Food"},
            {"product": None, "category": ""},
            {"category": None},
        ]
        entries = collect_rows(build_sales_report(history(spark, sales)))
        metrics = {row[0]: row[3] for row in entries}
        section_lengths = Counter(row[0] for row in entries)
        assert metrics["products_count"] == section_lengths["top_products"] == 2
        assert metrics["categories_count"] == section_lengths["sales_by_category"] == 2
        assert metrics["unique_clients"] == 0


@pytest.mark.parametrize(
    "job", [documents.publish_dashboard, partial(reports.run_word_count, replace=True)]
)
@pytest.mark.parametrize("output", ["data/in", "data", "data/other/../in/"])
def test_job_rejects_output_path_containing_input(spark, tmp_path, job, output):
    write_file(tmp_path / "data" / "in" / "part-0.csv", CLEAN_EXPORT)
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="take the place of the input"):
        job(spark, f"file://{tmp_path}/data/in", f"{tmp_path}/{output}")
    assert get_file_mtimes(tmp_path) == original_mtimes


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        (["0.123456789,2000000000"], "246913578.00"),
        (["1e301,0", "1e308,0", "2,3"], "6.00"),
    ],
)
def test_revenue_preserves_precision_and_handles_extreme_prices(
    spark, tmp_path, amounts, total
):
    source = write_file(
        tmp_path / "in.csv", [f"1,,Tea,Food,{amount},7" for amount in amounts]
    )
    reports.run_single_report(spark, "global-revenue", source, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [f"TOTAL_REVENUE\t{total}"]


class TestHistoryByMonth:
    def test_reloading_month_overwrites_only_its_partition(self, spark, tmp_path):
        dates = [
            parse_utc("2025-01-31 23:59:59.999999"),
            parse_utc("2025-02-01"),
            parse_utc("2025-02-28 23:59:59.999999"),
            None,
        ]
        sales = [
            {"transaction_id": i, "date": date, "quantity": 1}
            for i, date in enumerate(dates)
        ]
        store_by_month(history(spark, sales * 2), str(tmp_path))
        january_mtimes = get_file_mtimes(tmp_path / "month=2025-01")

        store_by_month(
            history(spark, [sale | {"quantity": 9} for sale in sales]),
            str(tmp_path),
            month="2025-02",
        )
        stored_df = read_partitioned_history(spark, str(tmp_path)).select(
            "transaction_id", "month", "quantity"
        )
        assert_rows(
            stored_df,
            [(0, "2025-01", 1), (1, "2025-02", 9), (2, "2025-02", 9), (3, None, 1)],
        )
        assert get_file_mtimes(tmp_path / "month=2025-01") == january_mtimes


class TestLedger:
    @pytest.fixture
    def path(self, spark, tmp_path):
        sales = [
            {"transaction_id": tx_id, "quantity": 1} for tx_id in (1, 1, 2, 3, 10**9)
        ]
        create_ledger(history(spark, sales), str(tmp_path))
        return str(tmp_path)

    @pytest.fixture
    def staged(self, spark):
        defaults = {"price": "1", "discount_pct": "0", "total_amount": "1"}
        versions = [
            ("1", "5"),
            ("001", "6"),
            ("1", "two"),
            ("2", "2.0"),
            ("4", "7"),
            ("void", "8"),
        ]
        rows = [
            defaults | {"row_no": i, "transaction_id": key, "quantity": n}
            for i, (key, n) in enumerate(versions)
        ]
        return table(spark, TABLE_SCHEMAS["tx_staging"], rows)

    def test_merge_upserts_latest_valid_version_and_is_idempotent(
        self, spark, path, staged
    ):
        merged_df = merge_into_ledger(staged, path).select(
            "transaction_id", "quantity", "action"
        )
        expected = [
            (1, 6, "replaced"),
            (2, 1, "kept"),
            (3, 1, "kept"),
            (4, 7, "inserted"),
            (10**9, 1, "kept"),
        ]
        assert_rows(merged_df, expected)
        rows_after_first_merge = collect_rows(ledger(spark, path).read())
        merge_into_ledger(staged, path)
        assert_rows(ledger(spark, path).read(), rows_after_first_merge)

    def test_interrupted_merge_preserves_previous_version(
        self, spark, path, staged, monkeypatch
    ):
        def fail(*_):
            raise OSError("power cut")

        original_rows = collect_rows(ledger(spark, path).read())
        monkeypatch.setattr(Location, "move_to", fail)
        with pytest.raises(OSError, match="power cut"):
            merge_into_ledger(staged, path)
        assert_rows(ledger(spark, path).read(), original_rows)

    def test_unchanged_rows_are_shuffled_once_when_changes_exceed_broadcast_limit(
        self, spark, tmp_path, staged, monkeypatch
    ):
        shuffled_row_counts = []
        original_commit = VersionedTable.commit

        def spy_commit(target, df, *args):
            shuffled_row_counts.append(count_shuffled_rows(df))
            original_commit(target, df, *args)

        monkeypatch.setattr(VersionedTable, "commit", spy_commit)
        monkeypatch.setattr("tillwise.sources.scratch.BROADCAST_LIMIT_BYTES", -1)
        create_ledger(
            history(spark, [{"transaction_id": tx_id} for tx_id in (7, *range(2000))]),
            str(tmp_path),
        )
        merged_df = merge_into_ledger(staged, str(tmp_path))
        assert_rows(
            merged_df.groupBy("action").count(), [("kept", 1998), ("replaced", 2)]
        )
        assert sum(shuffled_row_counts) + count_shuffled_rows(merged_df) < 2100

    def test_saturated_bloom_filter_does_not_drop_or_mislabel_rows(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("tillwise.operators.sieve.MAX_BLOCKS", 1)
        sales = [
            {"transaction_id": tx_id, "quantity": 1}
            for tx_id in (*range(900), *range(400))
        ]
        defaults = {
            "price": "1",
            "quantity": "2",
            "discount_pct": "0",
            "total_amount": "2",
        }
        rows = [
            defaults | {"row_no": tx_id, "transaction_id": str(tx_id)}
            for tx_id in range(600, 1000)
        ]
        create_ledger(history(spark, sales), str(tmp_path))
        merged_df = merge_into_ledger(
            table(spark, TABLE_SCHEMAS["tx_staging"], rows), str(tmp_path)
        )
        outcomes = (
            [(1, "kept")] * 600 + [(2, "replaced")] * 300 + [(2, "inserted")] * 100
        )
        expected = [(tx_id, *outcome) for tx_id, outcome in enumerate(outcomes)]
        assert_rows(merged_df.select("transaction_id", "quantity", "action"), expected)

    def test_action_column_reflects_latest_merge(self, spark, path, staged):
        merge_into_ledger(staged, path)
        other_partition_df = staged.filter("row_no = 0").replace(
            "1", str(10**9), "transaction_id"
        )
        unchanged = [(tx_id, "kept") for tx_id in (1, 2, 3, 4)]
        for changes_df, action in (
            (other_partition_df, "replaced"),
            (staged.limit(0), "kept"),
        ):
            assert_rows(
                merge_into_ledger(changes_df, path).select("transaction_id", "action"),
                [*unchanged, (10**9, action)],
            )

    def test_merge_preserves_nulls_and_replaces_all_rows_with_matching_id(
        self, spark, tmp_path, staged
    ):
        sales = [
            {"transaction_id": tx_id, "product": name}
            for tx_id in (1, 2)
            for name in (None, "Tea", "Tea")
        ]
        create_ledger(history(spark, sales), str(tmp_path))
        merged_df = merge_into_ledger(staged.replace("void", None), str(tmp_path))
        expected = [
            (1, "", "replaced"),
            (2, None, "kept"),
            (2, "Tea", "kept"),
            (4, "", "inserted"),
        ]
        assert_rows(merged_df.select("transaction_id", "product", "action"), expected)

    def test_merge_into_empty_ledger_inserts_rows_and_preserves_schema(
        self, spark, tmp_path, staged
    ):
        tx = history(spark, [])
        create_ledger(tx, str(tmp_path))
        for changes_df, expected_actions in (
            (staged.limit(0), []),
            (staged, [("inserted",)] * 2),
        ):
            merged_df = merge_into_ledger(changes_df, str(tmp_path))
            assert_rows(merged_df.select("action"), expected_actions)
            assert merged_df.dtypes == [*tx.dtypes, ("action", "string")]
            assert ledger(spark, str(tmp_path)).read().dtypes == tx.dtypes

    def test_create_ledger_raises_if_ledger_exists(self, spark, path):
        with pytest.raises(FileExistsError):
            create_ledger(history(spark, []), path)
