"""Test parsing and cleansing of raw lines and string fields. All malformed input is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.samples import CLEAN_EXPORT, CORE_HEADER, MALFORMED_EXPORT
from tests.support import (
    assert_rows,
    parse_utc,
    create_export_lines_df,
    collect_rows,
    table,
    write_file,
)
from tillwise.jobs.loading import load_mixed_exports
from tillwise.operators import lines
from tillwise.operators.conform import conform_transactions, profile_columns
from tillwise.operators.sales import top_products_by_revenue
from tillwise.operators.words import tokenize, word_count
from tillwise.schema import CORE_COLUMNS, EXTENDED_SCHEMA
from tillwise.sources.csv import read_raw_csv


@pytest.fixture
def damaged(spark):
    return create_export_lines_df(spark, {"export.csv": MALFORMED_EXPORT})


@pytest.fixture
def cells(spark, tmp_path):
    return read_raw_csv(spark, write_file(tmp_path / "clean.csv", CLEAN_EXPORT))


def with_empty_field(raw_df, column):
    """Set `column` to null for transaction 2."""
    return raw_df.withColumn(
        column, F.when(F.col("transaction_id") != "2", F.col(column))
    )


def test_strict_parsing(damaged):
    timestamp = parse_utc("2025-01-01")
    assert_rows(
        lines.ingest_transactions(damaged).select(*CORE_COLUMNS),
        [
            ("1", timestamp, "Phone", "Electronics", 800, 1, "1000"),
            ("2", timestamp, "Phone", "Electronics", 800, 2, "1001"),
            ("6", None, "Jeans", "Clothing", 60, -1, ""),
            ("7", timestamp, "Tea", "Food", 12, 1, "1004"),
            ("9", timestamp, "Electronics Guide", "Education", 10, 1, "1006"),
        ],
    )


def test_invalid_lines_are_rejected_with_reason(damaged):
    reasons = {
        1: "header",
        4: "empty",
        5: "bad_price",
        6: "bad_quantity",
        7: "short",
        10: "bad_price",
    }
    reasons |= {12: "header", 13: "short"}
    expected = [
        ("export.csv", line_no, reason, MALFORMED_EXPORT[line_no - 1])
        for line_no, reason in reasons.items()
    ]
    assert_rows(lines.get_rejected_lines(damaged), expected)


def test_lenient_parsing_keeps_all_data_lines(damaged):
    revenue_df = lines.parse_product_revenue_lenient(lines.drop_header(damaged))
    assert revenue_df.count() == 11
    assert collect_rows(top_products_by_revenue(revenue_df, k=9).drop("position")) == [
        (" Phone ", 1600),
        ("Phone", 800),
        ("Book", 60),
        ("Tea", 12),
        ("Electronics Guide", 10),
        ('"Pen', 0),
        ("UNKNOWN", 0),
        ("Jeans", -60),
    ]


def test_search_matches_literal_substring_anywhere_in_line(damaged):
    assert_rows(
        lines.filter_contains(damaged, "Electronics").select("line_no"),
        [(2,), (3,), (11,)],
    )
    assert lines.filter_contains(damaged, "Electr.nics").isEmpty()
    assert collect_rows(lines.profile_lines(damaged, "Electronics", CORE_HEADER)) == [
        (13, 82, 3)
    ]
    assert collect_rows(lines.profile_lines(damaged, "product", CORE_HEADER)) == [
        (13, 82, 0)
    ]


def test_explode_fields_supports_custom_separator(spark):
    fields_df = lines.explode_fields(
        table(spark, "line string", [("a|| b|",)]), separator="|"
    )
    assert collect_rows(fields_df) == [(0, "a"), (1, ""), (2, " b"), (3, "")]


def test_tokenize_and_word_count(spark):
    texts_df = table(
        spark, "text string", [(" A a,\tb\x0bc\xa0d\fe ",), (None,), ("",)]
    )
    assert collect_rows(tokenize(texts_df, "text")) == [
        ("A",),
        ("a,",),
        ("b\x0bc\xa0d",),
        ("e",),
    ]
    greeting_df = table(
        spark, "text string", [("hello world hello spark hello hadoop",)]
    )
    assert_rows(
        word_count(greeting_df, "text"),
        [("hadoop", 1), ("hello", 3), ("spark", 1), ("world", 1)],
    )


def test_conformed_transactions_match_extended_schema(cells):
    assert (
        conform_transactions(cells).schema.simpleString()
        == EXTENDED_SCHEMA.simpleString()
    )


def test_missing_optional_columns_use_defaults(cells):
    core_only_df = conform_transactions(cells.select(*CORE_COLUMNS)).filter(
        "transaction_id = '2'"
    )
    assert collect_rows(core_only_df.drop(*CORE_COLUMNS)) == [
        ("standard", 0, 60, "Unknown", "Unknown")
    ]
    discounted_df = conform_transactions(cells.drop("total_amount")).filter(
        "transaction_id = '2'"
    )
    assert collect_rows(discounted_df.select("discount_pct", "total_amount")) == [
        (5, 60)
    ]


def test_empty_fields_do_not_use_defaults(cells):
    assert conform_transactions(with_empty_field(cells, "discount_pct")).count() == 5
    assert (
        conform_transactions(with_empty_field(cells, "city"))
        .filter("city = ''")
        .count()
        == 1
    )


def test_missing_core_column_raises(cells):
    with pytest.raises(ValueError, match="price, client_id"):
        conform_transactions(cells.drop("client_id", "price"))


def test_strict_mode_error_identifies_unparseable_field(cells):
    assert conform_transactions(cells, on_error="fail").count() == 6
    with pytest.raises(Exception, match="unreadable quantity in transaction '2'"):
        conform_transactions(
            with_empty_field(cells, "quantity"), on_error="fail"
        ).select("city").collect()


def test_load_mixed_exports_resolves_columns_by_name_and_reports_incomplete_files(
    spark, tmp_path, caplog
):
    files = {
        "reordered.csv": [
            f'"country", city ,"a,b",{CORE_HEADER}',
            'France,"Lyon, ""Old""",x,1,,Tea,Food,3,2',
        ],
        "incomplete.csv": [
            "transaction_id,date,product,category,quantity",
            "1,,Tea,Food,2",
        ],
    }
    loaded_df = load_mixed_exports(create_export_lines_df(spark, files), str(tmp_path))
    assert collect_rows(loaded_df) == [
        (
            "reordered.csv",
            2,
            "1",
            None,
            "Tea",
            "Food",
            3,
            2,
            "",
            "standard",
            0,
            6,
            'Lyon, "Old"',
            "France",
        )
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "refused_files"))) == [
        ("incomplete.csv", ("price", "client_id"))
    ]
    assert "lack a core column" in caplog.text


def test_column_profile(spark):
    raw_df = table(
        spark,
        "price string, note string",
        [(" 1", "a"), ("1", "A"), ("n/a", " "), (None, ""), ("", None)],
    )
    assert_rows(
        profile_columns(raw_df), [("price", 1, 1, 1, 2, 1), ("note", 1, 2, 1, 2, 0)]
    )
