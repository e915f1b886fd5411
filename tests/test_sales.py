"""Test sales metrics against hand-calculated values for six transactions."""

import pytest
from pyspark.sql import functions as F

from tests.samples import CLEAN_EXPORT
from tests.support import assert_rows, collect_rows, write_file
from tillwise.operators import sales
from tillwise.schema import EXTENDED_SCHEMA
from tillwise.sources.csv import read_transactions

EXPECTED = {
    sales.global_revenue: [(14840.5,)],
    sales.sales_totals: [(14840.5, 12392.5, 6, 41)],
    sales.distinct_counts: [(4, 5, 3)],
    sales.average_basket: [(2065.42,)],
    sales.effective_discount: [(16.5,)],
    sales.headline_kpis: [(14840.5, 12392.5, 6, 41, 4, 5, 3, 2065.42, 16.5)],
    sales.product_revenue_share: [
        ("Laptop", 12000, 80.9),
        ("Phone", 2380.5, 16.0),
        ("Jeans", 300, 2.0),
        ("Pen Set", 100, 0.7),
        ("Book", 60, 0.4),
    ],
    sales.category_unit_share: [
        ("Education", 23, 56.1),
        ("Electronics", 13, 31.7),
        ("Clothing", 5, 12.2),
    ],
    sales.units_by_product: [
        ("Pen Set", 20, 1),
        ("Laptop", 10, 1),
        ("Jeans", 5, 1),
        ("Book", 3, 1),
        ("Phone", 3, 2),
    ],
    sales.net_sales_by_month: [
        ("2025-01", 1927),
        ("2025-02", 9600),
        ("2026-02", 780.5),
        ("2026-12", 85),
    ],
    sales.net_sales_by_country: [
        ("France", 11342),
        ("Morocco", 780.5),
        ("Tunisia", 270),
    ],
    sales.top_cities: [
        ("Lyon", 9685, 1),
        ("Paris", 1657, 2),
        ("Rabat", 780.5, 3),
        ("Tunis", 270, 4),
    ],
    sales.segment_summary: [
        ("business", 1, 9685),
        ("standard", 2, 2437.5),
        ("premium", 1, 270),
    ],
    sales.net_sales_by_discount: [(5, 57), (10, 270), (15, 85), (20, 9600)],
}


@pytest.fixture(scope="module")
def tx(spark, tmp_path_factory):
    path = write_file(tmp_path_factory.mktemp("clean") / "sales.csv", CLEAN_EXPORT)
    return read_transactions(spark, path, EXTENDED_SCHEMA)


@pytest.mark.parametrize("figure", EXPECTED, ids=lambda figure: figure.__name__)
def test_metrics_match_expected_values(tx, figure):
    assert_rows(figure(tx), EXPECTED[figure])


def test_decimal_columns_produce_same_kpis(tx):
    decimal_df = tx.withColumns(
        {name: F.col(name).cast("decimal(12,2)") for name in ("price", "total_amount")}
    )
    assert_rows(sales.headline_kpis(decimal_df), EXPECTED[sales.headline_kpis])


def test_computed_net_amounts_match_source_totals(tx):
    assert collect_rows(sales.with_net_amount(tx)) == collect_rows(tx)


def test_top_products_breaks_ties_at_cutoff_by_name(tx):
    top_products = sales.top_products_by_units(tx, k=4).collect()
    assert [row.product for row in top_products] == [
        "Pen Set",
        "Laptop",
        "Jeans",
        "Book",
    ]
