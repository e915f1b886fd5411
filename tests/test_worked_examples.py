"""Boundary tests for the built-in queries, using small inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest
from pytest import approx

from tests.awkward_tables import write_tables
from tests.support import parse_utc, sort_rows, collect_rows
from tillwise.plans import audits, clients, lines, live, loading, products, sales

MONDAY = date(2025, 1, 6)


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query, history=(), **tables):
        rows_with_ids = [
            {"transaction_id": i} | row for i, row in enumerate(history, 1)
        ]
        return sort_rows(
            collect_rows(
                query(
                    spark,
                    write_tables(tmp_path, {"tx_history": rows_with_ids, **tables}),
                )
            )
        )

    return run_query


def day(number: int) -> date:
    return MONDAY + timedelta(days=number)


def noon_on_day(number: int):
    return parse_utc(f"{day(number)} 12:00")


def sale(sold_at: int | str | None = 0, **overrides) -> dict:
    """Build a sale of one unit of tea to client 1, at a timestamp or at noon on a day offset from ``MONDAY``."""
    timestamp = (
        noon_on_day(sold_at)
        if isinstance(sold_at, int)
        else sold_at and parse_utc(sold_at)
    )
    return {
        "date": timestamp,
        "client_id": 1,
        "product": "Tea",
        "quantity": 1,
    } | overrides


def make_feed_row(event_time: str, **overrides) -> dict:
    """Build a feed row with an arrival time just before 10:02:01."""
    return {
        "file_no": 1,
        "arrived_at": parse_utc("2027-01-01 10:02:00.9"),
        "date": f"2027-01-01 {event_time}",
    } | overrides


class TestClients:
    def test_value_ranking_and_running_total_break_ties_by_id(self, result_of):
        history = [
            sale(3, client_id=2, total_amount=5.0),
            sale(None, client_id=3),
            sale(client_id=None),
        ]
        history += [sale(0, total_amount=7.0), sale(9, total_amount=-2.0)]
        assert result_of(clients.client_value_ranking, history) == [
            (1, 1, 2, 5, 5, noon_on_day(0), noon_on_day(9)),
            (2, 2, 1, 5, 10, noon_on_day(3), noon_on_day(3)),
            (3, 3, 1, 0, 10, None, None),
        ]

    def test_tied_clients_get_the_same_rfm_score(self, result_of):
        history = [
            sale(offset, client_id=i, total_amount=10.0)
            for i, offset in enumerate([0, 0, 5, 5, 9])
        ]
        history += [sale(1, client_id=4, total_amount=-9.0)]
        assert result_of(clients.client_rfm_scores, history) == [
            (0, 9, 1, 10, 1, 1, 2),
            (1, 9, 1, 10, 1, 1, 2),
            (2, 4, 1, 10, 3, 1, 2),
            (3, 4, 1, 10, 3, 1, 2),
            (4, 0, 2, 1, 5, 5, 1),
        ]

    def test_retention_counts_client_returning_after_inactive_month(self, result_of):
        history = [
            sale("2025-01-31 23:59:59"),
            sale("2025-03-01"),
            sale("2025-01-01", client_id=2),
        ]
        history += [sale("2025-02-01", client_id=2, quantity=-1)]
        assert result_of(clients.cohort_retention, history) == [
            ("2025-01", 0, 2, 2, 1),
            ("2025-01", 2, 2, 1, 0.5),
        ]

    def test_rolling_activity_windows_span_exactly_7_and_30_days(self, result_of):
        result = result_of(
            clients.rolling_active_clients, [sale(0), sale(30, client_id=2)]
        )
        assert [row[0] for row in result] == list(map(day, range(31)))
        expected_counts = [
            (1, 1, 1, 1),
            (0, 0, 1, 1),
            (0, 0, 0, 1),
            (0, 0, 0, 1),
            (1, 1, 1, 1),
        ]
        assert [result[offset][1:] for offset in (0, 6, 7, 29, 30)] == expected_counts

    def test_purchase_interval_percentiles_are_not_interpolated(self, result_of):
        history = [sale(offset, category="Food") for offset in (0, 0, 1, 3, 6, 16)] + [
            sale(2, category="Food", client_id=2)
        ]
        assert result_of(clients.repeat_purchase_gaps, history) == [
            ("Food", 1, 4, 4, 2, 10)
        ]

    def test_reverted_attribute_starts_new_version(self, result_of):
        locations = [(0, "Lyon"), (1, "Lyon"), (2, "Nice"), (2, "Lyon"), (3, None)]
        history = [
            sale(offset, city=city, country="France", client_segment="premium")
            for offset, city in locations
        ]
        assert result_of(clients.client_attribute_history, history) == [
            (1, 1, "premium", "Lyon", "France", noon_on_day(0), noon_on_day(2), 2),
            (1, 2, "premium", "Nice", "France", noon_on_day(2), noon_on_day(2), 1),
            (1, 3, "premium", "Lyon", "France", noon_on_day(2), None, 1),
        ]


class TestAudits:
    def test_return_matches_purchase_with_same_timestamp(self, result_of):
        history = [
            sale(1, quantity=-1),
            sale(1, quantity=2),
            sale(1, quantity=3),
            sale(0, quantity=-4),
        ]
        history += [sale(f"{day(2)} 00:00", quantity=-5)]
        assert result_of(audits.match_returns, history) == [
            (1, 1, "Tea", 1, 3, 3, 0),
            (4, 1, "Tea", 4, None, None, None),
            (5, 1, "Tea", 5, 3, 3, 1),
        ]

    def test_rounded_price_band_bounds_are_inclusive(self, result_of):
        history = [sale(price=price) for price in (9.59, 9.6, 10.61, 10.62)] + [
            sale(product="tea", price=1.0)
        ]
        result = result_of(
            audits.price_band_audit,
            history,
            product_catalog=[{"product": "Tea", "base_price": 10.1}],
        )
        assert result == [
            ("Tea", True, 10.1, 4, 9.59, 10.62, 1, 1),
            ("tea", False, None, 1, 1, 1, None, None),
        ]


class TestProducts:
    def test_abc_class_boundaries_are_80_and_95_percent(self, result_of):
        history = [
            sale(product=name, price=price)
            for name, price in zip("abcd", (80.0, 15.0, 5.0, 0.0))
        ]
        expected = [
            ("a", 80, 1, 0.8, "A"),
            ("b", 15, 2, 0.95, "B"),
            ("c", 5, 3, 1, "C"),
        ]
        assert result_of(products.product_abc_classes, history) == expected

    def test_moving_demand_windows_use_calendar_days(self, result_of):
        history = [
            sale(offset, quantity=units)
            for offset, units in [(0, 1), (6, 10), (7, 100), (28, 1000)]
        ]
        assert result_of(products.product_moving_demand, history) == [
            ("Tea", day(0), 1, 1, 1),
            ("Tea", day(6), 10, 11, 11),
            ("Tea", day(7), 100, 110, 111),
            ("Tea", day(28), 1000, 1000, 1110),
        ]

    def test_spike_must_exceed_five_times_baseline(self, result_of):
        daily_units = [
            ("a", 0, 112),
            ("a", 28, 20),
            ("b", 0, 111),
            ("b", 28, 20),
            ("c", 27, 99),
            ("d", 28, 19),
        ]
        history = [
            sale(offset, product=name, quantity=quantity)
            for name, offset, quantity in daily_units
        ]
        assert result_of(products.daily_product_spikes, history) == [
            ("b", day(28), 20, approx(111 / 28))
        ]

    def test_product_is_dormant_after_exactly_90_days(self, result_of):
        history = [
            sale(0, product="a", quantity=4),
            sale(1, product="b"),
            sale(90),
            sale(95, product="c", quantity=-1),
        ]
        catalog = [{"product": name, "category": "Food"} for name in "abc"]
        expected = [("a", "Food", day(0), 90, 4), ("c", "Food", None, None, 0)]
        assert (
            result_of(products.dormant_products, history, product_catalog=catalog)
            == expected
        )

    def test_weeks_without_sales_reduce_smoothed_demand(self, result_of):
        history = [sale(6, quantity=100), sale(7, quantity=10), sale(14, product="a")]
        expected = [("Tea", MONDAY, 3, approx(51.1)), ("a", day(14), 1, approx(1))]
        assert result_of(products.smoothed_weekly_demand, history) == expected

    def test_discount_regression_requires_30_purchases(self, result_of):
        pair = [sale(discount_pct=0.0, quantity=2), sale(discount_pct=10.0, quantity=7)]
        history = [
            row | {"category": "a", "client_segment": "premium"} for row in pair * 15
        ]
        history += [row | {"category": "b"} for row in history[1:]]
        assert result_of(products.discount_response, history) == [
            ("a", "premium", 30, approx(0.5), approx(2))
        ]

    def test_products_are_linked_at_exactly_5_percent(self, result_of):
        days_by_product = {
            "a": range(40),
            "b": range(2),
            "c": range(100, 141),
            "d": range(100, 102),
        }
        history = [
            sale(offset, product=name)
            for name in days_by_product
            for offset in days_by_product[name]
        ]
        expected = [
            ("a", "a", 2, 1),
            ("b", "a", 2, 1),
            ("c", "c", 1, 0),
            ("d", "d", 1, 0),
        ]
        assert result_of(products.product_families, history) == expected


class TestSales:
    def test_growth_is_null_when_comparison_month_is_missing(self, result_of):
        monthly_sales = {
            "2025-01": 10.0,
            "2025-02": 0.0,
            "2025-03": 5.0,
            "2026-01": 25.0,
        }
        history = [
            sale(f"{month}-01", total_amount=amount)
            for month, amount in monthly_sales.items()
        ]
        assert result_of(sales.monthly_sales_growth, history) == [
            (None, "2025-01", 10, None, None),
            (None, "2025-02", 0, 0, None),
            (None, "2025-03", 5, None, None),
            (None, "2026-01", 25, None, 2.5),
        ]

    def test_top_products_are_limited_to_five_despite_ties(self, result_of):
        history = [sale(product=name, price=2.0, country="Spain") for name in "edcbaZ"]
        expected = [
            ("Spain", "2025-01", position, name, 2, 1)
            for position, name in enumerate("Zabcd", 1)
        ]
        assert result_of(sales.top_products_by_market, history) == expected

    def test_cube_distinguishes_null_values_from_subtotals(self, result_of):
        history = [
            sale(price=2.0, total_amount=1.5, country=name) for name in ("Spain", None)
        ]
        cube = result_of(sales.sales_cube, history)
        assert len(cube) == 8 * 2 + 8
        assert cube[-3:] == [
            (14, None, None, None, "Spain", 2, 1.5, 1, 1, 1),
            (14, None, None, None, None, 2, 1.5, 1, 1, 1),
            (15, None, None, None, None, 4, 3, 2, 2, 1),
        ]

    def test_discount_cost_truncates_percentages_and_requires_non_null_inputs(
        self, result_of
    ):
        history = [
            sale(discount_pct=7.9, price=10.0, total_amount=9.21),
            sale(discount_pct=7.0, total_amount=1.0),
        ]
        history += [sale(discount_pct=0.5), sale(discount_pct=0.0)]
        expected = [(None, 0, 1, 1, None, None), (None, 7, 2, 2, 10.21, 0.79)]
        assert result_of(sales.discount_cost_by_segment, history) == expected

    def test_net_sales_by_utc_day_and_by_exact_segment(self, result_of):
        history = [
            sale(f"{day(0)} 23:59:59", total_amount=amount, client_segment="a")
            for amount in (0.1, 0.2)
        ]
        history += [
            sale(f"{day(1)} 00:00", client_segment="A"),
            sale(None, total_amount=-1.0),
        ]
        assert result_of(sales.net_sales_by_day, history) == [
            (day(0), 0.3),
            (day(1), None),
            (None, -1),
        ]
        assert result_of(sales.net_sales_by_segment, history) == [
            ("A", None),
            ("a", 0.3),
            (None, -1),
        ]

    def test_preview_is_ordered_by_date_then_id(self, result_of):
        history = [sale(None), *[sale(1)] * 9, sale(0), sale(0, transaction_id=11)]
        preview = result_of(sales.preview_transactions, history)
        assert [row[:2] for row in preview] == list(
            enumerate([11, 11, *range(2, 10)], 1)
        )

    def test_revenue_bridge_rounds_half_cents_away_from_zero_and_reconciles(
        self, result_of
    ):
        history = [sale("2025-01-01", price=price) for price in (1.0, 1.01)] + [
            sale("2026-01-31", price=3.0)
        ]
        history += [
            sale("2025-01-09", product="gone", price=4.0),
            sale("2026-01-09", product="new", price=7.0),
        ]
        history += [sale("2025-02-01", price=9.0)]
        assert result_of(sales.revenue_change_bridge, history) == [
            ("2026-01", None, 6.01, -1.01, 2, 7, 4, 10)
        ]


def test_canonical_spelling_is_chosen_by_catalog_then_frequency_then_sort_order(
    result_of,
):
    names = [
        ("TEA", "Gießen", "b"),
        ("TEA", " Gießen\t", "B"),
        ("Tea ", "GIESSEN", " "),
        ("Téa", "Gießen", None),
    ]
    history = [
        sale(product=product, city=city, country=country)
        for product, city, country in names
    ]
    history += [history[2] | {"transaction_id": 3}] * 5
    result = result_of(
        loading.standardize_history_names, history, product_catalog=[{"product": "Tea"}]
    )
    assert [(row[2], *row[-3:]) for row in result] == [
        ("Tea", "Gießen", "B", True),
        ("Tea", "Gießen", "B", True),
        ("Tea", "Gießen", None, True),
        ("Téa", "Gießen", None, False),
    ]


def test_readers_differ_on_padded_values_and_truncated_lines(result_of):
    # The malformed lines are synthetic test data.
    raw_lines = [
        "transaction_id",
        "1,d,Tea,c,2,3,7",
        "2,d, Tea,c,2,1,7",
        "3,d,Tea,c,5,1",
        "4,d,Tea,c,2,2.0,7",
        "5,d,Tea",
    ]
    export_rows = [
        {"file_name": "a.csv", "line_no": i, "line": line}
        for i, line in enumerate(raw_lines, 1)
    ]
    expected = [(" Tea", 1, 2, 0, 0), ("Tea", 3, 11, 2, 8), ("UNKNOWN", 1, 0, 0, 0)]
    assert (
        result_of(lines.reader_reconciliation, tx_export_lines=export_rows) == expected
    )


class TestFeed:
    def test_delay_of_exactly_two_minutes_is_not_late(self, result_of):
        feed = [
            make_feed_row("10:00:00", quantity=1),
            make_feed_row("09:59:59", quantity=2),
            make_feed_row("25:00:00", quantity=4),
        ]
        assert result_of(live.stream_feed_delays, tx_live=feed) == [
            (parse_utc("2027-01-01 10:02"), 3, 1, 1, 2, 121)
        ]

    def test_defaults_apply_only_to_null_profile_values(self, result_of):
        feed = [
            make_feed_row("10:00:59", client_id=client_id, price=2.0, quantity=3)
            for client_id in (1, 2, None)
        ]
        result = result_of(
            live.stream_sales_by_market,
            tx_live=feed,
            client_profiles=[{"client_id": 1, "country": ""}],
        )
        minute = parse_utc("2027-01-01 10:00")
        assert result == [
            (minute, "", "standard", 1, 3, 6),
            (minute, "Unknown", "standard", 2, 6, 12),
        ]

    def test_lifetime_totals_merge_null_and_empty_product_names(self, result_of):
        feed = [
            make_feed_row("soon", product="", price=1.5, quantity=-2),
            make_feed_row("10:00:00", product="New"),
        ]
        result = result_of(
            live.history_plus_live_totals, [sale(product=None, price=4.0)], tx_live=feed
        )
        assert result == [("New", 0, 0, 0, 0, 0, 0), (None, 1, -2, -1, 4, -3, 1)]
