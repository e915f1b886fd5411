"""Tests that synthetic transactions follow the generation rules and are independent of partitioning."""

import math
from collections import Counter

import pytest

from tests.support import assert_rows, collect_rows, table
from tillwise.operators.audits import check_amounts, audit_segment_rules
from tillwise.operators.synthetic import synthesize_transactions
from tillwise.plans import loading
from tillwise.schema import SEGMENT_ORDER_RULES
from tillwise.sources.sample_shop import build_sample_catalog, build_sample_profiles
from tillwise.sources.tables import TABLE_SCHEMAS, read_table

NUM_ROWS = 30_000
CATALOG = [
    ("Lamp", "Décor", 100.0, 97),
    ("Pen", None, 1.5, 1),
    ("Tea", "Food", 3.0, 2),
    ("Unplanned", "Food", 3.0, 0),
    ("Unrated", "Food", 3.0, None),
    ("Unpriced", "Food", None, 5),
]
PROFILES = [
    (-4, "standard", "Lyon", "France"),
    (10**15, "premium", None, None),
    (7, "business", "Sfax", "Tunisia"),
    (8, " premium ", "Lyon", "France"),
    (9, None, "Lyon", "France"),
]


def generate_transactions(spark, seed=1, profiles=PROFILES):
    catalog_df = table(spark, TABLE_SCHEMAS["product_catalog"], CATALOG)
    return synthesize_transactions(
        catalog_df,
        table(spark, TABLE_SCHEMAS["client_profiles"], profiles),
        NUM_ROWS,
        seed,
    )


def assert_matches_distribution(values, weights):
    counts = Counter(values)
    assert counts.keys() == weights.keys()
    for value, weight in weights.items():
        prob = weight / sum(weights.values())
        assert abs(counts[value] - prob * len(values)) < 5 * math.sqrt(
            len(values) * prob * (1 - prob)
        )


def test_sampled_values_match_expected_distributions(spark):
    tx = generate_transactions(spark).toArrow().to_pandas()
    assert sorted(tx.transaction_id) == list(range(1, NUM_ROWS + 1))
    assert_matches_distribution(
        list(zip(tx["product"], tx.category)), {row[:2]: row[3] for row in CATALOG[:3]}
    )
    assert_matches_distribution(
        list(zip(tx.client_id, tx.client_segment, tx.city, tx.country)),
        dict.fromkeys(PROFILES[:3], 1),
    )
    assert_matches_distribution(tx.date.dt.year, {2025: 1, 2026: 1})
    lamp_prices = tx.price[tx["product"] == "Lamp"]
    assert (lamp_prices.min(), lamp_prices.max(), round(lamp_prices.mean())) == (
        95,
        105,
        100,
    )
    for segment, rules in SEGMENT_ORDER_RULES.items():
        segment_tx = tx[tx.client_segment == segment]
        assert_matches_distribution(
            segment_tx.quantity, dict.fromkeys(range(1, rules.max_quantity + 1), 1)
        )
        assert_matches_distribution(segment_tx.discount_pct, Counter(rules.discounts))


def test_seed_determines_rows_regardless_of_partitioning(spark, request):
    rows = collect_rows(generate_transactions(spark))
    request.getfixturevalue("as_if_large")
    assert_rows(generate_transactions(spark, profiles=PROFILES[::-1]), rows)
    assert not set(collect_rows(generate_transactions(spark, seed=2))) & set(rows)


def test_raises_without_eligible_clients(spark):
    with pytest.raises(ValueError, match="no client"):
        generate_transactions(spark, profiles=PROFILES[3:])


def test_generated_table_passes_audits(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    tx = loading.synthesize_transactions(spark, data_dir)
    assert (
        check_amounts(tx).where("agrees").count()
        == 10 * read_table(spark, data_dir, "client_profiles").count()
    )
    assert audit_segment_rules(tx).isEmpty()


def test_sample_catalog_and_profiles_have_expected_counts(spark):
    assert build_sample_catalog(spark).count() == 26
    profiles_df = build_sample_profiles(spark)
    segment_counts = [("standard", 80_000), ("premium", 15_000), ("business", 5000)]
    assert_rows(profiles_df.groupBy("client_segment").count(), segment_counts)
    assert profiles_df.where(
        "city = 'Paris' AND country = 'France'"
    ).count() == pytest.approx(100_000 * 15 / 80, rel=0.03)
