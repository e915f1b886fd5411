"""Test market basket analysis and connected components against brute-force implementations."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import assert_rows, parse_utc, history, count_shuffled_rows, table
from tillwise.operators import baskets
from tillwise.operators.bitmaps import BasketBitmaps
from tillwise.operators.components import connected_components


def create_purchases_df(spark, basket_items):
    """Build a single client's purchase history with one basket per day and every row duplicated."""
    rows = [
        {
            "client_id": 1,
            "date": parse_utc("2025-01-01") + timedelta(days=day),
            "product": product,
            "quantity": 1,
        }
        for day, basket in enumerate(basket_items)
        for product in basket
    ]
    return history(spark, rows * 2)


def count_itemsets(basket_items, sizes):
    return Counter(
        itemset
        for basket in basket_items
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )


@pytest.fixture
def contents():
    rng = random.Random(5)
    products = [f"p{i}" for i in range(40)]
    return [
        rng.sample(products[: rng.choice([14, 40])], rng.choice([1, 2, 2, 3, 4, 5, 12]))
        for _ in range(120)
    ]


@pytest.mark.parametrize(
    ("wide", "bitmap_bytes"), [(2, 10**6), (6, 0), (16, 10**6), (64, 10**6)]
)
def test_frequent_itemsets_are_independent_of_wide_basket_threshold(
    spark, contents, monkeypatch, wide, bitmap_bytes
):
    monkeypatch.setattr("tillwise.operators.bitmaps.BITMAP_LIMIT_BYTES", bitmap_bytes)
    monkeypatch.setattr(baskets, "WIDE_BASKET", wide)
    counts = count_itemsets(contents, (2, 3, 4))
    expected = [
        (itemset, len(itemset), n, n / len(contents))
        for itemset, n in counts.items()
        if n >= 3
    ]
    assert_rows(
        baskets.find_frequent_product_sets(create_purchases_df(spark, contents)),
        expected,
    )


def test_min_support_can_raise_count_threshold(spark, contents):
    itemsets_df = baskets.find_frequent_product_sets(
        create_purchases_df(spark, contents), min_support=Fraction(1, 12), max_size=3
    )
    expected = [
        entry for entry in count_itemsets(contents, (2, 3)).items() if entry[1] >= 10
    ]
    assert expected
    assert_rows(itemsets_df.select("products", "baskets"), expected)


def test_full_catalog_baskets_are_counted_without_pair_explosion(spark):
    catalog = [f"p{i:05d}" for i in range(20_000)]
    basket_items = [
        catalog,
        catalog[1:],
        catalog[:3],
        *([product] for product in catalog),
    ]
    pairs_df = baskets.find_frequent_product_pairs(
        create_purchases_df(spark, basket_items)
    )
    assert_rows(pairs_df, [("p00001", "p00002", 3, 4, 4, 3 * len(basket_items) / 16)])


def test_prunes_pairs_that_cannot_reach_min_count_with_wide_baskets(spark):
    rng = random.Random(7)
    products = [f"p{i}" for i in range(120)]
    basket_items = [rng.sample(products, size) for size in [110] * 8 + [30] * 40]
    counts = count_itemsets(basket_items, (2,))
    pairs_df = baskets._find_frequent_pairs(
        baskets.Baskets.of(create_purchases_df(spark, basket_items), min_count=14)
    )
    expected = [(n,) for n in counts.values() if n >= 14]
    assert expected
    assert_rows(pairs_df.select("baskets"), expected)
    assert count_shuffled_rows(pairs_df) < 3 * len(counts)


def test_bitmaps_allocate_no_space_for_infrequent_items(spark):
    item_a, item_b, item_c = items = [10**7, 10**7 + 1, 10**7 + 5]
    wide_baskets_df = table(
        spark,
        "basket bigint, items array<int>, weight bigint",
        [(0, items, 2), (1, items[:2], 1)],
    )
    itemsets_df = table(
        spark,
        "prefix array<int>, item int, baskets bigint",
        [([item_a, item_b], item_c, 4)],
    )
    assert_rows(
        BasketBitmaps.of(wide_baskets_df)
        .added_to(itemsets_df)
        .select("item", "baskets"),
        [(item_c, 6)],
    )


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(500, 700)),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ] * 2

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(
        connected_components(table(spark, "one int, other int", edges)), expected
    )
