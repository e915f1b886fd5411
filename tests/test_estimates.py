"""Test that approximate aggregates and samples stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import collect_rows, run_sql
from tillwise.operators.clients import sample_client_panel
from tillwise.operators.sketches import estimate_category_overlap
from tillwise.operators.words import frequent_words
from tillwise.plans import clients, estimates, live, words
from tillwise.plans.sql_parts import FEED_CTE, HISTORY_CTE, NET_SALES


@pytest.fixture(scope="module", params=["shop", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "shop":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


def exact(data_dir, sql):
    return collect_rows(run_sql(data_dir, sql))


def approx_count(count, of=None):
    return pytest.approx(count, abs=max(2, 0.05 * (of or count)))


def test_distinct_clients(spark, data_dir):
    sql = f"""
        WITH {HISTORY_CTE} SELECT month, country, count(DISTINCT client_id), count(*) FROM history
        WHERE COLUMNS(['client_id', 'date', 'country']) IS NOT NULL GROUP BY CUBE (month, country)"""
    expected = {
        (month, country): (approx_count(n_clients), n_rows)
        for month, country, n_clients, n_rows in exact(data_dir, sql)
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_distinct_clients(spark, data_dir))
    } == expected


def test_streaming_active_clients(spark, data_dir):
    sql = f"""
        WITH {FEED_CTE} SELECT window_start, window_end, count(*), count(DISTINCT client_id)
        FROM windowed WHERE client_id IS NOT NULL GROUP BY ALL"""
    expected = {
        (start, end): (n_rows, approx_count(n_clients))
        for start, end, n_rows, n_clients in exact(data_dir, sql)
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(live.stream_approx_active_clients(spark, data_dir))
    } == expected


def test_amount_quantiles(spark, data_dir):
    sql = "SELECT category, client_segment, list(total_amount) FROM tx_history WHERE total_amount NOT NULL GROUP BY ALL"
    amounts_by_group = {row[:2]: row[2] for row in exact(data_dir, sql)}
    actual = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (*group, p) for group in amounts_by_group for p in (25, 50, 75, 90, 99)
    }
    for category, segment, percentile, amount, n_transactions in actual:
        amounts = amounts_by_group[category, segment]
        assert n_transactions == len(amounts) and amount in amounts
        assert (
            100 * sum(value < amount for value in amounts)
            <= (percentile + 0.5) * n_transactions
        )
        assert (
            100 * sum(value <= amount for value in amounts)
            >= (percentile - 0.5) * n_transactions
        )


def test_category_overlap(spark, data_dir):
    sql = """
        SELECT category, list(DISTINCT client_id) FROM tx_history
        WHERE quantity > 0 AND client_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""
    buyers = {category: set(ids) for category, ids in exact(data_dir, sql)}
    expected = {
        (a, b): (
            approx_count(len(buyers[a] | buyers[b])),
            approx_count(len(buyers[a] & buyers[b]), of=len(buyers[a] | buyers[b])),
        )
        for a in buyers
        for b in buyers
        if a < b
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_category_overlap(spark, data_dir))
    } == expected


def test_category_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def create_buyers_df(category, start, end):
        client_ids_df = spark.range(start, end).toDF("client_id")
        return client_ids_df.withColumns(
            {"category": F.lit(category), "quantity": F.lit(1)}
        )

    overlap_df = estimate_category_overlap(
        create_buyers_df("a", 0, 300_000).union(create_buyers_df("b", 200_000, 600_000))
    )
    assert collect_rows(overlap_df) == [
        ("a", "b", approx_count(600_000), approx_count(100_000, of=600_000))
    ]


def test_frequent_words(spark, data_dir):
    exact_counts = dict(exact(data_dir, words.WORD_COUNT_SQL))
    total = sum(exact_counts.values())
    estimated_counts = dict(
        collect_rows(words.find_approx_frequent_words(spark, data_dir))
    )
    assert {
        word for word, n in exact_counts.items() if n >= 0.001 * total
    } <= estimated_counts.keys()
    for word, estimate in estimated_counts.items():
        assert (
            exact_counts[word] >= 0.0005 * total
            and abs(estimate - exact_counts[word]) <= 0.0005 * total
        )


def test_frequent_words_with_long_tail_of_unique_words(spark):
    row_id = F.col("id")
    word = (
        F.when(row_id < 600, "early")
        .when(row_id % 900 == 0, "scattered")
        .otherwise(row_id.cast("string"))
    )
    estimated_counts = dict(
        collect_rows(
            frequent_words(
                spark.range(600_000, numPartitions=6).select(word.alias("text")), "text"
            )
        )
    )
    assert estimated_counts == pytest.approx({"early": 600, "scattered": 666}, abs=150)


def test_panel_samples_ten_percent_of_clients_with_all_their_rows(spark, data_dir):
    sql = f"SELECT client_id, count(*), coalesce({NET_SALES}, 0) FROM tx_history WHERE client_id NOT NULL GROUP BY 1"
    all_clients = set(exact(data_dir, sql))
    sampled_clients = collect_rows(clients.client_panel_sample(spark, data_dir))
    assert set(sampled_clients) <= all_clients
    assert (
        abs(len(sampled_clients) - 0.1 * len(all_clients))
        <= 1.5 * math.sqrt(len(all_clients)) + 1
    )


def test_panel_membership_is_stable_when_rows_are_added(spark):
    def sample_members(n_clients, seed=0):
        return set(
            collect_rows(
                sample_client_panel(
                    spark.range(n_clients).toDF("client_id").repartition(3), seed=seed
                )
            )
        )

    assert sample_members(1000) == {
        member for member in sample_members(2000) if member[0] < 1000
    }
    assert sample_members(1000) != sample_members(1000, seed=1)
