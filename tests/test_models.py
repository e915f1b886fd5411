"""Test that models outperform simple baselines on holdout data without data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, parse_utc, history, collect_rows, run_sql, table
from tillwise.models.anomalies import score_anomalies
from tillwise.models.churn import churn_scores
from tillwise.models.clusters import cluster_clients
from tillwise.models.forecast import backtest_demand, forecast_demand
from tillwise.models.recommend import recommend_products
from tillwise.models.segments import classify_segments
from tillwise.models.spike_limits import SpikeLimits
from tillwise.plans import clients, live, products
from tillwise.plans.sql_parts import FEED_CTE
from tillwise.sources.tables import TABLE_SCHEMAS, read_history


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def bought(data_dir):
    """Return all dated purchases with their age in days relative to the latest purchase."""
    sql = """
        SELECT client_id, product, quantity, max(date::DATE) OVER () - date::DATE AS age
        FROM tx_history WHERE quantity > 0 AND date IS NOT NULL"""
    return run_sql(data_dir, sql).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def sale(client_id, product, day_offset, quantity=1, **overrides):
    date = parse_utc("2025-01-01") + timedelta(days=day_offset)
    return {
        "client_id": client_id,
        "product": product,
        "date": date,
        "quantity": quantity,
    } | overrides


class TestForecast:
    def test_outperforms_historical_mean_baseline(self, spark, data_dir, bought):
        result = to_pandas(products.demand_forecast(spark, data_dir))
        purchases = bought.dropna(subset="product")
        train = purchases[purchases.age >= 28]
        holdout = purchases[purchases.age < 28]
        baseline = 7 * train.groupby("product").quantity.sum() / (train.age.max() - 27)
        actual = holdout.groupby(["product", 4 - holdout.age // 7]).quantity.sum()

        assert len(result) == 4 * len(baseline) and (result.forecast_units >= 0).all()
        assert list(result.actual_units) == [
            actual.get(key, 0) for key in zip(result["product"], result.week)
        ]
        model_rmse = np.mean((result.forecast_units - result.actual_units) ** 2) ** 0.5
        baseline_rmse = (
            np.mean((result["product"].map(baseline) - result.actual_units) ** 2) ** 0.5
        )
        assert model_rmse < 0.9 * baseline_rmse

    def test_holdout_quantities_do_not_affect_forecast(self, spark, data_root):
        tx = read_history(spark, str(data_root / "sf0.001"))
        factor = F.when(F.col("date") >= parse_utc("2026-12-04"), 9).otherwise(1)
        inflated_df = tx.withColumn("quantity", F.col("quantity") * factor)
        assert_rows(
            backtest_demand(inflated_df).drop("actual_units"),
            collect_rows(backtest_demand(tx).drop("actual_units")),
        )

    def test_steady_new_and_discontinued_products(self, spark):
        days = {"steady": range(700), "new": range(600, 700), "gone": range(100)}
        tx = history(
            spark,
            [
                sale(1, name, day, quantity=2, category=name)
                for name in days
                for day in days[name]
            ],
        )
        units = {
            "gone": pytest.approx(0, abs=0.001),
            "new": pytest.approx(14),
            "steady": pytest.approx(14),
        }
        expected = [
            (product, 1, date(2026, 12, 2), units[product]) for product in units
        ]
        assert sorted(collect_rows(forecast_demand(tx, weeks=1))) == expected

    def test_old_purchases_and_spike_magnitude_affect_forecast(self, spark):
        sales = [
            sale(1, product, day)
            for product in ("peak", "higher peak")
            for day in range(300, 400)
        ]
        sales += (
            [sale(1, "peak", 390)] * 50
            + [sale(1, "higher peak", 390)] * 500
            + [sale(1, "long ago", 100)]
        )
        units = dict(
            collect_rows(
                forecast_demand(history(spark, sales), weeks=1).select(
                    "product", "forecast_units"
                )
            )
        )
        assert units["long ago"] > 0 and 7 < units["peak"] < units["higher peak"] < 14

    def test_outlook_total_is_within_factor_of_two_of_last_four_weeks(
        self, spark, data_dir, bought
    ):
        result = to_pandas(products.demand_outlook(spark, data_dir))
        purchases = bought.dropna(subset="product")
        assert (
            len(result) == 4 * purchases["product"].nunique()
            and result.week_start.nunique() == 4
        )
        assert (
            0.5
            < result.forecast_units.sum() / purchases[purchases.age < 28].quantity.sum()
            < 2
        )


class TestRecommendations:
    def test_outperforms_popularity_baseline(self, spark, data_dir, bought):
        result = to_pandas(
            products.product_recommendations(spark, data_dir)
        ).sort_values(["client_id", "position"])
        purchases = bought.dropna()
        train = purchases[purchases.age >= 90]
        holdout = purchases[purchases.age < 90]
        products_by_client = train.groupby("client_id")["product"].agg(set)
        buyer_counts = train.groupby("product").client_id.nunique()
        popular = sorted(
            buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            (client, product)
            for client, purchased in products_by_client.items()
            for product in [
                product
                for product in popular[: len(purchased) + 10]
                if product not in purchased
            ][:10]
        }
        recommended = set(zip(result.client_id, result["product"]))
        relevant = set(zip(holdout.client_id, holdout["product"]))

        assert list(result.position) == list(range(1, 11)) * len(
            products_by_client
        ) and len(recommended) == len(result)
        assert not recommended & set(zip(train.client_id, train["product"]))
        assert result.groupby("client_id").score.is_monotonic_decreasing.all()
        assert len(recommended & relevant) > 1.25 * len(baseline & relevant)

    def test_cooccurrence_includes_purchases_far_apart_in_client_history(self, spark):
        def make_sales(client, first_product, last_product):
            filler_sales = [sale(client, f"staple {i}", 1 + i) for i in range(30)]
            return [
                sale(client, first_product, 0),
                *filler_sales,
                sale(client, last_product, 700),
            ]

        sales = [
            row for client in range(20) for row in make_sales(client, "tent", "stove")
        ]
        sales += [
            row
            for client in range(20, 40)
            for row in make_sales(client, "easel", "brush")
        ]
        result = recommend_products(
            history(spark, [*sales, sale(98, "tent", 0), sale(99, "easel", 0)]), k=40
        )
        ranks = {
            row[:2]: row[2]
            for row in collect_rows(result.select("client_id", "product", "position"))
        }
        assert (
            ranks[98, "stove"] < ranks[98, "brush"]
            and ranks[99, "brush"] < ranks[99, "stove"]
        )

    def test_recommends_all_unpurchased_products_in_small_catalog(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr("tillwise.models.recommend.ITEMS_PER_BLOCK", 2)
        sales = [
            sale(1, "a", 0),
            sale(1, "b", 1),
            sale(1, "c", 2),
            sale(2, "c", 0),
            sale(2, "a", 0, quantity=-1),
        ]
        sales += [sale(None, "guest's", 0), sale(3, None, 0), sale(4, "held out", 100)]
        result = recommend_products(history(spark, sales), held_out_days=90)
        assert_rows(result.select("client_id", "product"), [(2, "a"), (2, "b")])


class TestChurn:
    def test_ranks_churned_clients_above_retained_ones(self, spark, data_dir, bought):
        result = to_pandas(clients.client_churn_scores(spark, data_dir))
        ages = bought.groupby("client_id").age.agg(["min", "max"])
        assert (
            dict(zip(result.client_id, result.churned))
            == (ages["min"] >= 90)[ages["max"] >= 90].to_dict()
        )
        assert result.churn_score.between(0, 1).all()
        num_churned = result.churned.sum()
        num_retained = (~result.churned).sum()
        mann_whitney_u = (
            result.churn_score.rank()[result.churned].sum()
            - num_churned * (num_churned + 1) / 2
        )
        assert mann_whitney_u / (num_churned * num_retained) >= 0.8

    def test_holdout_purchases_do_not_affect_scores(self, spark):
        rng = random.Random(7)
        train_sales = [
            sale(rng.randrange(60), "a", rng.randrange(300)) for _ in range(300)
        ]

        def compute_scores(returning_clients):
            tx = history(
                spark,
                train_sales + [sale(client, "a", 389) for client in returning_clients],
            )
            return dict(collect_rows(churn_scores(tx, hold_out=True).drop("churned")))

        assert compute_scores(range(10)) == pytest.approx(
            compute_scores(range(30, 60)), abs=1e-6
        )

    def test_falls_back_to_recency_when_history_is_too_short(self, spark):
        assert_rows(
            churn_scores(history(spark, [sale(1, "a", 0), sale(2, "a", 30)])),
            [(1, 0.25), (2, 0.0)],
        )


class TestSegments:
    def test_outperforms_majority_class_baseline(self, spark, data_dir):
        result = to_pandas(clients.segment_classifier(spark, data_dir))
        holdout = result[result.held_out]
        assert set(result.predicted_segment) == {"standard", "premium", "business"}
        assert (
            0.15 < len(holdout) / result.known_segment.count() < 0.25
            and holdout.known_segment.notna().all()
        )
        accuracy = (holdout.known_segment == holdout.predicted_segment).mean()
        assert (
            accuracy >= holdout.known_segment.value_counts(normalize=True).max() + 0.1
        )

    @pytest.mark.parametrize("segment", ["business", "standard", "PREMIUM"])
    def test_classifies_every_purchaser_with_minimal_training_data(
        self, spark, segment
    ):
        tx = history(
            spark,
            [
                {"client_id": 1, "quantity": 9},
                {"client_id": 2, "quantity": 1, "price": 0.0},
            ],
        )
        profiles_df = table(
            spark, TABLE_SCHEMAS["client_profiles"], [(1, segment, None, None)]
        )
        label = segment if segment.islower() else None
        expected = [
            (1, label, False, label or "standard"),
            (2, None, False, label or "standard"),
        ]
        assert_rows(classify_segments(tx, profiles_df, held_out_share=0), expected)


class TestClusters:
    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_within_cluster_variance_is_low(self, spark, data_root, scale):
        result = to_pandas(clients.client_clusters(spark, str(data_root / scale)))
        features = np.log1p(result[["recency_days", "purchase_days", "units"]])
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(result.cluster).mean()
        squared_distances = (
            (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == list(range(5))
        assert (squared_distances.argmin(axis=1) == result.cluster).mean() >= 0.95
        assert (
            squared_distances[result.index, result.cluster].sum()
            <= 0.35 * (features**2).to_numpy().sum()
        )

    @pytest.mark.parametrize("count", [1, 3])
    def test_identical_clients_share_a_cluster(self, spark, count):
        result = cluster_clients(
            history(spark, [sale(client, "a", 0) for client in range(count)])
        )
        assert_rows(result, [(client, 0, 1, 1, 0) for client in range(count)])


def test_only_injected_data_entry_errors_are_flagged_as_anomalies(spark):
    rng = random.Random(8)

    def make_normal_sale(client):
        return {
            "client_id": client,
            "client_segment": "business" if client < 5 else "standard",
            "product": "Lamp",
            "price": rng.uniform(95, 105),
            "quantity": rng.randint(1, 20 if client < 5 else 3),
            "discount_pct": rng.choice([0.0, 5.0]),
        }

    errors = [
        {"price": 1000.0},
        {"price": 0.0},
        {"quantity": 20},
        {"quantity": -20},
        {"discount_pct": 100.0},
    ]
    sales = [make_normal_sale(10 + i) | error for i, error in enumerate(errors)]
    sales += [make_normal_sale(rng.randrange(100)) for _ in range(3000)] + [
        {},
        {"product": "Rare", "price": 1.0},
    ]
    # Neither should be flagged: one product is on promotion and the other is always bought in bulk.
    sales += [
        make_normal_sale(client) | {"product": "Sofa", "discount_pct": 40.0}
        for client in range(20, 25)
    ]
    sales += [
        make_normal_sale(client) | {"product": "Screw", "quantity": 24}
        for client in range(30, 60)
    ]
    result = score_anomalies(history(spark, sales))
    reasons = ["price", "price", "quantity", "quantity", "discount"]
    assert_rows(
        result.where("is_anomaly").select("transaction_id", "reason"),
        enumerate(reasons, 1),
    )
    assert result.where(F.col("anomaly_score").between(0, 1e6)).count() == len(sales)


def test_spike_limits_detect_flash_sales_with_few_false_positives(spark, data_dir):
    sql = f"""
        WITH {FEED_CTE} SELECT date_trunc('minute', date) AS minute, product FROM feed
        WHERE quantity > 0 AND date IS NOT NULL GROUP BY 1, 2
        QUALIFY count(*) > sum(count(*)) OVER (PARTITION BY minute) / 3"""
    expected_spikes = set(collect_rows(run_sql(data_dir, sql)))
    alerts = {
        row[:2]
        for row in collect_rows(live.stream_learned_spike_alerts(spark, data_dir))
    }
    assert expected_spikes and expected_spikes <= alerts
    assert len(alerts) <= 2 * len(expected_spikes)


def test_spike_limits_scale_with_product_share_and_feed_volume(spark):
    limits = SpikeLimits.fit(
        history(
            spark, [sale(1, product, 0, 2) for product in ["a", "b"] * 100 + ["slow"]]
        )
    )
    normal = {"a": 500, "b": 480, "slow": 6}
    peak = {"a": 5000, "b": 5100, "slow": 50}
    volumes = [normal] * 5 + [
        normal | {"slow": 60},
        normal,
        normal | {"a": 1000},
        normal | {"new": 30},
        peak,
    ]
    start = parse_utc("2027-01-01 21:00")
    rows = [
        (start + timedelta(minutes=i), *item, 2)
        for i, units in enumerate(volumes)
        for item in units.items()
    ]
    rows.append((start, "one outsized order", 200, 200))
    alerts = limits.alerts(
        table(
            spark,
            "minute_start timestamp, product string, units long, largest_order int",
            rows,
        )
    )
    expected = [
        (start + timedelta(minutes=i), product)
        for i, product in [(5, "slow"), (7, "a"), (8, "new")]
    ]
    assert_rows(alerts.select("minute_start", "product"), expected)


def test_spike_limits_apply_time_decay_to_purchases(spark):
    limits = SpikeLimits.fit(
        history(
            spark, [sale(1, "old", 0, quantity=16), sale(1, "new", 120, quantity=3)]
        )
    )
    assert_rows(limits.shares, [("old", 0.25), ("new", 0.75)])


def test_spike_limits_are_robust_to_single_outlier_order(spark):
    limits = SpikeLimits.fit(
        history(
            spark,
            [sale(1, "a", 0, quantity=2)] * 999 + [sale(1, "b", 0, quantity=10**9)],
        )
    )
    assert (limits.large_order, limits.dispersion) == (2, pytest.approx(2, rel=0.01))
