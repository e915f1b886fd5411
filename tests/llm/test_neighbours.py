import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, collect_rows, table
from tillwise.llm import neighbours
from tillwise.llm.neighbours import RELAXATION, find_nearest_neighbours, compute_recall
from tillwise.llm.vantage_tree import VantagePointTree

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_nearest_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_indices: range, k: int = 10
) -> list[tuple]:
    result = []
    for query_idx in query_indices:
        distances = np.sqrt(
            ((vectors.astype(float) - vectors[query_idx]) ** 2).sum(axis=1)
        )
        top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != ids[query_idx]][
            :k
        ]
        result += [
            (ids[query_idx], rank, ids[i], distances[i])
            for rank, i in enumerate(top_k, 1)
        ]
    return result


def test_unrelaxed_search_is_exact_across_shards_with_ties_and_skew(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 1_500)
    vectors = np.random.default_rng(1).integers(1, 9, (2_000, 4)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), relaxation=1
    )
    assert_rows(
        neighbours_df,
        reference_nearest_neighbours(np.arange(2_000), vectors, range(0, 2_000, 25)),
    )


@pytest.mark.parametrize("dimension", [3, 12, 64])
def test_relaxed_pruning_reduces_comparisons_and_maintains_recall(dimension):
    vectors = np.random.default_rng(2).normal(size=(6_000, dimension))
    ids = np.arange(6_000)
    tree = VantagePointTree(ids, vectors)
    exact, relaxed, aggressive = (
        tree.search(ids[:60], vectors[:60], 10, factor)
        for factor in (1, RELAXATION, 20)
    )
    assert exact.ids.ravel().tolist() == [
        row[2] for row in reference_nearest_neighbours(ids, vectors, range(60))
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact.ids, relaxed.ids)
            ]
        )
        >= 0.9
    )
    assert (relaxed.distances <= RELAXATION * exact.distances).all()
    assert aggressive.compared < relaxed.compared <= exact.compared
    if dimension == 3:
        assert exact.compared < 0.15 * 60 * 6_000


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (-2, [1.0, 1.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <> 1"), k=3
    )
    assert_rows(
        neighbours_df,
        [
            (0, 1, -2, 1.0),
            (0, 2, 1, 5.0),
            (-2, 1, 0, 1.0),
            (-2, 2, 0, 1.0),
            (-2, 3, 1, math.sqrt(18)),
        ],
    )


def test_recall_is_fraction_of_true_neighbours_found(spark):
    exact_df = table(
        spark, "query_id int, vec_id int", [(1, 1), (1, 2), (2, 1), (2, 3)]
    )
    assert (
        compute_recall(
            table(spark, "query_id int, vec_id int", [(1, 2), (1, 3)]), exact_df
        )
        == 0.25
    )


def test_empty_table_has_no_neighbours(spark):
    assert (
        collect_rows(
            find_nearest_neighbours(
                table(spark, VECTORS_SCHEMA, []),
                table(spark, VECTORS_SCHEMA, [(1, [1.0])]),
            )
        )
        == []
    )
