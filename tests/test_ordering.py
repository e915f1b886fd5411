"""Test running aggregates, ranking and data skew handling."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, sort_rows, collect_rows, table
from tillwise.operators.ordered import (
    OrderedScan,
    running_count,
    running_max,
    running_sum,
)
from tillwise.operators.ranking import (
    largest_first,
    order_by_key,
    order_by_measure,
    preview,
    top_k,
    with_position,
)
from tillwise.operators.skew import join_profiles, split_hot_groups

# Expected rank order: ties are broken by code point, and nulls sort last.
RANKED_ROWS = [
    ("b", 9),
    ("B", 5),
    ("a", 5),
    ("Ｚ", 5),
    ("🌿", 5),
    (None, 5),
    ("", -1),
    ("c", None),
]


@pytest.fixture
def skewed_rows():
    """Return rows where about half share one hot key and null keys are also frequent."""
    rng = random.Random(3)
    keys = ["hot"] * 8 + [None] * 3 + list("abcde")
    return [
        (rng.choice(keys), row_id, rng.choice([None, rng.randint(-50, 50)]))
        for row_id in range(3000)
    ]


@pytest.fixture
def unranked(spark):
    return table(
        spark,
        "key string, measure int",
        random.Random(4).sample(RANKED_ROWS, len(RANKED_ROWS)),
    )


def test_running_aggregates_accumulate_across_range_partitions(
    spark, as_if_large, skewed_rows
):
    expected = []
    for _, group in groupby(sort_rows(skewed_rows), key=lambda row: row[0]):
        seen = []
        for position, (key, row_id, value) in enumerate(group, 1):
            preceding_max = max(seen, default=None)
            seen += [] if value is None else [value]
            expected.append(
                (
                    key,
                    row_id,
                    value,
                    position,
                    sum(seen) if seen else None,
                    preceding_max,
                )
            )

    scan = OrderedScan.of(
        table(spark, "key string, no int, value int", skewed_rows),
        ["no"],
        group_by=["key"],
    )
    result = scan.add(
        n=running_count(),
        total=running_sum("value"),
        best=running_max("value").before_current_row(),
    )
    assert_rows(result.rows(), expected)


def test_hot_key_is_split_into_balanced_ranges(spark, as_if_large, skewed_rows):
    scan = OrderedScan.of(
        table(spark, "key string, no int, value int", skewed_rows),
        ["no"],
        group_by=["key"],
    )
    assert (
        max(size for _, size in collect_rows(scan.ranged.groupBy("_range").count()))
        < len(skewed_rows) / 5
    )


def test_running_aggregates_can_be_chained(spark, as_if_large):
    scan = (
        OrderedScan.of(spark.range(200), [F.desc("id")])
        .add(n=running_count())
        .add(total=running_sum("n"))
    )
    assert_rows(
        scan.rows(), zip(reversed(range(200)), range(1, 201), accumulate(range(1, 201)))
    )


def test_sorting(unranked):
    assert collect_rows(order_by_measure(unranked, "measure", "key")) == RANKED_ROWS
    assert collect_rows(order_by_key(unranked, "key")) == sort_rows(RANKED_ROWS)


def test_with_position_and_top_k(unranked, as_if_large):
    sort_order = largest_first("measure", "key")
    expected = [(*row, position) for position, row in enumerate(RANKED_ROWS, 1)]
    assert_rows(with_position(unranked, sort_order), expected)
    assert_rows(top_k(unranked, 3, sort_order), expected[:3])
    assert_rows(
        top_k(unranked, 1, ["key"], group_by=["measure"]).select("key"),
        [("b",), (None,), ("",), ("c",)],
    )


def test_preview(unranked):
    assert preview(unranked, 3).count() == 3
    assert collect_rows(preview(unranked, 2, largest_first("measure", "key"))) == [
        (1, "b", 9),
        (2, "B", 5),
    ]


def test_split_hot_groups_isolates_only_skewed_keys(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key")
    )
    non_skewed_df, skewed_df = split_hot_groups(df, "key")
    assert collect_rows(skewed_df.groupBy("key").count()) == [(-1, 30_000)]
    assert non_skewed_df.count() == 60_000
    assert split_hot_groups(non_skewed_df, "key")[1] is None


def test_non_broadcast_profile_join_produces_balanced_partitions(spark, as_if_large):
    join_key = F.when(F.col("id") % 3 == 0, -1).when(
        F.col("id") % 3 == 1, F.col("id") % 500
    )
    df = spark.range(6000).withColumn("key", join_key)
    profiles_df = df.groupBy("key").count()
    joined_df = join_profiles(df, profiles_df, ["key"], size="count", spread_by="id")
    assert_rows(joined_df, collect_rows(df.join(profiles_df, "key", "left")))
    assert (
        max(
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 6000 / 3
    )
