"""Utilities for detecting and handling skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import fits_broadcast, materialize

# Smaller groups do not overload a task, regardless of their share of the table.
MIN_HOT_ROWS = 20_000


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """Return keys whose row count (column ``size``) exceeds both half a shuffle partition and ``MIN_HOT_ROWS``.

    There are fewer than twice as many hot keys as partitions, so the result is safe to broadcast.
    """
    half_partition_rows = key_counts.agg(F.sum(size)).scalar() / (
        2 * get_shuffle_partitions(key_counts.sparkSession)
    )
    is_hot = F.col(size) > F.greatest(half_partition_rows, F.lit(MIN_HOT_ROWS))
    return F.broadcast(materialize(key_counts.filter(is_hot).select(*keys)))


def split_hot_groups(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows (``None`` if no key is hot). ``key`` must be non-null."""
    hot_keys = find_hot_keys(df.groupBy(key).count(), [key], "count")
    if hot_keys.isEmpty():
        return df, None
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def join_profiles(
    df: DataFrame, profiles: DataFrame, keys: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` to one profile per key. The profile column ``size`` holds the key's row count.

    Profiles are broadcast if they are small enough. Otherwise a salted join is used: rows with hot
    or null keys are distributed across shuffle partitions by a hash of the ``spread_by`` column,
    and only the profiles for those keys are replicated for each salt value.
    """
    keys = list(keys)
    profiles = materialize(profiles)
    if fits_broadcast(profiles):
        return df.join(F.broadcast(profiles), keys, "left")

    hot_keys = find_hot_keys(profiles, keys, size).withColumn("_is_hot", F.lit(True))
    needs_salt = F.greatest("_is_hot", *(F.col(key).isNull() for key in keys))
    num_salts = F.when(needs_salt, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.hash(spread_by), num_salts)
    )
    salted_profiles = profiles.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_is_hot")
        .join(salted_profiles.drop("_is_hot"), [*keys, "_salt"], "left")
        .drop("_salt")
    )
