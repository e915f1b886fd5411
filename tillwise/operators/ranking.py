"""Sorting, ranking and top-k. Ties are always broken by key, so ordering is deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName
from tillwise.operators.ordered import OrderedScan, running_count


def largest_first(measure: str, key: str) -> list[Column]:
    """Return the standard ranking order: measure descending, then key by code point, with nulls last."""
    return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]


def order_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    return df.orderBy(*largest_first(measure, key))


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col(key).asc_nulls_last())


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, globally or per group, without shuffling a whole group to a single task."""
    ranked = OrderedScan.of(df, order_by, group_by).add(position=running_count()).rows()
    return ranked.select(*df.columns, F.col("position").cast("int"))


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows, globally or per group, with their ``position``.

    Each task keeps only its local top ``k`` before the shuffle, so large groups add no shuffle cost.
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``n`` rows. With ``order_by``, the result is deterministic and includes a ``position``."""
    if not order_by:
        return df.limit(n)
    return top_k(df, n, order_by).select("position", *df.columns)
