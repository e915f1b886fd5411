"""Running aggregates over groups of any size.

A Spark window processes each group in a single task, which does not scale to a global ranking or a
skewed key, such as a client with a third of the rows. This module range-partitions the rows evenly by
sort order, runs a window within each partition, and merges in the aggregate of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.sources.scratch import materialize


@dataclass(frozen=True)
class Running:
    """A running aggregate that can be computed per partition, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow

    def before_current_row(self) -> "Running":
        return replace(self, frame_end=-1)


def running_sum(value: ColumnOrName) -> Running:
    return Running(
        as_column(value),
        F.sum,
        lambda acc, partial: F.coalesce(acc + partial, acc, partial),
    )


def running_count() -> Running:
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName) -> Running:
    """Build a running maximum. For a struct starting with the sort columns, this is the latest non-null value."""
    return Running(as_column(value), F.max, F.greatest)


@dataclass(frozen=True)
class OrderedScan:
    """A materialized, range-partitioned DataFrame for computing running aggregates that share a sort order."""

    ranged: DataFrame
    group_by: tuple[str, ...]
    order_by: tuple[ColumnOrName, ...]
    ranges: int
    needs_placing: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        group_by: Sequence[str] = (),
    ) -> "OrderedScan":
        # Range boundaries are sampled, so checkpoint to keep them stable across later passes.
        partitioned = df.repartitionByRange(*group_by, *order_by)
        materialized = materialize(
            partitioned.withColumn("_range", F.spark_partition_id())
        )
        num_partitions = materialized.rdd.getNumPartitions()
        return cls(
            materialized,
            tuple(group_by),
            tuple(order_by),
            num_partitions,
            needs_placing=num_partitions > 1,
        )

    def add(self, **aggregates: Running) -> "OrderedScan":
        """Add running aggregates. Later calls can reference columns added by earlier ones."""
        range_window = Window.partitionBy("_range", *self.group_by).orderBy(
            *self.order_by
        )
        # Hash partitioning on the range ID would assign several ranges to some tasks and none to others.
        df = (
            self.ranged.repartitionById(self.ranges, "_range")
            if self.needs_placing
            else self.ranged
        )
        df = df.withColumns(
            {
                name: spec.aggregate(spec.value).over(
                    range_window.rowsBetween(Window.unboundedPreceding, spec.frame_end)
                )
                for name, spec in aggregates.items()
            }
        )
        if self.ranges > 1:
            # At most two groups per range carry over, so the broadcast size is independent of the row count.
            df = (
                df.withColumn("_group", self._group())
                .join(
                    F.broadcast(self._carried(aggregates)), ["_range", "_group"], "left"
                )
                .withColumns(
                    {
                        name: spec.combine(F.col("_carried")[name], F.col(name))
                        for name, spec in aggregates.items()
                    }
                )
                .drop("_group", "_carried")
            )
        return replace(self, ranged=df, needs_placing=False)

    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")

    def _group(self) -> Column:
        # Wrapping the keys in a struct makes the join null-safe.
        return F.struct(*self.group_by) if self.group_by else F.lit(0)

    def _carried(self, aggregates: dict[str, Running]) -> DataFrame:
        """Aggregate over all preceding ranges for the first and last group of each range."""
        df = self.ranged.withColumn("_group", self._group())
        if self.group_by:
            boundary_groups = df.groupBy("_range").agg(
                F.array(F.min("_group"), F.max("_group")).alias("_ends")
            )
            boundary_groups = boundary_groups.select(
                "_range", F.explode("_ends").alias("_group")
            )
            df = df.join(
                F.broadcast(boundary_groups), ["_range", "_group"], "left_semi"
            )
        partial_aggregates = df.groupBy("_range", "_group").agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        prior_ranges = (
            Window.partitionBy("_group")
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = F.struct(
            *(
                spec.aggregate(name).over(prior_ranges).alias(name)
                for name, spec in aggregates.items()
            )
        )
        return partial_aggregates.select(
            "_range", "_group", carry_over.alias("_carried")
        )
