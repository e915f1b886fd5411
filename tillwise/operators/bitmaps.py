"""Count itemsets in wide baskets by intersecting bitmaps instead of enumerating each basket's subsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import with_position

BITMAP_LIMIT_BYTES = 16 * 1024 * 1024

_ITEMSET_SCHEMA = "prefix array<int>, item int, baskets bigint"


class BasketBitmaps:
    """Broadcast bitmap index of the baskets containing each item, starting at ``first_item``."""

    def __init__(self, bitmaps: Broadcast, first_item: int):
        self._bitmaps = bitmaps
        self._first_item = first_item

    @classmethod
    def of(cls, contents: DataFrame) -> "BasketBitmaps | None":
        """Index ``(basket, items, weight)`` rows; None if there are none, or too many for ``BITMAP_LIMIT_BYTES``."""
        item_bounds = F.min(F.array_min("items")), F.max(F.array_max("items"))
        basket_count, first_item, last_item = contents.agg(
            F.sum("weight"), *item_bounds
        ).first()
        if (
            not basket_count
            or (last_item - first_item + 1) * (basket_count // 64 + 1) * 8
            > BITMAP_LIMIT_BYTES
        ):
            return None
        expanded_baskets = contents.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "weight"))
        )
        words = (
            with_position(expanded_baskets, ["basket", "copy"])
            .select(F.explode("items").alias("item"), "position")
            .groupBy("item", F.shiftright("position", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
            .toArrow()
        )
        bitmaps = np.zeros(
            (last_item - first_item + 1, basket_count // 64 + 1), np.int64
        )
        bitmaps[words["item"].to_numpy() - first_item, words["word"].to_numpy()] = (
            words["bits"].to_numpy()
        )
        return cls(
            contents.sparkSession.sparkContext.broadcast(bitmaps.view(np.uint64)),
            first_item,
        )

    def frequent_alone(self, extensions: DataFrame, min_count: int) -> DataFrame:
        """Return itemsets of a ``prefix`` plus two ``allowed`` items that are frequent in the indexed baskets alone."""
        bitmaps = self._bitmaps
        first_item = self._first_item

        def count_itemsets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                allowed = np.sort(np.array(row["allowed"], np.int32))
                prefix_mask = np.bitwise_and.reduce(
                    bitmaps.value[np.array(row["prefix"]) - first_item]
                )
                masks = bitmaps.value[allowed - first_item] & prefix_mask
                is_frequent = np.bitwise_count(masks).sum(axis=1) >= min_count
                allowed = allowed[is_frequent]
                masks = masks[is_frequent]
                step = 2**16 // (masks.size + 1) + 1
                for start in range(0, len(allowed) - 1, step):
                    counts = np.bitwise_count(
                        masks[start : start + step, None] & masks[start:]
                    ).sum(2, np.int64)
                    first, second = pair_indices = np.nonzero(
                        np.triu(counts >= min_count, 1)
                    )
                    if len(first):
                        prefixes = np.column_stack(
                            [
                                np.tile(row["prefix"], (len(first), 1)),
                                allowed[start + first],
                            ]
                        )
                        prefixes = pa.FixedSizeListArray.from_arrays(
                            prefixes.ravel(), prefixes.shape[1]
                        )
                        columns = [
                            prefixes.cast(pa.list_(pa.int32())),
                            allowed[start + second],
                            counts[pair_indices],
                        ]
                        yield pa.record_batch(columns, ["prefix", "item", "baskets"])

        return extensions.mapInArrow(count_itemsets, _ITEMSET_SCHEMA)

    def added_to(self, itemsets: DataFrame) -> DataFrame:
        """Add counts from the indexed baskets to ``(prefix, item, baskets)`` rows. Itemsets must be the same size."""
        bitmaps = self._bitmaps
        first_item = self._first_item

        def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = 2**20 // bitmaps.value.shape[1] + 1
            for chunk in (
                batch[start : start + step]
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                masks = bitmaps.value[chunk["item"].to_numpy() - first_item]
                for items in (
                    chunk["prefix"].flatten().to_numpy().reshape(len(chunk), -1).T
                ):
                    masks &= bitmaps.value[items - first_item]
                total = chunk["baskets"].to_numpy() + np.bitwise_count(masks).sum(
                    1, np.int64
                )
                yield chunk.set_column(2, "baskets", pa.array(total))

        return itemsets.select("prefix", "item", "baskets").mapInArrow(
            add_counts, _ITEMSET_SCHEMA
        )
