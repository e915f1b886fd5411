"""Bloom filter that avoids shuffling rows with no join match, however many keys the other side has."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import materialize

# These cap the filter at 32 MB. Beyond 16 million keys it stops growing and the false positive rate rises.
MAX_BLOCKS = 2**18
_KEYS_PER_BLOCK = 64
_WORDS_PER_BLOCK = 16


@dataclass(frozen=True)
class KeySieve:
    """A blocked Bloom filter, stored as a DataFrame that is always small enough to broadcast."""

    hashed: Column
    block: Column
    # One (_block, _words) row per non-empty block.
    bits: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySieve":
        """Build the filter from a single-column DataFrame of distinct keys, which should be materialized."""
        (key_field,) = keys.schema
        key_hash = F.xxhash64(F.col(key_field.name).cast(key_field.dataType))
        block_index = F.shiftrightunsigned(key_hash, 32) % min(
            keys.count() // _KEYS_PER_BLOCK + 1, MAX_BLOCKS
        )
        words = (
            F.bit_or(F.when(F.col("word") == i, F.col("mask")))
            for i in range(_WORDS_PER_BLOCK)
        )
        bits = (
            keys.withColumn("_block", block_index)
            .repartition("_block")
            .select(
                "_block",
                _word_index(key_hash).alias("word"),
                _bit_mask(key_hash).alias("mask"),
            )
            .groupBy("_block")
            .agg(F.array(*words).alias("_words"))
        )
        return cls(key_hash, block_index, materialize(bits))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without shuffling either."""
        joined = df.join(F.broadcast(self.bits), self.block == F.col("_block"), "left")
        mask = _bit_mask(self.hashed)
        may_match = (
            F.get("_words", _word_index(self.hashed)).bitwiseAND(mask).eqNullSafe(mask)
        )
        return joined.filter(may_match).drop("_block", "_words"), joined.filter(
            ~may_match
        ).drop("_block", "_words")


def _word_index(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 24), _WORDS_PER_BLOCK).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
