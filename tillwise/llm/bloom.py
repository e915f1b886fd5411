"""A log-frequency Bloom filter: approximate counts in a few bits per key.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A key whose count has bit
length L is inserted as the events (key, 1) to (key, L), and a lookup probes successive levels until the
first miss. Levels are never underestimated, and are overestimated with probability ``FALSE_POSITIVE_RATE``.
"""

import math
from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import mix_hashes

FALSE_POSITIVE_RATE = 0.01

# Space-optimal filter parameters for the target false positive rate.
_BITS_PER_EVENT = -math.log(FALSE_POSITIVE_RATE) / math.log(2) ** 2
_NUM_HASHES = round(_BITS_PER_EVENT * math.log(2))
_MAX_LEVEL = 63


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashed keys into equal-width shards, so sorted keys are also sorted by shard."""
    return _scale_to_range(keys, np.uint64(n_shards))


def truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate keys to the low 32 bits used within a shard. Collisions are far rarer than false positives."""
    return keys.astype(np.uint32)


def build_filter_bits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the packed bit array for one shard, sized for its distinct ``keys`` and their ``counts``."""
    _, levels = np.frexp(counts)
    bits = np.zeros(8 * math.ceil(int(levels.sum()) * _BITS_PER_EVENT / 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = _encode_events(keys, level)
        for _ in range(_NUM_HASHES):
            hashes = mix_hashes(hashes)
            bits[_scale_to_range(hashes, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little")


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Convert each level to the midpoint of the count range it represents."""
    midpoints = (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2
    return np.concatenate([[0], midpoints])[levels]


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A filter over the concatenated ``build_filter_bits`` output of all shards, or of the only shard queried."""

    bits: np.ndarray
    shard_offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the bit length of each key's count, or 0 for a key that was not inserted."""
        shard_ids = assign_shards(keys, len(self.shard_offsets) - 1)
        bit_offsets = 8 * self.shard_offsets[shard_ids]
        n_bits = 8 * np.diff(self.shard_offsets).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(n_bits)
        for level in range(1, _MAX_LEVEL + 1):
            if not len(active):
                break
            active = active[
                self._holds(
                    _encode_events(keys[active], level),
                    bit_offsets[active],
                    n_bits[active],
                )
            ]
            levels[active] = level
        return levels

    def _holds(
        self, hashes: np.ndarray, bit_offsets: np.ndarray, n_bits: np.ndarray
    ) -> np.ndarray:
        all_set = np.ones(len(hashes), np.uint8)
        for _ in range(_NUM_HASHES):
            hashes = mix_hashes(hashes)
            bit_indices = bit_offsets + _scale_to_range(hashes, n_bits)
            all_set &= self.bits[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7)
        return all_set.view(bool)


def _encode_events(keys: np.ndarray, level: int) -> np.ndarray:
    return truncate_keys(keys) + np.uint64(level << 32)


def _scale_to_range(hashes: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Map hashes to integers in ``[0, limit)``, preserving order."""
    return ((hashes >> np.uint64(32)) * limit >> np.uint64(32)).view(np.int64)
