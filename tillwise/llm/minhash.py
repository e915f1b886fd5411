"""Compute shingle sets and MinHash sketches for one chunk of texts at a time."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillwise.llm.arrays import (
    extend_ngram_hashes,
    hash_ngrams,
    lengths_to_offsets,
    positions_in_sequences,
    starts_run,
)
from tillwise.llm.words import Words

# False negative rate of the signature comparison for a pair exactly at the similarity threshold.
SIGNATURE_MISS_RATE = 1e-8

_SEED = 20_251


@dataclass(frozen=True)
class MinHash:
    """A Jaccard similarity threshold and the MinHash LSH scheme used to find pairs that meet it.

    Sets of similarity s share no band with probability (1 - s ** band_rows) ** bands. With the
    defaults that is one in four million at the threshold, and one in a billion at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 4

    def is_similar[T: (Column, np.ndarray, int)](
        self, overlap: T, size: T, other_size: T
    ) -> T:
        """Return whether two sets with ``overlap`` shingles in common meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature positions, allowing for ``SIGNATURE_MISS_RATE``."""
        n = self.bands * self.band_rows
        p = self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > SIGNATURE_MISS_RATE
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(words.counts + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[np.arange(len(words.rows)) + padding * words.rows] = words.hashes()
        sizes = np.maximum(words.counts - padding, words.counts > 0)
        shingles = hash_ngrams(padded, self.shingle_words)[
            np.repeat(starts[:-1], sizes) + positions_in_sequences(sizes)
        ]

        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = starts_run(shingles)
        is_first[offsets[:-1][sizes > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def sketches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH bucket keys (one per band) and signature (the low byte of each minimum hash)."""
        min_hashes = self._minima(shingles, offsets)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = extend_ngram_hashes(buckets, min_hashes[:, row :: self.band_rows])
        return buckets.view(np.int64), min_hashes.astype(np.int8)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each multiply-add hash function."""
        hash_params = np.random.RandomState(_SEED).randint(
            0, 2**32, (self.bands * self.band_rows, 2), np.uint32
        )
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, len(hash_params)), np.uint32)
        hashes = np.empty_like(keys)
        for column, (multiplier, increment) in enumerate(hash_params):
            np.multiply(keys, multiplier | 1, out=hashes)
            hashes += increment
            min_hashes[non_empty, column] = np.minimum.reduceat(
                hashes, offsets[non_empty]
            )
        return min_hashes
