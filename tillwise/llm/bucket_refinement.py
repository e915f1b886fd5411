"""Sort the suffixes of a byte array to a given depth using bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
"""

import numpy as np

from tillwise.llm.arrays import starts_run

Q = 4


def encode_q_grams(data: np.ndarray, q: int) -> np.ndarray:
    """Encode the ``q`` bytes (at most 8) at each position as an order-preserving integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(64 - 8 * q)


def compute_bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, classes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's bucket start in the suffix array sorted by class and the first ``depth`` bytes.

    ``suffix_lengths`` is the number of bytes from each position to the end of its text; pointers are
    undefined for suffixes shorter than ``depth``. ``classes`` separates suffixes that are known to differ.
    Two suffixes in the same class must still share a class when both advance equally within their texts.

    Suffixes are initially bucketed by q-gram. A bucket whose suffixes share a d-byte prefix is
    refined by sorting them on the pointers of the suffixes up to d bytes later. The pointers are
    updated in place, so each pass reuses all earlier refinements and doubles the sorted depth.
    Singleton buckets are skipped in later passes.
    """
    suffixes = np.argsort(classes, kind="stable")
    pointers = np.empty(len(data), np.int64)
    pointers[suffixes] = bucket_starts = _run_starts(starts_run(classes[suffixes]))
    sorted_bytes = min(Q, depth)
    keys = encode_q_grams(data, sorted_bytes).view(np.int64)
    offset = 0
    while True:
        # Drop singletons and suffixes that are too short. Neither is ever the sort key of a suffix that remains tied.
        is_first = starts_run(bucket_starts)
        is_active = ~(is_first & np.roll(is_first, -1)) & (
            suffix_lengths[suffixes] >= sorted_bytes
        )
        suffixes = suffixes[is_active]
        bucket_starts = bucket_starts[is_active]

        composite_keys = bucket_starts << 32 | keys[suffixes + offset]
        order = np.argsort(composite_keys, kind="stable")
        suffixes = suffixes[order]
        bucket_starts += _run_starts(starts_run(composite_keys[order])) - _run_starts(
            starts_run(bucket_starts)
        )
        pointers[suffixes] = bucket_starts
        if sorted_bytes == depth:
            return pointers
        keys = pointers
        offset = min(sorted_bytes, depth - sorted_bytes)
        sorted_bytes += offset


def _run_starts(is_first: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run."""
    return np.maximum.accumulate(
        np.arange(len(is_first), dtype=np.int32) * is_first
    ).astype(np.int64)
